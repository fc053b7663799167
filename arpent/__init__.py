"""Arpent: a property-price lakehouse on PySpark.

Downloaded files of French property deeds go through bronze (raw text, partitioned by department),
silver (typed lines) and gold (monthly prices per m²) into a serving table with dashboard views.
"""

__version__ = "0.1.0"
