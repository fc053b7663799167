"""DuckDB reference queries that the tests compare with the output of the streaming jobs."""

from arpent.gold.expected_sql import PLAUSIBLE_PRICE_FILTER, plausible_sales_sql
from arpent.insights.expected_sql import SERIES_KEY_SQL, YEARLY_SERIES
from arpent.serving.expected_sql import VIEW_YEAR_LATEST_PER_SCOPE
from arpent.silver.expected_sql import COLUMNS, TYPED_LINES

STREAM_BRONZE_TO_SILVER = f"SELECT line_id, {COLUMNS} FROM {TYPED_LINES}"

STREAM_LATEST_YEAR_VIEW = VIEW_YEAR_LATEST_PER_SCOPE

STREAM_PRICE_ALERTS = f"""
SELECT line_id, ingest_id, {SERIES_KEY_SQL}, date_mutation,
       valeur_fonciere / surface_reelle_bati AS prix_m2, benchmark_prix_m2,
       CASE WHEN prix_m2 > benchmark_prix_m2 THEN 'high' ELSE 'low' END AS direction
FROM {TYPED_LINES} JOIN (
    SELECT {SERIES_KEY_SQL}, annee + 1 AS annee, prix_m2 AS benchmark_prix_m2
    FROM {YEARLY_SERIES} WHERE nb_ventes >= 10
) USING ({SERIES_KEY_SQL}, annee)
WHERE {PLAUSIBLE_PRICE_FILTER} AND (prix_m2 > 2 * benchmark_prix_m2 OR 2 * prix_m2 < benchmark_prix_m2)
"""

# Deduplicated sales, excluding the commune name and ingest ID, which depend on arrival order.
DISTINCT_SALES = f"""
SELECT DISTINCT * EXCLUDE (nom_commune, ingest_id) FROM {plausible_sales_sql("silver_lines")}
"""
