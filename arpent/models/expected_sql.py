"""DuckDB reference queries for the model tests: expected output rows and baseline predictions."""

from arpent.deeds.expected_sql import HOME_SALES
from arpent.gold.expected_sql import exact_quantile_sql
from arpent.insights.expected_sql import (
    MONTHLY_SERIES,
    PRICE_AGGS_SQL,
    SALES,
    SERIES_KEY_SQL,
)

HELD_OUT_HOMES = f"""
SELECT main_line_id, dep, code_commune, type_local, living_area, prix_m2
FROM {HOME_SALES} WHERE annee >= 2025
"""

TRAINING_MEDIANS = f"""
WITH training AS (FROM {HOME_SALES} WHERE annee < 2025),
markets AS (
    SELECT dep, type_local, {exact_quantile_sql("prix_m2", 0.5)} AS own FROM training GROUP BY ALL
)
SELECT main_line_id, coalesce(own, (SELECT {exact_quantile_sql("prix_m2", 0.5)} FROM training)) AS median
FROM ({HELD_OUT_HOMES}) LEFT JOIN markets USING (dep, type_local)
"""

LAST_PRICES = f"""
SELECT {SERIES_KEY_SQL}, arg_max(prix_m2, mois_date) AS last_price
FROM {MONTHLY_SERIES} WHERE year(mois_date) < 2025
GROUP BY ALL HAVING count(*) >= 24
"""

HELD_OUT_MONTHS = f"""
SELECT {SERIES_KEY_SQL}, mois_date, prix_m2 AS actual_prix_m2
FROM (
    SELECT {SERIES_KEY_SQL}, make_date(2025, unnest(range(1, 13)), 1) AS mois_date FROM ({LAST_PRICES})
) LEFT JOIN {MONTHLY_SERIES} USING ({SERIES_KEY_SQL}, mois_date)
"""

COMMUNE_FEATURES = f"""
SELECT code_commune, {PRICE_AGGS_SQL}, avg((type_local = 'Appartement')::INTEGER) AS flat_share
FROM {SALES} WHERE code_commune <> '' GROUP BY ALL
"""
