"""What the gold queries return, stated in plain DuckDB SQL. The tests compare the two.

Quartiles are stated exactly. The gold job matches them in all groups but hot ones.
"""

from arpent.silver.expected_sql import COLUMNS


def exact_quantile_sql(value: str, q: float) -> str:
    """SQL for a group's ``ceil(q * n)``-th smallest value."""
    return f"list_sort(list({value}))[ceil({q} * count(*))::BIGINT]"


QUARTILES_SQL = f"""
    count(*) AS nb_ventes, {exact_quantile_sql("prix_m2", 0.5)} AS prix_m2_median,
    {exact_quantile_sql("prix_m2", 0.25)} AS prix_m2_p25, {exact_quantile_sql("prix_m2", 0.75)} AS prix_m2_p75
"""

PLAUSIBLE_PRICE_FILTER = """
    surface_reelle_bati > 0 AND valeur_fonciere / surface_reelle_bati > 200
    AND valeur_fonciere / surface_reelle_bati < 20000
"""


def distinct_sales_sql(lines: str) -> str:
    """SQL for one row per sale and version among silver ``lines``."""
    return f"""(
        SELECT date_mutation, valeur_fonciere, code_commune, min(nom_commune) AS nom_commune,
               type_local, surface_reelle_bati, dep, annee, ingest_id, count(*) AS copies
        FROM {lines} GROUP BY ALL
    )"""


def plausible_sales_sql(lines: str) -> str:
    """SQL for the sales among silver ``lines`` that have a plausible price per m²."""
    return f"""(
        SELECT {COLUMNS}, month(date_mutation)::INTEGER AS mois,
               valeur_fonciere / surface_reelle_bati AS prix_m2
        FROM {distinct_sales_sql(lines)} WHERE {PLAUSIBLE_PRICE_FILTER}
    )"""


def monthly_stats_sql(lines: str) -> str:
    """SQL for the gold rows of silver ``lines``."""
    return f"""(
        SELECT dep, ingest_id, code_commune, nom_commune, annee, mois, type_local, {QUARTILES_SQL}
        FROM {plausible_sales_sql(lines)} GROUP BY ALL
    )"""


def latest_ingest_sql(table: str) -> str:
    """SQL for the rows of each scope's greatest ingest."""
    return f"(FROM {table} QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY dep, annee))"


CURRENT_SALES = plausible_sales_sql(latest_ingest_sql("silver_lines"))

SILVER_DEDUP = f"SELECT * FROM {distinct_sales_sql('silver_lines')}"

CLEAN_SALES = f"SELECT * FROM {CURRENT_SALES}"

GOLD_MONTH_EXACT = f"SELECT * FROM {monthly_stats_sql('silver_lines')}"

SILVER_TO_GOLD = f"SELECT * FROM {monthly_stats_sql(latest_ingest_sql('silver_lines'))}"

GOLD_OVERWRITE_FOLDERS = f"""
WITH listed AS (FROM load_scopes WHERE ingest_id = '2026-04-13T055847Z'),
rerun AS (FROM silver_lines SEMI JOIN listed USING (dep, annee, ingest_id))
SELECT * EXCLUDE (ingest_id) FROM {monthly_stats_sql("rerun")}
UNION ALL BY NAME
SELECT * FROM gold_months ANTI JOIN listed USING (dep, annee)
"""

PRICE_ROLLUP_EXACT = f"""
SELECT CASE grouping(dep, code_commune) WHEN 0 THEN 'commune' WHEN 1 THEN 'department'
            ELSE 'nation' END AS geo_level,
       dep, code_commune, annee, type_local, {QUARTILES_SQL}
FROM {CURRENT_SALES}
GROUP BY annee, type_local, ROLLUP (dep, code_commune)
"""

PRICE_HISTOGRAM = f"""
SELECT *, nb_ventes / sum(nb_ventes) OVER (PARTITION BY dep, annee, type_local) AS sales_share,
       sum(nb_ventes) OVER (PARTITION BY dep, annee, type_local ORDER BY band_start)
           / sum(nb_ventes) OVER (PARTITION BY dep, annee, type_local) AS cumulative_share
FROM (
    SELECT dep, annee, type_local, floor(prix_m2)::INTEGER // 200 * 200 AS band_start,
           count(*) AS nb_ventes
    FROM {CURRENT_SALES} GROUP BY ALL
)
"""
