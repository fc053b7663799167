"""What the serving queries return, stated in plain DuckDB SQL. The tests compare the two.

Weighted quantiles are stated by brute force: a month is repeated once for each of its sales.
"""

from arpent.gold.expected_sql import (
    latest_ingest_sql,
    monthly_stats_sql,
    exact_quantile_sql,
)


def repeat_per_sale_sql(months: str) -> str:
    """SQL that repeats each monthly row ``nb_ventes`` times, dropping that column."""
    return f"(SELECT * EXCLUDE (nb_ventes), unnest(range(nb_ventes)) AS sale FROM {months})"


def yearly_metrics_sql(
    months: str, place: str = "dep, nom_commune, code_commune, ingest_id"
) -> str:
    """SQL for the yearly figures of monthly rows; ``place`` gives the first four columns."""
    return f"""
        SELECT {place}, annee, type_local, count(*) AS nb_ventes_year,
               {exact_quantile_sql("prix_m2_median", 0.5)} AS prix_m2_median_year,
               {exact_quantile_sql("prix_m2_median", 0.25)} AS prix_m2_p25_year,
               {exact_quantile_sql("prix_m2_median", 0.75)} AS prix_m2_p75_year
        FROM {repeat_per_sale_sql(months)} GROUP BY ALL
    """


CURRENT_MONTHS = latest_ingest_sql("price_months")

SERVING_SELECT_LIST = """
    coalesce(code_commune, '') AS code_commune, coalesce(nom_commune, '') AS nom_commune,
    annee, mois, coalesce(type_local, '') AS type_local,
    nb_ventes, prix_m2_median, prix_m2_p25, prix_m2_p75, ingest_id, dep
"""

LISTED_SCOPES = "(SELECT DISTINCT ingest_id, dep, annee FROM load_scopes)"

LISTED_GOLD = f"(SELECT {SERVING_SELECT_LIST} FROM gold_months JOIN {LISTED_SCOPES} USING (dep, annee))"

VIEW_MONTH = "SELECT dep, ingest_id, * EXCLUDE (dep, ingest_id) FROM price_months"

VIEW_MONTH_BI = """
SELECT dep, ingest_id, code_commune, nom_commune, annee, mois,
       make_date(annee, mois, 1) AS mois_date, type_local, nb_ventes, COLUMNS('prix_m2_.*')
FROM price_months
"""

VIEW_YEAR = yearly_metrics_sql(
    "price_months", "dep, ingest_id, code_commune, nom_commune"
)

VIEW_YEAR_BI = yearly_metrics_sql(
    "price_months", "dep, code_commune, nom_commune, ingest_id"
)

VIEW_YEAR_CURRENT = yearly_metrics_sql(
    "(FROM price_months QUALIFY ingest_id = max(ingest_id) OVER ())"
)

VIEW_YEAR_LATEST_PER_SCOPE = yearly_metrics_sql(CURRENT_MONTHS)

DASHBOARD_FILTERED_ROWS = f"""
SELECT (row_number() OVER (
           ORDER BY nb_ventes_year DESC, dep, code_commune, nom_commune, annee, type_local
       ))::INTEGER AS row_position,
       *, count(*) OVER () AS total_matches
FROM ({yearly_metrics_sql(CURRENT_MONTHS, "dep, code_commune, nom_commune, ingest_id")})
WHERE type_local IN ('Maison', 'Appartement') AND annee IN (2023, 2024, 2025)
QUALIFY row_position <= 5000
"""

VALIDATE_LOAD_COUNTS = """
SELECT dep, annee, count(*) AS row_count FROM price_months GROUP BY ALL ORDER BY ALL
"""

SERVING_INIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count,
           coalesce(sum({sales}), 0)::BIGINT AS total_sales
    FROM ({query})
    """
    for name, kind, sales, query in [
        ("monthly_table", "table", "nb_ventes", "FROM price_months"),
        ("view_month", "view", "nb_ventes", VIEW_MONTH),
        ("view_month_bi", "view", "nb_ventes", VIEW_MONTH_BI),
        ("view_year", "view", "nb_ventes_year", VIEW_YEAR),
        ("view_year_bi", "view", "nb_ventes_year", VIEW_YEAR_BI),
        ("view_year_current", "view", "nb_ventes_year", VIEW_YEAR_CURRENT),
    ]
)

GOLD_TO_SERVING = f"""
SELECT * FROM {LISTED_GOLD}
UNION ALL BY NAME
SELECT * FROM price_months ANTI JOIN load_scopes USING (ingest_id, dep, annee)
"""

SERVING_CATCH_UP = f"""
WITH behind AS (
    FROM {latest_ingest_sql("silver_lines")} AS silver
    WHERE NOT EXISTS (
        FROM price_months AS served
        WHERE served.dep = silver.dep AND served.annee = silver.annee
          AND served.ingest_id >= silver.ingest_id
    )
)
SELECT {SERVING_SELECT_LIST} FROM {monthly_stats_sql("behind")}
"""

SERVING_UNDO_LOAD = f"""
WITH remaining AS (FROM price_months ANTI JOIN load_scopes USING (ingest_id, dep, annee)),
fallbacks AS (
    SELECT dep, annee, ingest_id AS fallback_ingest_id, sum(nb_ventes) AS sales
    FROM {latest_ingest_sql("remaining")} GROUP BY ALL
)
SELECT ingest_id, dep, annee, count(mois) AS rows_deleted, fallback_ingest_id,
       coalesce(sales, 0)::BIGINT AS fallback_sales
FROM {LISTED_SCOPES}
LEFT JOIN price_months USING (ingest_id, dep, annee)
LEFT JOIN fallbacks USING (dep, annee)
GROUP BY ALL
"""
