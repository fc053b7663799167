"""What the insight queries return, stated in plain DuckDB SQL. The tests compare the two."""

from arpent.gold.expected_sql import exact_quantile_sql
from arpent.serving.expected_sql import CURRENT_MONTHS, repeat_per_sale_sql

SALES = repeat_per_sale_sql(CURRENT_MONTHS)
MEDIAN_SQL = exact_quantile_sql("prix_m2_median", 0.5)
PRICE_AGGS_SQL = f"count(*) AS nb_ventes, {MEDIAN_SQL} AS prix_m2"
SERIES_KEY_SQL = "dep, code_commune, type_local"

MONTHLY_SERIES = f"""(
    SELECT {SERIES_KEY_SQL}, make_date(annee, mois, 1) AS mois_date, {PRICE_AGGS_SQL} FROM {SALES} GROUP BY ALL
)"""

YEARLY_SERIES = (
    f"(SELECT {SERIES_KEY_SQL}, annee, {PRICE_AGGS_SQL} FROM {SALES} GROUP BY ALL)"
)

MONTH_RANGE_SQL = (
    "unnest(generate_series(min(mois_date), max(mois_date), INTERVAL 1 MONTH))::DATE"
)

PRICE_EVOLUTION = f"""
WITH series AS (
    SELECT *, lag(prix_m2) OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY mois_date) AS previous_prix_m2
    FROM {MONTHLY_SERIES}
)
SELECT *, prix_m2 / previous_prix_m2 AS ratio_to_previous,
       prix_m2 / year_ago_prix_m2 AS ratio_to_year_ago
FROM series LEFT JOIN (
    SELECT {SERIES_KEY_SQL}, (mois_date + INTERVAL 1 YEAR)::DATE AS mois_date, prix_m2 AS year_ago_prix_m2
    FROM series
) USING ({SERIES_KEY_SQL}, mois_date)
"""

PRICE_ANOMALIES = f"""
SELECT *, CASE WHEN z_score >= 2 THEN 'spike' WHEN z_score <= -2 THEN 'drop'
               ELSE 'none' END AS signal
FROM (
    SELECT {SERIES_KEY_SQL}, year(mois_date)::INTEGER AS annee, month(mois_date)::INTEGER AS mois, prix_m2,
           (count(*) OVER history)::INTEGER AS history_months,
           avg(prix_m2) OVER history AS history_mean,
           CASE WHEN count(DISTINCT prix_m2) OVER history >= 2
                THEN round((prix_m2 - history_mean) / stddev_samp(prix_m2) OVER history, 6)
           END AS z_score
    FROM {MONTHLY_SERIES}
    WINDOW history AS (
        PARTITION BY {SERIES_KEY_SQL} ORDER BY mois_date
        RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
    )
)
"""

ROLLING_YEAR_PRICE = f"""
WITH sales AS (SELECT *, make_date(annee, mois, 1) AS sold_in FROM {SALES}),
calendar AS (SELECT {SERIES_KEY_SQL}, {MONTH_RANGE_SQL} AS mois_date FROM {MONTHLY_SERIES} GROUP BY {SERIES_KEY_SQL}),
windows AS (
    SELECT {SERIES_KEY_SQL}, mois_date, count(*) FILTER (sold_in = mois_date) AS in_month, {PRICE_AGGS_SQL}
    FROM calendar JOIN sales USING ({SERIES_KEY_SQL})
    WHERE date_diff('month', sold_in, mois_date) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT {SERIES_KEY_SQL}, mois_date, coalesce(in_month, 0) AS month_ventes,
       coalesce(nb_ventes, 0) AS rolling_ventes, prix_m2 AS rolling_prix_m2
FROM calendar LEFT JOIN windows USING ({SERIES_KEY_SQL}, mois_date)
"""

LONG_TERM_TREND = f"""
SELECT {SERIES_KEY_SQL}, count(*)::INTEGER AS year_count, min(annee) AS first_year, max(annee) AS last_year,
       sum(nb_ventes)::BIGINT AS nb_ventes,
       CASE WHEN count(*) > 1 THEN round(regr_slope(prix_m2, annee), 6) END AS slope
FROM {YEARLY_SERIES} GROUP BY ALL
"""

_YEAR_COLUMNS = ", ".join(
    f"max(prix_m2) FILTER (annee = {year}) AS prix_m2_{year}"
    for year in range(2020, 2026)
)

PRICE_YEAR_MATRIX = f"""
WITH names AS (
    SELECT {SERIES_KEY_SQL}, nom_commune FROM {SALES}
    WHERE annee BETWEEN 2020 AND 2025
    GROUP BY {SERIES_KEY_SQL}, nom_commune
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY count(*) DESC, nom_commune) = 1
)
SELECT {SERIES_KEY_SQL}, nom_commune, sum(nb_ventes)::BIGINT AS nb_ventes, {_YEAR_COLUMNS}
FROM {YEARLY_SERIES} JOIN names USING ({SERIES_KEY_SQL})
WHERE annee BETWEEN 2020 AND 2025
GROUP BY ALL
"""

FIXED_BASKET_INDEX = f"""
WITH segments AS (SELECT *, min(annee) OVER (PARTITION BY dep) AS base_year FROM {YEARLY_SERIES}),
base AS (
    SELECT {SERIES_KEY_SQL}, nb_ventes AS weight, prix_m2 AS base_price
    FROM segments WHERE annee = base_year
)
SELECT dep, annee, base_year, count(weight) AS segment_count,
       100 * sum(weight * prix_m2) / sum(weight * base_price) AS price_index
FROM segments LEFT JOIN base USING ({SERIES_KEY_SQL})
GROUP BY ALL
"""

TOP_PRICE_COMMUNES = f"""
SELECT dep, annee, type_local,
       (row_number() OVER (
           PARTITION BY dep, annee, type_local ORDER BY prix_m2 DESC, code_commune
       ))::INTEGER AS price_rank,
       code_commune, nb_ventes, prix_m2
FROM {YEARLY_SERIES}
WHERE code_commune <> '' AND nb_ventes >= 5
QUALIFY price_rank <= 10
"""

HIGH_GROWTH_COMMUNES = f"""
WITH ends AS (
    SELECT {SERIES_KEY_SQL}, min(annee) AS first_year, max(annee) AS last_year,
           arg_min(prix_m2, annee) AS first_prix_m2, arg_max(prix_m2, annee) AS last_prix_m2
    FROM {YEARLY_SERIES}
    WHERE code_commune <> '' AND nb_ventes >= 5
    GROUP BY ALL HAVING count(*) >= 2
),
growth AS (
    SELECT *, pow(last_prix_m2 / first_prix_m2, 1 / (last_year - first_year)) - 1 AS annual_growth
    FROM ends
)
SELECT type_local,
       (row_number() OVER (
           PARTITION BY type_local ORDER BY annual_growth DESC, dep, code_commune
       ))::INTEGER AS growth_rank,
       * EXCLUDE (type_local)
FROM growth
QUALIFY growth_rank <= 100
"""

SALES_VOLUME = f"""
WITH volumes AS (
    SELECT dep, type_local, annee, mois, count(*) AS nb_ventes,
           count(DISTINCT code_commune) FILTER (code_commune <> '') AS active_communes
    FROM {SALES} GROUP BY ALL
)
SELECT volumes.*,
       (sum(nb_ventes) OVER (PARTITION BY dep, type_local, annee ORDER BY mois))::BIGINT
           AS year_to_date,
       year_ago_ventes
FROM volumes LEFT JOIN (
    SELECT dep, type_local, annee + 1 AS annee, mois, nb_ventes AS year_ago_ventes FROM volumes
) USING (dep, type_local, annee, mois)
"""

VOLUME_SLOWDOWNS = f"""
WITH sales AS (SELECT *, make_date(annee, mois, 1) AS mois_date FROM {SALES}),
calendar AS (SELECT dep, {MONTH_RANGE_SQL} AS mois_date FROM sales GROUP BY dep),
volumes AS (
    SELECT dep, mois_date, count(sale) AS sold,
           lag(count(sale), 12) OVER (PARTITION BY dep ORDER BY mois_date) AS year_ago
    FROM calendar LEFT JOIN sales USING (dep, mois_date)
    GROUP BY dep, mois_date
),
runs AS (
    SELECT *, count(*) FILTER (NOT slow) OVER (PARTITION BY dep ORDER BY mois_date) AS run
    FROM (SELECT *, coalesce(5 * sold < 4 * year_ago, false) AS slow FROM volumes)
)
SELECT dep, min(mois_date) AS start_month, max(mois_date) AS end_month,
       count(*)::INTEGER AS month_count, sum(sold)::BIGINT AS nb_ventes,
       sum(year_ago)::BIGINT AS year_ago_ventes
FROM runs WHERE slow
GROUP BY dep, run HAVING count(*) >= 3
"""

VOLUME_SEASONALITY = f"""
WITH volumes AS (SELECT dep, annee, mois, count(*) AS nb_ventes FROM {SALES} GROUP BY ALL),
complete AS (FROM volumes QUALIFY count(*) OVER (PARTITION BY dep, annee) = 12),
factors AS (
    SELECT dep, mois,
           12 * sum(nb_ventes) / sum(sum(nb_ventes)) OVER (PARTITION BY dep) AS seasonal_factor
    FROM complete GROUP BY dep, mois
)
SELECT *, nb_ventes / seasonal_factor AS adjusted_ventes
FROM volumes LEFT JOIN factors USING (dep, mois)
"""

DEPARTMENT_COMPARISON = f"""
WITH sales AS (FROM {SALES} WHERE dep <> '')
SELECT *, prix_m2 / national_prix_m2 AS ratio_to_national,
       (rank() OVER (PARTITION BY annee, type_local ORDER BY prix_m2 DESC))::INTEGER AS price_rank
FROM (SELECT dep, annee, type_local, {PRICE_AGGS_SQL} FROM sales GROUP BY ALL)
JOIN (SELECT annee, type_local, {MEDIAN_SQL} AS national_prix_m2 FROM sales GROUP BY ALL)
USING (annee, type_local)
"""

TERRITORY_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{breakdown}' AS breakdown, coalesce({column}, 'unknown') AS territory, annee,
           type_local, count(DISTINCT dep) AS department_count, {PRICE_AGGS_SQL},
           count(*) / sum(count(*)) OVER (PARTITION BY annee, type_local) AS sales_share
    FROM {SALES} LEFT JOIN departments USING (dep)
    GROUP BY territory, annee, type_local
    """
    for breakdown, column in [("class", "territory_class"), ("region", "region_name")]
)

COMMUNE_MARKET_PROFILE = f"""
WITH cells AS (
    SELECT *, unnest((SELECT list(DISTINCT annee) FROM price_months)) AS annee FROM communes
),
markets AS (
    SELECT code_commune, annee, sum(nb_ventes) AS sold,
           max(prix_m2) FILTER (type_local = 'Maison') AS house_prix_m2,
           max(prix_m2) FILTER (type_local = 'Appartement') AS flat_prix_m2
    FROM (SELECT code_commune, annee, type_local, {PRICE_AGGS_SQL} FROM {SALES} GROUP BY ALL)
    GROUP BY ALL
)
SELECT code_commune, annee, nom_commune, dep, coalesce(sold, 0)::BIGINT AS nb_ventes,
       CASE WHEN population > 0 THEN 1000 * nb_ventes / population END AS ventes_per_1000,
       house_prix_m2, flat_prix_m2, flat_prix_m2 / house_prix_m2 AS flat_to_house
FROM cells LEFT JOIN markets USING (code_commune, annee)
"""

MERGED_COMMUNE_PRICES = f"""
WITH RECURSIVE links AS (FROM communes WHERE merged_into IS NOT NULL),
walks AS (
    SELECT code_commune AS origin, merged_into AS reached, [code_commune] AS passed FROM links
    UNION ALL
    SELECT origin, merged_into, list_append(passed, reached)
    FROM walks JOIN links ON code_commune = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (FROM walks ANTI JOIN links ON code_commune = reached)
SELECT coalesce(reached, code_commune) AS final_commune, annee, type_local,
       count(DISTINCT code_commune) AS code_count,
       max(coalesce(len(passed), 0))::INTEGER AS max_steps, {PRICE_AGGS_SQL}
FROM {SALES} LEFT JOIN ends ON origin = code_commune
GROUP BY ALL
"""
