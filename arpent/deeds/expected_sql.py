"""What the deed queries return, stated in plain DuckDB SQL. The tests compare the two."""

from arpent.gold.expected_sql import (
    QUARTILES_SQL,
    latest_ingest_sql,
    exact_quantile_sql,
)
from arpent.silver.expected_sql import TYPED_LINES, number

DEED_PRICES = f"""
WITH lines AS (FROM {latest_ingest_sql(TYPED_LINES)} WHERE id_mutation IS NOT NULL),
homes AS (FROM lines WHERE type_local IN ('Maison', 'Appartement') AND surface_reelle_bati > 0),
deeds AS (
    SELECT dep, annee, id_mutation, count(*) AS line_count, min(date_mutation) AS date_mutation,
           max(valeur_fonciere) AS valeur_fonciere
    FROM lines GROUP BY ALL
),
sizes AS (
    SELECT dep, annee, id_mutation, count(*) AS counted, sum(surface_reelle_bati) AS living_area
    FROM (
        SELECT DISTINCT dep, annee, id_mutation, id_parcelle, type_local, surface_reelle_bati
        FROM homes
    )
    GROUP BY ALL
),
main_lines AS (
    FROM homes
    QUALIFY row_number() OVER (
        PARTITION BY dep, annee, id_mutation ORDER BY surface_reelle_bati DESC, line_id
    ) = 1
)
SELECT deeds.*, coalesce(counted, 0) AS dwellings, living_area,
       deeds.valeur_fonciere / living_area AS prix_m2, line_id AS main_line_id,
       code_commune, id_parcelle, type_local
FROM deeds
LEFT JOIN sizes USING (dep, annee, id_mutation)
LEFT JOIN main_lines USING (dep, annee, id_mutation)
"""

HOME_SALES = (
    f"(FROM ({DEED_PRICES}) WHERE dwellings = 1 AND prix_m2 > 200 AND prix_m2 < 20000)"
)

RESALE_GAINS = f"""
SELECT *, (sold_on - bought_on)::INTEGER AS days_held, sold_for / bought_for AS price_ratio,
       pow(price_ratio, 365.25::DOUBLE / days_held) AS yearly_factor
FROM (
    SELECT main_line_id, dep, id_parcelle, living_area,
           lag(date_mutation) OVER history AS bought_on, date_mutation AS sold_on,
           lag(valeur_fonciere) OVER history AS bought_for, valeur_fonciere AS sold_for
    FROM {HOME_SALES}
    WHERE type_local = 'Maison' AND id_parcelle IS NOT NULL
    WINDOW history AS (
        PARTITION BY dep, id_parcelle, living_area ORDER BY date_mutation, main_line_id
    )
)
WHERE sold_on - bought_on >= 180
"""

PRICE_GRID_MAP = f"""
SELECT floor(128 * x)::INTEGER AS cell_x, floor(128 * y)::INTEGER AS cell_y, count(*) AS nb_ventes,
       {exact_quantile_sql("prix_m2", 0.5)} AS prix_m2_median
FROM {HOME_SALES} JOIN (
    SELECT line_id, {number("longitude")} AS x, {number("latitude")} AS y FROM deed_lines
) ON line_id = main_line_id
WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
GROUP BY ALL
"""

COMPARABLE_SALES = f"""
WITH sales AS MATERIALIZED (
    FROM {HOME_SALES} JOIN (
        SELECT line_id, {number("longitude")} AS x, {number("latitude")} AS y FROM deed_lines
    ) ON line_id = main_line_id
    WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
),
pairs AS (
    SELECT own.main_line_id, other.main_line_id AS comparable_line_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(own.y - other.y) / 2) ** 2
               + sin(radians(own.x - other.x) / 2) ** 2
                 * cos(radians(own.y)) * cos(radians(other.y))
           ))))::INTEGER AS distance_m,
           (own.date_mutation - other.date_mutation)::INTEGER AS days_before,
           own.prix_m2, other.prix_m2 AS comparable_prix_m2
    FROM sales own JOIN sales other ON other.y BETWEEN own.y - 0.01 AND own.y + 0.01
    WHERE own.type_local = other.type_local
          AND other.living_area BETWEEN 0.75 * own.living_area AND 1.25 * own.living_area
)
SELECT main_line_id,
       row_number() OVER (
           PARTITION BY main_line_id ORDER BY distance_m, days_before, comparable_line_id
       )::INTEGER AS comparable_rank,
       * EXCLUDE (main_line_id)
FROM pairs WHERE distance_m <= 1000 AND days_before BETWEEN 1 AND 730
QUALIFY comparable_rank <= 5
"""

HIGH_PRICE_ZONES = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    FROM ({PRICE_GRID_MAP}) WHERE nb_ventes >= 3 AND prix_m2_median >= 4000
),
reach AS (
    SELECT cell_x, cell_y, cell_x AS x, cell_y AS y, nb_ventes FROM cells
    UNION
    SELECT reach.cell_x, reach.cell_y, cells.cell_x, cells.cell_y, cells.nb_ventes
    FROM reach JOIN cells
         ON cells.cell_x BETWEEN x - 1 AND x + 1 AND cells.cell_y BETWEEN y - 1 AND y + 1
)
SELECT cell_x, cell_y, min([x, y])[1] AS zone_x, min([x, y])[2] AS zone_y,
       count(*) AS zone_cells, sum(nb_ventes)::BIGINT AS zone_ventes
FROM reach GROUP BY ALL
"""

ROOM_COUNT_PRICES = rf"""
SELECT dep, annee, type_local, CASE WHEN stated > 0 THEN least(stated, 5) END AS rooms, {QUARTILES_SQL}
FROM {HOME_SALES} JOIN (
    SELECT line_id, try_cast(
        regexp_extract(nombre_pieces_principales, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER
    ) AS stated
    FROM deed_lines
) ON line_id = main_line_id
GROUP BY ALL
"""

DEED_KIND_PRICES = f"""
WITH kinds AS (
    SELECT dep, annee, type_local, nature_mutation, {QUARTILES_SQL}
    FROM {HOME_SALES}
    JOIN (SELECT line_id, nature_mutation FROM deed_lines) ON line_id = main_line_id
    GROUP BY ALL
)
SELECT kinds.*, kinds.prix_m2_median / ordinary.prix_m2_median AS ratio_to_ordinary
FROM kinds
LEFT JOIN (FROM kinds WHERE nature_mutation = 'Vente') AS ordinary USING (dep, annee, type_local)
"""

BARE_LAND_PRICES = f"""
WITH lines AS (SELECT *, {number("surface_terrain")} AS land FROM {latest_ingest_sql(TYPED_LINES)}),
unbuilt AS (
    SELECT dep, annee, id_mutation, max(valeur_fonciere) AS price
    FROM lines GROUP BY ALL
    HAVING count(type_local) = 0 AND count(*) FILTER (surface_reelle_bati > 0) = 0
),
plots AS (SELECT DISTINCT dep, annee, id_mutation, id_parcelle, land FROM lines WHERE land > 0)
SELECT dep, annee, {QUARTILES_SQL}
FROM (
    SELECT dep, annee, id_mutation, max(price) / sum(land) AS prix_m2
    FROM unbuilt JOIN plots USING (dep, annee, id_mutation) GROUP BY ALL
)
WHERE prix_m2 > 0.01 AND prix_m2 < 20000
GROUP BY ALL
"""
