"""The row count, key uniqueness and referential integrity checks in DuckDB SQL."""

from portillon.plans.cleaning_sql import DELIVERED_STATIONS
from portillon.sources.tables import SCHEMAS

SOURCE_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, true AS present FROM {name}"
    for name in SCHEMAS
)

ORPHAN_STATIONS = """
WITH counted AS (
    SELECT id_station, count(*) AS n, sum(nb_validations) AS traffic, min(date_jour) AS first_date,
           max(date_jour) AS last_date
    FROM validations GROUP BY ALL),
profiled AS (SELECT code_stif_arret AS id_station, count(*) AS n FROM profils GROUP BY ALL)
SELECT id_station, coalesce(counted.n, 0) AS validation_rows, coalesce(profiled.n, 0) AS profile_rows,
       coalesce(traffic, 0)::BIGINT AS nb_validations_total, first_date, last_date
FROM counted FULL JOIN profiled USING (id_station)
WHERE id_station IS NOT NULL AND id_station NOT IN (SELECT s.id_station FROM stations s)
"""

DUPLICATE_STATION_IDS = f"""
SELECT id_station, count(*) AS row_count,
       count(DISTINCT [nom_station, ville, zone_tarifaire, accessibilite, localisation]) AS versions,
       min(num_arret) AS first_num_arret, max(num_arret) AS last_num_arret
FROM {DELIVERED_STATIONS} GROUP BY ALL HAVING count(*) > 1
"""
