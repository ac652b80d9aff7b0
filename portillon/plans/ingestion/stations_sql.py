"""DuckDB SQL for station table upserts and deletes."""

from portillon.plans.cleaning_sql import DELIVERED_STATIONS

STATION_UPSERT = f"""
SELECT DISTINCT id_station, last_value(nom_station) OVER life AS nom_station, last_value(ville) OVER life AS ville,
       last_value(zone_tarifaire) OVER life AS zone_tarifaire,
       first_value(accessibilite) OVER life AS accessibilite, first_value(localisation) OVER life AS localisation
FROM (SELECT * FROM stations UNION ALL BY NAME SELECT * FROM {DELIVERED_STATIONS})
WINDOW life AS (
    PARTITION BY id_station ORDER BY num_arret NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

STATION_DELETE_NULLIFY = f"""
SELECT id_releve, date_jour, heure, s.id_station, ligne, nb_validations,
       v.id_station IS DISTINCT FROM s.id_station AS detached
FROM validations v
LEFT JOIN (SELECT id_station FROM stations INTERSECT SELECT id_station FROM {DELIVERED_STATIONS}) s
       ON v.id_station = s.id_station
"""
