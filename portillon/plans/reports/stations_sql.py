"""DuckDB SQL equivalents of the station reports."""

from portillon.plans.cleaning_sql import COMPLETE_PROFILES, DEFAULTED_PROFILES, number
from portillon.plans.labels_sql import STATION_LABEL

STATION_DISPLAY_NAMES = f"""
WITH listed AS (
    SELECT * FROM (SELECT unnest(ids_station) AS id_station FROM noms_stations) WHERE id_station IS NOT NULL)
SELECT id_station, {STATION_LABEL} AS station_nom, id_station IN (SELECT * FROM listed) AS hand_kept
FROM (SELECT id_station FROM listed UNION SELECT id_station FROM stations WHERE nom_station <> '') r
"""

STATION_COORDINATES = f"""
SELECT id_station, nom_station, if(usable, lat, NULL) AS latitude, if(usable, lon, NULL) AS longitude
FROM (SELECT *, string_split(localisation, ',') AS parts, {number("parts[1]")} AS lat, {number("parts[2]")} AS lon,
             len(parts) = 2 AND abs(lat) <= 90 AND abs(lon) <= 180 AS usable
      FROM stations)
"""

STATION_SLOT_STATS = """
SELECT code_stif_trns, code_stif_arret, libelle_arret, trnc_horr_60, avg(pourcentage_validations) AS pct_avg,
       max(pourcentage_validations) AS pct_max, min(pourcentage_validations) AS pct_min,
       count(*) FILTER (pourcentage_validations > 5) AS nb_saturations
FROM profils
WHERE code_stif_trns IS NOT NULL AND code_stif_arret IS NOT NULL AND libelle_arret IS NOT NULL
  AND trnc_horr_60 IS NOT NULL
GROUP BY ALL
"""

STATS_STATIONS = f"""
SELECT (row_number() OVER (ORDER BY round(avg_pct, 6) DESC, id_station))::INT AS position, *
FROM (SELECT id_station, s.nom_station, count(*) AS nb_records, avg(pct_validations) AS avg_pct,
             max(pct_validations) AS max_pct
      FROM {COMPLETE_PROFILES} JOIN stations s USING (id_station) GROUP BY ALL)
QUALIFY position <= 50
"""

TOP_STATIONS = f"""
SELECT (row_number() OVER (ORDER BY round(pct_avg, 6) DESC, id_station))::INT AS position, id_station,
       {STATION_LABEL} AS station_nom, pct_avg
FROM (SELECT id_station, avg(pourcentage_validations) AS pct_avg FROM {DEFAULTED_PROFILES} GROUP BY id_station) r
QUALIFY position <= 10
"""

SATURATED_STATION_SUMMARY = f"""
SELECT id_station, {STATION_LABEL} AS station_nom, * EXCLUDE (id_station)
FROM (SELECT id_station, first(p.ligne ORDER BY p.ligne, heure, p.jour_type) AS ligne,
             first(p.jour_type ORDER BY p.ligne, heure, p.jour_type) AS jour_type,
             avg(pourcentage_validations) AS pct_avg, max(pourcentage_validations) AS pct_max, count(*) AS occurrences
      FROM {DEFAULTED_PROFILES} p WHERE pourcentage_validations > 7 GROUP BY id_station) r
"""

STATION_COMPLEXES = """
WITH RECURSIVE members AS (
    SELECT code_stif_arret AS id_station, 'zone ' || id_zdc AS link FROM profils
    UNION SELECT unnest(ids_station), 'name ' || num_entree FROM noms_stations),
ids AS (
    SELECT * FROM (SELECT id_station FROM members UNION SELECT id_station FROM validations)
    WHERE id_station IS NOT NULL),
reach(origin, id_station) AS (
    SELECT id_station, id_station FROM ids
    UNION
    SELECT origin, b.id_station FROM reach JOIN members a USING (id_station) JOIN members b USING (link)
    WHERE origin < b.id_station)
SELECT id_station, id_complexe, count(*) OVER complex AS nb_stations,
       coalesce(sum(ridership) OVER complex, 0)::BIGINT AS nb_validations_complexe
FROM (SELECT id_station, min(origin) AS id_complexe FROM reach GROUP BY ALL)
LEFT JOIN (SELECT id_station, sum(nb_validations) AS ridership FROM validations GROUP BY ALL) USING (id_station)
WINDOW complex AS (PARTITION BY id_complexe)
"""
