"""The coverage checks in DuckDB SQL."""

from portillon.plans.cleaning_sql import CURRENT_SLOTS, HOUR_START
from portillon.plans.medallion.silver_sql import SILVER_BUILD

SILVER_CHECKS = f"""
SELECT ligne, heure, count(*) AS row_count, count(DISTINCT id_station) AS stations, count(nom_station) AS rows_named,
       count(DISTINCT jour_semaine)::INT AS weekdays, sum(est_vacances)::BIGINT AS holiday_rows,
       max(rank_station_par_ligne) AS max_rank, count(evolution_pct) AS rows_with_evolution
FROM ({SILVER_BUILD}) GROUP BY ALL
"""

SILVER_CALENDAR_CHECK = f"""
SELECT jour_semaine, jour_nom, est_vacances, count(DISTINCT date_jour) AS days, count(*) AS row_count
FROM ({SILVER_BUILD}) GROUP BY ALL
"""

MISSING_HOURS = f"""
WITH gaps AS (
    SELECT ligne, id_station, reported + INTERVAL 1 HOUR AS opens,
           lead(reported) OVER (PARTITION BY ligne, id_station ORDER BY reported) - INTERVAL 1 HOUR AS closes
    FROM (SELECT ligne, id_station, {HOUR_START} AS reported FROM {CURRENT_SLOTS}))
SELECT ligne, id_station, opens::DATE AS first_date, hour(opens)::INT AS first_heure, closes::DATE AS last_date,
       hour(closes)::INT AS last_heure, date_diff('hour', opens, closes) + 1 AS missing_hours
FROM gaps WHERE opens <= closes
"""
