"""DuckDB reference SQL for the final state of the streaming load tables."""

from portillon.plans.cleaning_sql import CURRENT_SLOTS, HOUR_START, WEEKDAY

STREAM_LINE_LOAD = f"""
SELECT ligne, opens::DATE AS date_debut, hour(opens)::INT AS heure_debut, count(*) AS nb_observations,
       sum(nb_validations)::BIGINT AS nb_validations_total, count(*) FILTER (nb_validations > 5000) AS nb_saturations
FROM (SELECT ligne, nb_validations, {HOUR_START} - to_hours(unnest([0, 1, 2])) AS opens FROM validations
      WHERE ligne IS NOT NULL AND nb_validations IS NOT NULL AND heure BETWEEN 0 AND 23
        AND recu_le <= {HOUR_START} + INTERVAL 25 HOURS)
GROUP BY ALL
"""

STREAM_FREQUENTATION_UPSERT = f"""
SELECT ligne, id_station, heure, {WEEKDAY} AS jour_semaine, nom_station, avg(nb_validations) AS nb_validations_avg,
       max(nb_validations) AS nb_validations_max, min(nb_validations) AS nb_validations_min,
       count(*) AS nb_observations
FROM {CURRENT_SLOTS} LEFT JOIN stations USING (id_station) GROUP BY ALL
"""
