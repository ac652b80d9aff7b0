"""DuckDB SQL equivalents of the final streaming alert tables."""

from portillon.plans.cleaning_sql import HOUR_START

STREAM_SATURATION_ALERTS = f"""
WITH hours AS (
    SELECT ligne, id_station, {HOUR_START} AS opens, max(nb_validations) AS peak FROM validations
    WHERE ligne IS NOT NULL AND id_station IS NOT NULL AND date_jour IS NOT NULL AND heure BETWEEN 0 AND 23
      AND nb_validations > 5000
    GROUP BY ALL),
runs AS (
    SELECT *, opens - to_hours(row_number() OVER (PARTITION BY ligne, id_station ORDER BY opens)) AS run FROM hours)
SELECT ligne, id_station, min(opens)::DATE AS date_debut, hour(min(opens))::INT AS heure_debut,
       count(*)::INT AS duree_heures, max(peak) AS nb_validations_max
FROM runs GROUP BY ligne, id_station, run
"""

STREAM_CRITICAL_LINES = """
SELECT date_jour, ligne, min(taux_ponctualite) AS taux_ponctualite_min, count(DISTINCT id_releve) AS nb_saturations,
       max(nb_validations) AS nb_validations_max
FROM validations JOIN regularite USING (date_jour, ligne)
WHERE nb_validations > 5000 AND taux_ponctualite >= 0 AND taux_ponctualite < 80 GROUP BY ALL
"""
