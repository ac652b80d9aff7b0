"""DuckDB SQL equivalents of the trend reports."""

from portillon.plans.cleaning_sql import CURRENT_PUNCTUALITY, CURRENT_SLOTS, HOUR_START

WEEK_OVER_WEEK = f"""
WITH slots AS {CURRENT_SLOTS},
compared AS (
    SELECT date_jour, heure, id_station, ligne, nb_validations, earlier AS nb_validations_semaine_precedente,
           CASE WHEN earlier <> 0 THEN 100 * (nb_validations::DOUBLE - earlier) / earlier ELSE 0 END AS evolution_pct
    FROM slots
    LEFT JOIN (SELECT date_jour + 7 AS date_jour, heure, id_station, ligne, nb_validations AS earlier FROM slots)
         USING (date_jour, heure, id_station, ligne))
SELECT *, CASE WHEN evolution_pct < -10 THEN 'Forte baisse' WHEN evolution_pct < 0 THEN 'Baisse légère'
               WHEN evolution_pct = 0 THEN 'Stable' ELSE 'Augmentation' END AS tendance
FROM compared
"""

DAY_OVER_DAY = f"""
WITH days AS (SELECT ligne, id_station, date_jour, sum(nb_validations)::BIGINT AS n FROM {CURRENT_SLOTS} GROUP BY ALL)
SELECT ligne, id_station, date_jour, d.n AS frequentation, earlier.n AS frequentation_jour_precedent,
       later.n AS frequentation_jour_suivant, far.n AS frequentation_dans_30_jours,
       CASE WHEN earlier.n <> 0 THEN 100 * (d.n::DOUBLE - earlier.n) / earlier.n ELSE 0 END AS variation_pourcentage
FROM days d
LEFT JOIN (SELECT * REPLACE (date_jour + 1 AS date_jour) FROM days) earlier USING (ligne, id_station, date_jour)
LEFT JOIN (SELECT * REPLACE (date_jour - 1 AS date_jour) FROM days) later USING (ligne, id_station, date_jour)
LEFT JOIN (SELECT * REPLACE (date_jour - 30 AS date_jour) FROM days) far USING (ligne, id_station, date_jour)
"""

MOVING_AVG_3H = f"""
SELECT DISTINCT id_station, date_jour, heure, count(*) OVER w AS nb_observations,
       sum(nb_validations) OVER w / count(*) OVER w AS freq_moving_avg_3h
FROM validations
WHERE date_jour IS NOT NULL AND id_station IS NOT NULL AND nb_validations IS NOT NULL AND heure BETWEEN 0 AND 23
WINDOW w AS (PARTITION BY id_station ORDER BY {HOUR_START} RANGE INTERVAL 2 HOURS PRECEDING)
"""

VARIATION_ALERTS = f"""
WITH days AS (SELECT date_jour, ligne, sum(nb_validations)::BIGINT AS frequentation FROM {CURRENT_SLOTS} GROUP BY ALL)
SELECT date_jour, ligne, frequentation, earlier AS frequentation_semaine_precedente,
       100 * (frequentation::DOUBLE - earlier) / earlier AS variation_pct,
       if(frequentation > earlier, 'hausse', 'baisse') AS alerte, taux_ponctualite
FROM days
JOIN (SELECT date_jour + 7 AS date_jour, ligne, frequentation AS earlier FROM days) USING (date_jour, ligne)
LEFT JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne)
WHERE earlier > 0 AND (5 * frequentation > 6 * earlier OR 5 * frequentation < 4 * earlier)
"""
