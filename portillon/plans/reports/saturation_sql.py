"""DuckDB SQL equivalents of the saturation reports."""

from portillon.plans.cleaning_sql import (
    CURRENT_PUNCTUALITY,
    CURRENT_SLOTS,
    MONTHLY_RATES,
    SATURATED,
)
from portillon.plans.medallion.gold_sql import DM_REGULARITE

SATURATION_LABEL_DISTRIBUTION = f"""
SELECT {SATURATED} AS est_saturation, count(*) AS nb_observations,
       100 * count(*) / (SELECT count(*) FROM validations) AS pct_observations
FROM validations GROUP BY 1
"""

HOURLY_SATURATION_RATE = """
SELECT heure, count(*) AS nb_observations, avg(nb_validations) AS nb_validations_avg,
       count(*) FILTER (nb_validations > 5000) AS nb_saturations, 100 * nb_saturations / count(*) AS saturation_pct,
       CASE WHEN heure IN (7, 8, 9) THEN 'pointe_matin' WHEN heure IN (17, 18, 19) THEN 'pointe_soir'
            ELSE 'creuse' END AS periode
FROM validations WHERE heure IS NOT NULL GROUP BY heure
"""

LINE_SATURATION_RATE = """
WITH lines AS (
    SELECT ligne, count(*) AS n, count(*) FILTER (nb_validations > 5000) AS s
    FROM validations WHERE ligne IS NOT NULL GROUP BY ligne),
rates AS (
    SELECT *, 1000 * s // n AS below, 2 * (1000 * s % n) AS twice_rest,
           below + (twice_rest > n OR (twice_rest = n AND below % 2 = 1))::INT AS tenths
    FROM lines)
SELECT (row_number() OVER (ORDER BY tenths DESC, ligne))::INT AS position, ligne, n AS nb_observations,
       s AS nb_saturations, tenths / 10 AS saturation_pct
FROM rates QUALIFY position <= 15
"""

LINE_SCORECARD = f"""
SELECT ligne, avg(taux_ponctualite) AS regularite_ligne_moyenne, count(DISTINCT id_station) AS nb_stations,
       count(DISTINCT id_station) FILTER (nb_validations > 5000) AS nb_stations_saturees
FROM validations LEFT JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne) GROUP BY ligne
"""

PROBLEM_LINES = f"""
WITH peaks AS (
    SELECT date_jour, ligne, id_station FROM validations WHERE nb_validations IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ligne, heure ORDER BY nb_validations DESC) <= 3)
SELECT date_jour, ligne, taux_ponctualite_avg AS taux_ponctualite, m.rang_regularite::INT AS rang_regularite,
       count(DISTINCT id_station) AS nb_stations_saturees
FROM ({DM_REGULARITE}) m LEFT JOIN peaks USING (date_jour, ligne) WHERE m.rang_regularite <= 3 GROUP BY ALL
"""

STATION_PRIORITIES = f"""
SELECT *, rank() OVER (ORDER BY nb_heures_saturees_en_retard DESC, validations_en_exces DESC) AS rang_reseau,
       rank() OVER (
           PARTITION BY ligne ORDER BY nb_heures_saturees_en_retard DESC, validations_en_exces DESC) AS rang_ligne
FROM (
    SELECT ligne, id_station, nom_station, count(DISTINCT date_jour) AS nb_jours_satures,
           count(*) AS nb_heures_saturees, count(*) FILTER (taux_ponctualite < 95) AS nb_heures_saturees_en_retard,
           sum(nb_validations - 5000)::BIGINT AS validations_en_exces
    FROM {CURRENT_SLOTS} LEFT JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne) LEFT JOIN stations USING (id_station)
    WHERE nb_validations > 5000 GROUP BY ALL)
"""

MONTHLY_LOAD_AND_PUNCTUALITY = f"""
SELECT *, (SELECT avg(taux_ponctualite) FROM {MONTHLY_RATES} p WHERE p.date_mois = v.date_mois AND p.ligne = v.ligne)
          AS taux_ponctualite
FROM (
    SELECT date_trunc('month', date_jour)::DATE AS date_mois, ligne, count(*) AS nb_observations,
           count(*) FILTER (nb_validations > 5000) AS nb_saturations,
           sum(nb_validations)::BIGINT AS nb_validations_total
    FROM validations WHERE date_jour IS NOT NULL AND ligne IS NOT NULL GROUP BY ALL) v
"""
