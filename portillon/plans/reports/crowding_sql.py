"""The correlation between crowding and punctuality in DuckDB SQL."""

from portillon.plans.cleaning_sql import CURRENT_SLOTS

_BOTH_HAVE_VARIANCE = "min(day_load) < max(day_load) AND min(rate) < max(rate)"

CROWDING_PUNCTUALITY_LINK = f"""
WITH loads AS (
    SELECT date_jour, ligne, sum(nb_validations)::DOUBLE AS day_load, max(nb_validations) > 5000 AS saturated
    FROM {CURRENT_SLOTS} GROUP BY ALL),
rates AS (
    SELECT date_jour, ligne, taux_ponctualite AS rate FROM regularite
    QUALIFY id_mesure = max(id_mesure) OVER (PARTITION BY date_jour, ligne))
SELECT ligne, count(*) AS nb_jours, count(*) FILTER (saturated) AS nb_jours_satures,
       avg(rate) FILTER (saturated) AS taux_jours_satures, avg(rate) FILTER (NOT saturated) AS taux_autres_jours,
       CASE WHEN {_BOTH_HAVE_VARIANCE} THEN corr(rate, day_load) END AS correlation,
       CASE WHEN {_BOTH_HAVE_VARIANCE} THEN 1000 * regr_slope(rate, day_load) END AS pente
FROM loads JOIN rates USING (date_jour, ligne) WHERE rate BETWEEN 0 AND 100 GROUP BY ligne
"""
