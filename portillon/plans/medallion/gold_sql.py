"""DuckDB SQL for the gold data marts."""

from portillon.plans.cleaning_sql import SATURATED, TURN_OF_YEAR
from portillon.plans.medallion.silver_sql import SILVER_BUILD

DM_FREQUENTATION = f"""
SELECT ligne, id_station, nom_station, heure, jour_semaine, jour_nom,
       avg(nb_validations) AS nb_validations_avg, max(nb_validations) AS nb_validations_max,
       min(nb_validations) AS nb_validations_min, count(*) AS nb_observations
FROM ({SILVER_BUILD}) GROUP BY ALL
"""

DM_REGULARITE = f"""
SELECT *, rank() OVER (PARTITION BY date_jour ORDER BY taux_ponctualite_avg) AS rang_regularite
FROM (
    SELECT date_jour, ligne, max(taux_ponctualite) AS taux_ponctualite_avg,
           sum(nb_retards)::BIGINT AS nb_retards_total, max(delai_moyen_minutes) AS delai_moyen
    FROM ({SILVER_BUILD}) WHERE taux_ponctualite IS NOT NULL GROUP BY ALL)
"""

DM_EVOLUTION = f"""
SELECT date_jour, jour_semaine, jour_nom, est_vacances, ligne, id_station, nom_station,
       sum(nb_validations)::BIGINT AS nb_validations_cumul, avg(evolution_pct) AS evolution_vs_semaine_precedente_pct
FROM ({SILVER_BUILD}) GROUP BY ALL
"""

DM_SATURATION_ML = f"""
SELECT id_releve, date_jour, heure, ligne, id_station, nom_station, nb_validations, taux_ponctualite,
       jour_semaine, jour_nom, est_vacances AS is_vacances, {TURN_OF_YEAR} AS jour_ferie,
       rank_station_par_ligne, {SATURATED} AS est_saturation
FROM ({SILVER_BUILD})
"""

GOLD_MARTS_BUILD = f"""
SELECT mart, row_count, coalesce(control_total, 0)::BIGINT AS control_total FROM (
    SELECT 'dm_frequentation' AS mart, count(*) AS row_count, sum(nb_observations) AS control_total
    FROM ({DM_FREQUENTATION})
    UNION ALL SELECT 'dm_regularite', count(*), sum(nb_retards_total) FROM ({DM_REGULARITE})
    UNION ALL SELECT 'dm_evolution', count(*), sum(nb_validations_cumul) FROM ({DM_EVOLUTION})
    UNION ALL SELECT 'dm_saturation_ml', count(*), sum(est_saturation) FROM ({DM_SATURATION_ML}))
"""
