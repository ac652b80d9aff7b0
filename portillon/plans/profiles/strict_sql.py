"""The strict profile marts in DuckDB SQL."""

from portillon.plans.cleaning_sql import COMPLETE_MONTHS, COMPLETE_PROFILES

PROFILE_FREQUENTATION = f"""
SELECT *, row_number() OVER (
           PARTITION BY ligne ORDER BY round(pct_validations_avg, 6) DESC, id_station, nom_station, heure, type_jour
       ) AS rank_station_par_ligne
FROM (SELECT ligne, id_station, nom_station, heure, type_jour, avg(pct_validations) AS pct_validations_avg
      FROM {COMPLETE_PROFILES} GROUP BY ALL)
"""

PROFILE_REGULARITE = f"""
SELECT *, 0 AS nb_retards, 0::DOUBLE AS delai_moyen_minutes,
       row_number() OVER (ORDER BY round(taux_ponctualite, 6), date_mois, ligne, nom_ligne) AS rang_regularite
FROM (SELECT date_mois, ligne, nom_ligne, avg(taux_ponctualite) AS taux_ponctualite FROM {COMPLETE_MONTHS} GROUP BY ALL)
"""

PROFILE_EVOLUTION = f"""
SELECT DATE '2025-02-10' AS date_jour, 'N/A' AS jour_semaine, 'N/A' AS periode_vacances, ligne, id_station, nom_station,
       sum(pct_validations) AS nb_validations_cumul, 0::DOUBLE AS evolution_vs_semaine_precedente
FROM {COMPLETE_PROFILES} GROUP BY ligne, id_station, nom_station
"""

PROFILE_SATURATION = f"""
SELECT DATE '2025-02-10' AS date_jour, ligne, id_station, nom_station, heure, type_jour, pct_validations,
       coalesce(avg(taux_ponctualite), 0) AS taux_ponctualite, false AS is_vacances, false AS jour_ferie,
       pct_validations > 5 AS est_saturation
FROM {COMPLETE_PROFILES} LEFT JOIN {COMPLETE_MONTHS} USING (ligne)
GROUP BY ligne, id_station, nom_station, heure, type_jour, pct_validations
"""

PROFILE_WAREHOUSE_RUN = f"""
SELECT 'profile_frequentation' AS mart, count(*) AS row_count FROM ({PROFILE_FREQUENTATION})
UNION ALL SELECT 'profile_regularite', count(*) FROM ({PROFILE_REGULARITE})
UNION ALL SELECT 'profile_evolution', count(*) FROM ({PROFILE_EVOLUTION})
UNION ALL SELECT 'profile_saturation', count(*) FROM ({PROFILE_SATURATION})
"""
