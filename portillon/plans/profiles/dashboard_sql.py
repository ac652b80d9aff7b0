"""The dashboard marts in DuckDB SQL."""

from portillon.plans.cleaning_sql import DEFAULTED_MONTHS, DEFAULTED_PROFILES

SERVING_FREQUENTATION = f"""
SELECT id_station, ligne, heure, jour_type, pourcentage_validations,
       round_even(pourcentage_validations * 100, 0)::BIGINT AS nb_validations,
       dense_rank() OVER (PARTITION BY ligne ORDER BY pourcentage_validations DESC) AS rang_frequentation
FROM {DEFAULTED_PROFILES}
"""

SERVING_REGULARITE = f"""
SELECT *, dense_rank() OVER (PARTITION BY mois ORDER BY taux_ponctualite) AS rang_regularite FROM {DEFAULTED_MONTHS}
"""

SERVING_EVOLUTION = f"""
SELECT jour_type, ligne, sum(round_even(pourcentage_validations * 100, 0))::BIGINT AS frequentation_cumulee,
       count(*) AS nb_stations,
       CASE jour_type WHEN 'SAMEDI' THEN 'Saturday' WHEN 'DIMANCHE' THEN 'Sunday' ELSE 'Monday' END AS jour_semaine,
       0::DOUBLE AS variation_semaine_precedente
FROM {DEFAULTED_PROFILES} GROUP BY jour_type, ligne
"""

SERVING_SATURATION = f"""
SELECT *, 100::DOUBLE AS taux_ponctualite, (pourcentage_validations >= 50)::INT AS est_saturation
FROM ({SERVING_FREQUENTATION})
"""

SERVING_MARTS_BUILD = f"""
SELECT 'serving_frequentation' AS mart, count(*) AS row_count, NULL::BIGINT AS saturated_rows,
       ['id_station', 'ligne', 'heure', 'jour_type', 'pourcentage_validations', 'nb_validations',
        'rang_frequentation'] AS column_names
FROM profils
UNION ALL
SELECT 'serving_saturation', count(*), count(*) FILTER (pourcentage_validations >= 50),
       ['id_station', 'ligne', 'heure', 'jour_type', 'pourcentage_validations', 'nb_validations',
        'rang_frequentation', 'taux_ponctualite', 'est_saturation']
FROM profils
UNION ALL
SELECT 'serving_regularite', count(*), NULL, ['mois', 'ligne', 'nom_ligne', 'taux_ponctualite', 'rang_regularite']
FROM ponctualite
UNION ALL
SELECT 'serving_evolution', count(*), NULL,
       ['jour_type', 'ligne', 'frequentation_cumulee', 'nb_stations', 'jour_semaine', 'variation_semaine_precedente']
FROM ({SERVING_EVOLUTION})
"""
