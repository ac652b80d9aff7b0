"""The lenient profile marts in DuckDB SQL."""

from portillon.plans.cleaning_sql import DEFAULTED_MONTHS, DEFAULTED_PROFILES

LENIENT_STATIONS = f"SELECT DISTINCT id_station, nom_station FROM {DEFAULTED_PROFILES}"

LENIENT_TOP_SLOTS = f"""
SELECT ligne, id_station, heure, avg(pourcentage_validations) AS pct_validations_avg, count(*) AS nb_observations
FROM {DEFAULTED_PROFILES} GROUP BY ALL
ORDER BY round(pct_validations_avg, 6) DESC, ligne, id_station, heure LIMIT 10000
"""

LENIENT_REGULARITE = f"""
SELECT mois, nom_ligne, avg(taux_ponctualite) AS taux_ponctualite FROM {DEFAULTED_MONTHS} GROUP BY ALL
"""

LENIENT_EVOLUTION = f"""
SELECT ligne, id_station, sum(round_even(pourcentage_validations * 1000, 0))::BIGINT AS frequentation_cumulee,
       count(*) AS nb_observations
FROM {DEFAULTED_PROFILES} GROUP BY ALL
"""

LENIENT_SATURATION = f"""
SELECT ligne, id_station, heure, round_even(pourcentage_validations * 1000, 0)::BIGINT AS nb_validations,
       pourcentage_validations, (pourcentage_validations > 7)::INT AS est_saturation
FROM {DEFAULTED_PROFILES} WHERE pourcentage_validations > 0
"""

LENIENT_LOAD_RUN = f"""
SELECT 'stations' AS table_name, count(*) AS row_count FROM ({LENIENT_STATIONS})
UNION ALL SELECT 'validations', count(*) FROM profils
UNION ALL SELECT 'regularite', count(*) FROM ponctualite
UNION ALL SELECT 'lenient_top_slots', count(*) FROM ({LENIENT_TOP_SLOTS})
UNION ALL SELECT 'lenient_regularite', count(*) FROM ({LENIENT_REGULARITE})
UNION ALL SELECT 'lenient_evolution', count(*) FROM ({LENIENT_EVOLUTION})
UNION ALL SELECT 'lenient_saturation', count(*) FROM ({LENIENT_SATURATION})
"""
