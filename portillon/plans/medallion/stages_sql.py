"""The row count report for a full pipeline run in DuckDB SQL."""

from portillon.plans.cleaning_sql import CURRENT_PUNCTUALITY

MEDALLION_RUN = f"""
WITH counts AS (
    SELECT * FROM (SELECT date_jour, heure, id_station, ligne, nb_validations FROM validations)
    WHERE COLUMNS(*) IS NOT NULL)
SELECT 'raw' AS layer, 'validations' AS table_name, count(*) AS row_count FROM counts
UNION ALL SELECT 'raw', 'stations', count(*) FROM stations
UNION ALL SELECT 'raw', 'regularite', count(ligne) FROM regularite
UNION ALL SELECT 'silver', 'validations_enrichies', count(*) FROM counts
UNION ALL SELECT 'gold', 'dm_frequentation', count(DISTINCT (ligne, id_station, heure, isodow(date_jour))) FROM counts
UNION ALL SELECT 'gold', 'dm_regularite', count(taux_ponctualite)
          FROM {CURRENT_PUNCTUALITY} SEMI JOIN counts USING (date_jour, ligne)
UNION ALL SELECT 'gold', 'dm_evolution', count(DISTINCT (date_jour, ligne, id_station)) FROM counts
UNION ALL SELECT 'gold', 'dm_saturation_ml', count(*) FROM counts
"""
