"""The data quality rules in DuckDB SQL."""

DQ_RULE_COUNTS = """
WITH slots AS (SELECT h || 'H-' || ((h + 1) % 24) || 'H' AS slot FROM range(24) t(h)),
passes AS (
    SELECT 'validations' AS table_name, count(*) AS rows_checked,
           unnest(['station_present', 'measure_not_negative', 'line_known', 'hour_valid']) AS rule,
           unnest([count(id_station), count(*) FILTER (nb_validations >= 0),
                   count(*) FILTER (ligne IN (SELECT ligne FROM lignes)),
                   count(*) FILTER (heure BETWEEN 0 AND 23)]) AS passed
    FROM validations
    UNION ALL
    SELECT 'profils', count(*),
           unnest(['station_present', 'measure_not_negative', 'line_known', 'hour_valid', 'day_type_known']),
           unnest([count(code_stif_arret), count(*) FILTER (pourcentage_validations >= 0),
                   count(*) FILTER (code_stif_trns IN (SELECT ligne FROM lignes)),
                   count(*) FILTER (trnc_horr_60 IN (SELECT slot FROM slots)),
                   count(*) FILTER (cat_jour IN (SELECT cat_jour FROM jours_types))])
    FROM profils
    UNION ALL
    SELECT 'regularite', count(*), 'punctuality_in_range', count(*) FILTER (taux_ponctualite BETWEEN 0 AND 100)
    FROM regularite)
SELECT table_name, rule, rows_checked, rows_checked - passed AS rows_failed FROM passes
"""

DQ_QUARANTINE = """
SELECT * FROM (
    SELECT id_releve, date_jour, heure, id_station, ligne, nb_validations,
           if(heure BETWEEN 0 AND 23, [], ['hour_valid'])
           || if(ligne IN (SELECT ligne FROM lignes), [], ['line_known'])
           || if(nb_validations >= 0, [], ['measure_not_negative'])
           || if(id_station IS NOT NULL, [], ['station_present']) AS failed_rules
    FROM validations)
WHERE len(failed_rules) > 0
"""
