"""The ridership reports in DuckDB SQL."""

from portillon.plans.cleaning_sql import (
    SCHOOL_HOLIDAY,
    TURN_OF_YEAR,
    WEEKDAY,
    WEEKDAY_NAME,
)

HOURLY_TOTALS = """
SELECT heure, id_station, ligne, sum(nb_validations)::BIGINT AS freq_total, avg(nb_validations) AS freq_moyenne,
       max(nb_validations) AS freq_max,
       CASE WHEN freq_moyenne < 1000 THEN 'faible' WHEN freq_moyenne <= 5000 THEN 'normal'
            WHEN freq_moyenne > 5000 THEN 'sature' END AS niveau
FROM validations GROUP BY heure, id_station, ligne
"""

PEAK_BY_LINE_HOUR = f"""
SELECT ligne, heure, {WEEKDAY_NAME} AS jour_nom, max(nb_validations) AS nb_validations_max FROM validations GROUP BY ALL
"""

BUSIEST_STATIONS_BY_HOUR = """
SELECT ligne, heure, id_station, nom_station, nb_validations_avg,
       (rank() OVER (PARTITION BY ligne, heure ORDER BY nb_validations_avg DESC))::INT AS rang
FROM (
    SELECT * FROM (
        SELECT ligne, heure, id_station, sum(nb_validations)::DOUBLE / count(nb_validations) AS nb_validations_avg
        FROM validations GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN stations USING (id_station)
QUALIFY rang <= 3
"""

FIRST_10_OBSERVATIONS = """
SELECT id_releve, ligne, id_station, date_jour, heure, nb_validations,
       (row_number() OVER (
           PARTITION BY ligne, id_station ORDER BY date_jour NULLS FIRST, heure NULLS FIRST, id_releve
       ))::INT AS row_num_temps
FROM validations QUALIFY row_num_temps <= 10
"""

HOLIDAY_EFFECT = f"""
SELECT {SCHOOL_HOLIDAY} AS est_vacances, {WEEKDAY_NAME} AS jour_nom, isodow(date_jour)::INT AS jour_ordre,
       count(*) AS nb_jours_station, avg(n) AS nb_validations_cumul_avg
FROM (SELECT date_jour, ligne, id_station, sum(nb_validations) AS n FROM validations GROUP BY ALL)
WHERE date_jour IS NOT NULL AND n IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PROFILE = f"""
SELECT isodow(date_jour)::INT AS jour_ordre, {WEEKDAY_NAME} AS jour_nom, count(*) AS nb_jours_ligne,
       avg(n) AS frequentation_avg
FROM (SELECT date_jour, ligne, sum(nb_validations) AS n FROM validations GROUP BY ALL)
WHERE date_jour IS NOT NULL AND n IS NOT NULL GROUP BY ALL
"""

DAYGROUP_DIFFERENCE = f"""
SELECT *, 100 * (moyenne_weekend - moyenne_semaine) / nullif(moyenne_semaine, 0) AS ecart_weekend_pct,
       100 * (moyenne_vacances - moyenne_semaine) / nullif(moyenne_semaine, 0) AS ecart_vacances_pct
FROM (
    SELECT ligne, avg(nb_validations) FILTER (holiday = 0 AND isodow(date_jour) <= 5) AS moyenne_semaine,
           avg(nb_validations) FILTER (holiday = 0 AND isodow(date_jour) > 5) AS moyenne_weekend,
           avg(nb_validations) FILTER (holiday = 1) AS moyenne_vacances
    FROM (SELECT *, {SCHOOL_HOLIDAY} AS holiday FROM validations)
    WHERE date_jour IS NOT NULL AND ligne IS NOT NULL AND nb_validations IS NOT NULL GROUP BY ligne)
"""

# Easter is computed here by the Meeus-Jones-Butcher rule, independently of the rule that the report uses.
HOLIDAY_CALENDAR = f"""
WITH days AS (
    SELECT date_jour, year(date_jour) AS y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n,
           make_date(y, n // 31, n % 31 + 1) AS easter
    FROM (SELECT date_jour FROM validations UNION SELECT date_jour FROM regularite) WHERE date_jour IS NOT NULL)
SELECT date_jour, {WEEKDAY} AS jour_semaine, {SCHOOL_HOLIDAY} AS est_vacances, {TURN_OF_YEAR} AS jour_ferie_simple,
       (month(date_jour) * 100 + day(date_jour) IN (101, 501, 508, 714, 815, 1101, 1111, 1225)
        OR date_jour - easter IN (1, 39, 50))::INT AS jour_ferie,
       (SELECT sum(nb_validations)::BIGINT FROM validations v WHERE v.date_jour = d.date_jour) AS nb_validations_total
FROM days d
"""
