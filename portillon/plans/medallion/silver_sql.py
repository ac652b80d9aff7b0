"""The silver table in DuckDB SQL."""

from portillon.plans.cleaning_sql import (
    CURRENT_PUNCTUALITY,
    SCHOOL_HOLIDAY,
    WEEKDAY,
    WEEKDAY_NAME,
)

SILVER_BUILD = f"""
SELECT id_releve, date_jour, heure, id_station, ligne, nb_validations,
       nom_station, ville, zone_tarifaire, accessibilite, localisation,
       taux_ponctualite, nb_retards, delai_moyen_minutes,
       {WEEKDAY} AS jour_semaine, {WEEKDAY_NAME} AS jour_nom, {SCHOOL_HOLIDAY} AS est_vacances,
       rank_station_par_ligne, earlier AS nb_validations_semaine_precedente,
       CASE WHEN earlier <> 0 THEN 100 * (nb_validations::DOUBLE - earlier) / earlier ELSE 0 END AS evolution_pct,
       row_num_temps
FROM (
    SELECT *,
           rank() OVER (PARTITION BY ligne, heure ORDER BY nb_validations DESC NULLS LAST) AS rank_station_par_ligne,
           lag(nb_validations, 7) OVER (
               PARTITION BY id_station, heure ORDER BY date_jour NULLS FIRST, ligne NULLS FIRST, id_releve) AS earlier,
           row_number() OVER (
               PARTITION BY ligne, id_station ORDER BY date_jour NULLS FIRST, heure NULLS FIRST, id_releve
           ) AS row_num_temps
    FROM validations)
LEFT JOIN stations USING (id_station)
LEFT JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne)
"""
