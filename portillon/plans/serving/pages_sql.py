"""DuckDB SQL equivalents of the pagination jobs with their default arguments."""

from portillon.plans.cleaning_sql import COMPLETE_MONTHS, COMPLETE_PROFILES, SATURATED
from portillon.plans.medallion.gold_sql import (
    DM_EVOLUTION,
    DM_FREQUENTATION,
    DM_REGULARITE,
    DM_SATURATION_ML,
)


def page_sql(query: str, order_by: str, page: int = 1) -> str:
    """Build the query for a page of 100 rows. DuckDB sorts nulls last in both directions."""
    return f"""
    SELECT row_number() OVER (ORDER BY {order_by}) AS position, *, count(*) OVER () AS total,
           ceil(count(*) OVER () / 100)::BIGINT AS total_pages
    FROM ({query}) ORDER BY position LIMIT 100 OFFSET {100 * (page - 1)}
    """


_LOAD_ORDER = "ligne, id_station, heure, jour_semaine"
_LOAD_MEANS = f"SELECT {_LOAD_ORDER}, nom_station, nb_validations_avg, nb_observations FROM ({DM_FREQUENTATION})"

MART_PAGE = page_sql(DM_FREQUENTATION, _LOAD_ORDER)

PAGE_FREQUENTATION = page_sql(_LOAD_MEANS, _LOAD_ORDER)

THIRD_LOAD_PAGE = page_sql(_LOAD_MEANS, _LOAD_ORDER, page=3)

PAGE_REGULARITE = page_sql(DM_REGULARITE, "date_jour DESC, rang_regularite, ligne")

PAGE_EVOLUTION = page_sql(DM_EVOLUTION, "date_jour DESC, ligne, id_station")

PAGE_SATURATION = page_sql(
    DM_SATURATION_ML, "date_jour DESC, heure DESC, est_saturation DESC, id_releve"
)

_PROFILE_ORDER = "id_station, heure, type_jour, nom_station, pct_validations, ligne"

PAGE_PROFILES_BY_LINE = page_sql(f"SELECT * FROM {COMPLETE_PROFILES}", _PROFILE_ORDER)

SECOND_PAGE_OF_LINE = page_sql(
    f"SELECT * FROM {COMPLETE_PROFILES} WHERE ligne = '400'", _PROFILE_ORDER, page=2
)

PAGE_STATIONS = page_sql("SELECT * FROM stations", "id_station")

PAGE_PUNCTUALITY = page_sql(
    f"SELECT * FROM {COMPLETE_MONTHS}",
    "date_mois DESC, ligne, nom_ligne, taux_ponctualite, ratio_voyageurs_retard",
)

MART_PAGE_INDEX = f"""
SELECT *, ceil(position / 5000)::BIGINT AS page
FROM (
    SELECT *, row_number() OVER (ORDER BY date_jour DESC, heure DESC, est_saturation DESC, id_releve) AS position
    FROM (SELECT id_releve, date_jour, heure, ligne, id_station, nb_validations, {SATURATED} AS est_saturation
          FROM validations))
"""

PROFILE_MARTS_SERVING = f"""
WITH defaulted AS (
    SELECT coalesce(trnc_horr_60, '') AS heure, coalesce(code_stif_trns, '') AS ligne,
           coalesce(code_stif_arret, 0) AS id_station, coalesce(pourcentage_validations, 0) AS share
    FROM profils),
marts AS (
    SELECT 'serving_saturation' AS mart, *, share >= 50 AS saturated FROM defaulted
    UNION ALL SELECT 'lenient_saturation', *, share > 7 FROM defaulted WHERE share > 0
    UNION ALL SELECT 'profile_saturation', heure, ligne, id_station, pct_validations, pct_validations > 5
              FROM (SELECT DISTINCT * FROM {COMPLETE_PROFILES})),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY mart) AS total,
           row_number() OVER (PARTITION BY mart ORDER BY heure DESC, saturated DESC, ligne, id_station, share) AS place
    FROM marts)
SELECT mart, (place + 4999) // 5000 AS page, count(*) AS page_rows, count(*) FILTER (saturated) AS saturated_rows,
       sum(share) AS share_total, arg_min(heure, place) AS first_heure, arg_min(ligne, place) AS first_ligne,
       arg_min(id_station, place) AS first_station, total
FROM numbered GROUP BY ALL
"""
