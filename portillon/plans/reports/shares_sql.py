"""DuckDB SQL equivalents of the profile reports."""

from portillon.plans.cleaning_sql import COMPLETE_PROFILES, DEFAULTED_PROFILES
from portillon.plans.labels_sql import DAY_TYPE_LABEL, LINE_LABEL, STATION_LABEL
from portillon.plans.profiles.dashboard_sql import SERVING_EVOLUTION


def slot_hour_sql(slot: str) -> str:
    """Return a SQL expression that extracts the start hour of a slot."""
    hour_expr = f"try_cast(regexp_extract({slot}, '^([0-9]{{1,2}})H', 1) AS INT)"
    return f"CASE WHEN {hour_expr} <= 23 THEN {hour_expr} END"


PROFILE_KPIS = f"""
SELECT count(DISTINCT id_station) AS nb_stations, count(DISTINCT ligne) AS nb_lignes,
       count(DISTINCT heure) AS nb_creneaux, count(*) AS nb_observations,
       count(*) FILTER (pourcentage_validations < 3) AS nb_faible,
       count(*) FILTER (pourcentage_validations BETWEEN 3 AND 7) AS nb_normal,
       count(*) FILTER (pourcentage_validations > 7) AS nb_sature,
       100 * nb_sature / greatest(nb_observations, 1) AS saturation_pct
FROM {DEFAULTED_PROFILES}
"""

LINE_CHOICES = f"SELECT ligne, {LINE_LABEL} AS ligne_nom FROM (SELECT DISTINCT ligne FROM {DEFAULTED_PROFILES}) r"

STATS_LIGNES = f"""
SELECT ligne, count(*) AS nb_validations_records, avg(pct_validations) AS avg_pct_validations,
       max(pct_validations) AS max_pct_validations, min(pct_validations) AS min_pct_validations,
       count(*) FILTER (pct_validations > 7) AS nb_saturations
FROM {COMPLETE_PROFILES} GROUP BY ligne
"""

TOP_LINES = f"""
SELECT (row_number() OVER (ORDER BY round(pct_avg, 6) DESC, ligne))::INT AS position, ligne,
       {LINE_LABEL} AS ligne_nom, pct_avg
FROM (SELECT ligne, avg(pourcentage_validations) AS pct_avg FROM {DEFAULTED_PROFILES} GROUP BY ligne) r
QUALIFY position <= 10
"""

SATURATIONS_BY_LINE = f"""
SELECT *, {LINE_LABEL} AS ligne_nom
FROM (SELECT ligne, count(*) AS nb_saturations FROM {DEFAULTED_PROFILES}
      WHERE pourcentage_validations > 7 GROUP BY ligne) r
"""

HOURLY_PROFILE = f"""
SELECT *, {slot_hour_sql("creneau")} AS heure,
       CASE WHEN heure IN (7, 8, 9) THEN 'pointe_matin' WHEN heure IN (17, 18, 19) THEN 'pointe_soir'
            WHEN heure IS NOT NULL THEN 'creuse' END AS periode
FROM (SELECT heure AS creneau, count(*) AS nb_observations, avg(pourcentage_validations) AS pct_avg,
             100 * avg((pourcentage_validations > 7)::INT) AS saturation_pct
      FROM {DEFAULTED_PROFILES} GROUP BY heure)
"""

LINE_DAYTYPE_DETAIL = f"""
SELECT (row_number() OVER (ORDER BY round(pct_avg, 6) DESC, ligne, jour_type))::INT AS position, ligne, jour_type,
       {LINE_LABEL} AS ligne_nom, {DAY_TYPE_LABEL} AS jour_nom, pct_avg, pct_max, nb_stations
FROM (SELECT ligne, jour_type, avg(pourcentage_validations) AS pct_avg, max(pourcentage_validations) AS pct_max,
             count(DISTINCT id_station) AS nb_stations
      FROM {DEFAULTED_PROFILES} GROUP BY ALL) r
QUALIFY position <= 30
"""

DAYTYPE_LINE_SHARES = """
SELECT cat_jour, code_stif_trns, coalesce(sum(pourcentage_validations), 0) AS pct_total,
       count(DISTINCT code_stif_arret) AS nb_stations
FROM profils WHERE cat_jour IS NOT NULL AND code_stif_trns IS NOT NULL GROUP BY ALL
"""

SATURATION_PEAKS = f"""
SELECT (row_number() OVER (ORDER BY pourcentage_validations DESC, ligne, id_station, heure, jour_type))::INT
           AS position,
       ligne, {LINE_LABEL} AS ligne_nom, id_station, heure, jour_type, {DAY_TYPE_LABEL} AS jour_nom,
       pourcentage_validations
FROM {DEFAULTED_PROFILES} r WHERE pourcentage_validations > 7 QUALIFY position <= 100
"""

SATURATION_DETAIL = f"""
SELECT id_station, {LINE_LABEL} AS ligne_nom, heure, {DAY_TYPE_LABEL} AS jour_nom,
       round_even(r.pourcentage_validations * 100, 0) / 100 AS pourcentage_validations,
       if(r.pourcentage_validations > 7, 'Oui', 'Non') AS sature
FROM {DEFAULTED_PROFILES} r
"""

LABELLED_PROFILES = f"""
SELECT id_station, {STATION_LABEL} AS station_nom, {LINE_LABEL} AS ligne_nom, {DAY_TYPE_LABEL} AS jour_nom,
       {slot_hour_sql("trnc_horr_60")} AS heure, pourcentage_validations,
       CASE WHEN pourcentage_validations < 3 THEN 'faible' WHEN pourcentage_validations <= 7 THEN 'normal'
            WHEN pourcentage_validations > 7 THEN 'sature' END AS niveau
FROM (SELECT *, code_stif_arret AS id_station, code_stif_trns AS ligne, cat_jour AS jour_type FROM profils) r
"""

DAYTYPE_ROLLUP = f"""
SELECT jour_type, {DAY_TYPE_LABEL} AS jour_nom, frequentation_cumulee,
       (sum(frequentation_cumulee) OVER ())::BIGINT AS frequentation_totale, nb_lignes, n / nb_lignes AS nb_stations_avg
FROM (SELECT jour_type, sum(round_even(pourcentage_validations * 100, 0))::BIGINT AS frequentation_cumulee,
             count(DISTINCT ligne) AS nb_lignes, count(*) AS n
      FROM {DEFAULTED_PROFILES} GROUP BY jour_type) r
"""

EVOLUTION_KPIS = f"""
SELECT coalesce(sum(frequentation_cumulee), 0)::BIGINT AS frequentation_totale,
       count(DISTINCT jour_type) AS nb_jours_types, avg(nb_stations) AS nb_stations_avg,
       avg(variation_semaine_precedente) AS variation_avg
FROM ({SERVING_EVOLUTION})
"""

EVOLUTION_DETAIL = f"""
SELECT jour_type, {DAY_TYPE_LABEL} AS jour_nom, ligne, {LINE_LABEL} AS ligne_nom, frequentation_cumulee, nb_stations
FROM ({SERVING_EVOLUTION}) r
"""
