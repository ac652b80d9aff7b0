"""Shared DuckDB SQL expressions and subqueries for cleaning the source tables."""


def number(expr: str, *, decimal_comma: bool = False) -> str:
    """Return a SQL expression that parses a plain decimal number."""
    separator = "[.,]" if decimal_comma else "[.]"
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]+({separator}[0-9]+)? *') "
        f"THEN try_cast(replace({expr}, ',', '.') AS DOUBLE) END"
    )


def station_id_expr(expr: str) -> str:
    """Return a SQL expression that parses a station id."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,18}} *') THEN try_cast({expr} AS BIGINT) END"


MONTH = "CASE WHEN regexp_full_match(mois, '[0-9]{4}-(0[1-9]|1[0-2])') THEN try_cast(mois || '-01' AS DATE) END"
WEEKDAY = "(dayofweek(date_jour) + 1)::INT"
WEEKDAY_NAME = "['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(date_jour)]"
SCHOOL_HOLIDAY = "CASE WHEN month(date_jour) IN (2, 4, 7, 8) OR (month(date_jour) = 12 AND day(date_jour) >= 20) THEN 1 ELSE 0 END"
TURN_OF_YEAR = "CASE WHEN dayofyear(date_jour) IN (1, 365) THEN 1 ELSE 0 END"
SATURATED = "CASE WHEN nb_validations > 5000 THEN 1 ELSE 0 END"
HOUR_START = "date_jour + to_hours(heure)"

CURRENT_SLOTS = """(
    SELECT date_jour, heure, id_station, ligne, id_releve, nb_validations FROM validations
    WHERE date_jour IS NOT NULL AND id_station IS NOT NULL AND ligne IS NOT NULL AND nb_validations IS NOT NULL
      AND heure BETWEEN 0 AND 23
    QUALIFY row_number() OVER (PARTITION BY date_jour, heure, id_station, ligne ORDER BY id_releve DESC) = 1)"""

CURRENT_PUNCTUALITY = """(
    SELECT * EXCLUDE (id_mesure) FROM regularite WHERE date_jour IS NOT NULL AND ligne IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_jour, ligne ORDER BY id_mesure DESC) = 1)"""

COMPLETE_PROFILES = """(
    SELECT code_stif_trns AS ligne, code_stif_arret AS id_station, libelle_arret AS nom_station,
           trnc_horr_60 AS heure, cat_jour AS type_jour, pourcentage_validations AS pct_validations
    FROM profils
    WHERE code_stif_trns <> '' AND libelle_arret <> '' AND trnc_horr_60 <> '' AND cat_jour <> ''
      AND code_stif_arret IS NOT NULL AND pourcentage_validations IS NOT NULL)"""

DEFAULTED_PROFILES = """(
    SELECT coalesce(code_stif_trns, '') AS ligne, coalesce(code_stif_arret, 0) AS id_station,
           coalesce(libelle_arret, '') AS nom_station, coalesce(trnc_horr_60, '') AS heure,
           coalesce(cat_jour, '') AS jour_type, coalesce(pourcentage_validations, 0) AS pourcentage_validations
    FROM profils)"""

COMPLETE_MONTHS = f"""(
    SELECT * FROM (
        SELECT {MONTH} AS date_mois, ligne, nom_ligne, {number("taux_ponctualite")} AS taux_ponctualite,
               {number("ratio_voyageurs_retard")} AS ratio_voyageurs_retard
        FROM ponctualite WHERE ligne <> '' AND nom_ligne <> '')
    WHERE COLUMNS(*) IS NOT NULL)"""

DEFAULTED_MONTHS = f"""(
    SELECT coalesce(mois, '') AS mois, coalesce(ligne, '') AS ligne, coalesce(nom_ligne, '') AS nom_ligne,
           coalesce({number("taux_ponctualite")}, 0) AS taux_ponctualite
    FROM ponctualite)"""

MONTHLY_RATES = f"""(
    SELECT * FROM (
        SELECT mois, {MONTH} AS date_mois, ligne, nom_ligne,
               {number("taux_ponctualite", decimal_comma=True)} AS taux_ponctualite
        FROM ponctualite)
    WHERE date_mois IS NOT NULL AND taux_ponctualite IS NOT NULL)"""

DELIVERED_STATIONS = f"""(
    SELECT num_arret, {station_id_expr("arrid")} AS id_station, nullif(arrname, '') AS nom_station,
           nullif(arrtown, '') AS ville, nullif(arrfarezone, '') AS zone_tarifaire,
           nullif(arraccessibility, '') AS accessibilite, nullif(arrgeopoint, '') AS localisation
    FROM arrets WHERE id_station IS NOT NULL)"""
