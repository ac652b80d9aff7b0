"""DuckDB SQL equivalents of the punctuality reports."""

from portillon.plans.cleaning_sql import (
    CURRENT_PUNCTUALITY,
    MONTH,
    MONTHLY_RATES,
    number,
)
from portillon.plans.ingestion.files_sql import SPLIT_LINES, field_sql
from portillon.plans.labels_sql import LINE_LABEL

LINE_REPORTS = f"(SELECT * FROM {MONTHLY_RATES} WHERE ligne <> '')"


def status(rate: str) -> str:
    """Return a SQL expression that maps a punctuality rate to its status."""
    return f"""CASE WHEN {rate} < 80 THEN 'critique' WHEN {rate} < 95 THEN 'a_surveiller'
                    WHEN {rate} >= 95 THEN 'excellent' END"""


DM_REGULARITE_EXACT = f"""
SELECT *, dense_rank() OVER (PARTITION BY date_jour ORDER BY taux_ponctualite) AS rang_regularite,
       CASE WHEN delai_moyen_minutes <= 1 THEN 'bon' WHEN delai_moyen_minutes <= 3 THEN 'attention'
            WHEN delai_moyen_minutes > 3 THEN 'critique' END AS niveau_retard
FROM {CURRENT_PUNCTUALITY} WHERE taux_ponctualite IS NOT NULL
"""

LINES_BELOW_TARGET = f"""
SELECT date_jour, ligne, taux_ponctualite, nb_retards, {status("taux_ponctualite")} AS statut,
       sum(nb_validations)::BIGINT AS nb_validations_total
FROM validations JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne) WHERE taux_ponctualite < 95 GROUP BY ALL
"""

PUNCTUALITY_HISTORY_UNION = f"""
SELECT 'mois' AS grain, {MONTH} AS date_debut, ligne, nom_ligne,
       {number("taux_ponctualite", decimal_comma=True)} AS taux_ponctualite,
       {number("ratio_voyageurs_retard", decimal_comma=True)} AS ratio_voyageurs_retard,
       NULL::INT AS nb_retards, NULL::DOUBLE AS delai_moyen_minutes
FROM ponctualite WHERE ligne <> ''
UNION ALL
SELECT 'jour', date_jour, ligne, NULL, taux_ponctualite, NULL, nb_retards, delai_moyen_minutes
FROM regularite WHERE ligne <> ''
"""

PUNCTUALITY_FILE_RANKING = f"""
WITH lines AS (
    SELECT * REPLACE ([trim(name, ' ') FOR name IN header] AS header)
    FROM {SPLIT_LINES} WHERE fichier LIKE 'ponctualite/%' AND len(fields) <= len(header)),
texts AS (
    SELECT fichier, num_ligne, {field_sql("Date")} AS mois, {field_sql("Ligne")} AS ligne,
           {field_sql("Nom de la ligne")} AS nom_ligne,
           fields[list_position([contains(name, 'Taux de ponctualité') FOR name IN header], true)] AS rate
    FROM lines)
SELECT *, CASE WHEN mois IS NOT NULL AND taux_ponctualite IS NOT NULL
               THEN rank() OVER (PARTITION BY mois ORDER BY taux_ponctualite DESC NULLS LAST) END AS rang_regularite
FROM (SELECT * EXCLUDE (rate), {number("rate", decimal_comma=True)} AS taux_ponctualite FROM texts)
"""

PUNCTUALITY_OVERVIEW = f"""
SELECT count(*) AS nb_observations, count(DISTINCT ligne) AS nb_lignes, count(DISTINCT mois) AS nb_periodes,
       avg(taux_ponctualite) AS taux_ponctualite_avg, {status("round(taux_ponctualite_avg, 6)")} AS statut
FROM {LINE_REPORTS}
"""

LINE_PUNCTUALITY = f"""
SELECT ligne, {LINE_LABEL} AS ligne_nom, taux_ponctualite_avg, {status("round(taux_ponctualite_avg, 6)")} AS statut,
       pire_taux, pire_mois
FROM (SELECT ligne, avg(taux_ponctualite) AS taux_ponctualite_avg, min(taux_ponctualite) AS pire_taux,
             first(mois ORDER BY taux_ponctualite, mois) AS pire_mois
      FROM {LINE_REPORTS} GROUP BY ligne) r
"""

LINE_NAME_PUNCTUALITY = f"""
SELECT ligne, nom_ligne, avg(taux_ponctualite) AS taux_ponctualite_avg, min(date_mois) AS premier_mois,
       max(date_mois) AS dernier_mois
FROM {LINE_REPORTS} WHERE nom_ligne IS NOT NULL GROUP BY ALL
"""

PUNCTUALITY_TREND = f"""
SELECT date_mois, avg(taux_ponctualite) AS taux_ponctualite_avg,
       count(*) FILTER (taux_ponctualite >= 95) AS nb_excellent,
       count(*) FILTER (taux_ponctualite >= 80 AND taux_ponctualite < 95) AS nb_a_surveiller,
       count(*) FILTER (taux_ponctualite < 80) AS nb_critique
FROM {LINE_REPORTS} GROUP BY date_mois
"""

PUNCTUALITY_DETAIL = f"""
SELECT date_mois, ligne, nom_ligne, taux_ponctualite,
       dense_rank() OVER (PARTITION BY date_mois ORDER BY taux_ponctualite) AS rang_regularite,
       {LINE_LABEL} AS ligne_nom, {status("taux_ponctualite")} AS statut
FROM {LINE_REPORTS} r
"""
