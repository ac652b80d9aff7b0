"""DuckDB SQL for validating and loading delivered files."""

from portillon.plans.cleaning_sql import station_id_expr, number

HEADERS = r"""(
    SELECT fichier, string_split(regexp_replace(texte, '^\x{FEFF}', ''), ';') AS header
    FROM fichiers_csv WHERE num_ligne = 1)"""

SPLIT_LINES = f"""(
    SELECT *, string_split(texte, ';') AS fields, split_part(fichier, '/', 1) AS source
    FROM fichiers_csv LEFT JOIN {HEADERS} USING (fichier) WHERE num_ligne > 1 AND texte <> '')"""


def field_sql(name: str) -> str:
    """Return a SQL expression that extracts a field from a split line by header name."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


SOURCE_FILE_CHECK = f"""
WITH expected(source, names) AS (VALUES
    ('arrets', ['ArRId', 'ArRName', 'ArRTown']),
    ('profils', ['code_stif_trns', 'code_stif_arret', 'pourcentage_validations']),
    ('ponctualite', ['Date', 'Ligne', 'Taux de ponctualité']),
    ('historique', ['annee', 'reseau_ferre'])),
files AS (
    SELECT fichier, split_part(fichier, '/', 1) AS source, count(*) FILTER (num_ligne > 1 AND texte <> '') AS data_lines
    FROM fichiers_csv GROUP BY ALL),
checks AS (
    SELECT fichier, column_name, coalesce(list_contains(header, column_name), false) AS present, data_lines
    FROM files JOIN (SELECT source, unnest(names) AS column_name FROM expected) USING (source)
    LEFT JOIN {HEADERS} USING (fichier))
SELECT fichier, column_name, present, bool_and(present) OVER (PARTITION BY fichier) AS file_ok, data_lines FROM checks
"""

BAD_LINE_QUARANTINE = f"""
SELECT fichier, num_ligne,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN len(l.fields) > len(header) THEN 'too_many_fields' ELSE 'too_few_fields' END AS fault,
       len(l.fields)::INT AS fields, len(header)::INT AS expected_fields, texte
FROM {SPLIT_LINES} l WHERE len(l.fields) IS DISTINCT FROM len(header)
"""

RAW_LAYER_BUILD = f"""
WITH checked AS (
    SELECT source, CASE source
        WHEN 'profils' THEN {field_sql("code_stif_trns")} || {field_sql("code_stif_res")} || {field_sql("code_stif_arret")}
            || {field_sql("id_zdc")} || {field_sql("libelle_arret")} || {field_sql("cat_jour")} || {field_sql("trnc_horr_60")}
            || {field_sql("pourcentage_validations")}
        WHEN 'arrets' THEN {field_sql("ArRId")}
        WHEN 'ponctualite' THEN {field_sql("Ligne")} END AS required
    FROM {SPLIT_LINES})
SELECT source, files,
       (SELECT count(*) FROM checked j WHERE j.source = s.source) AS rows_read,
       (SELECT count(required) FROM checked j WHERE j.source = s.source) AS rows_written
FROM (SELECT split_part(fichier, '/', 1) AS source, count(DISTINCT fichier) AS files FROM fichiers_csv GROUP BY ALL) s
WHERE source IN ('profils', 'arrets', 'ponctualite', 'historique')
"""

PROFILE_FILE_LOAD = f"""
SELECT * FROM (
    SELECT fichier, num_ligne, {field_sql("code_stif_trns")} AS ligne, {station_id_expr(field_sql("code_stif_arret"))} AS id_station,
           {field_sql("libelle_arret")} AS nom_station, {field_sql("trnc_horr_60")} AS heure,
           {number(field_sql("pourcentage_validations"))} AS pct_validations, {field_sql("cat_jour")} AS type_jour
    FROM {SPLIT_LINES} WHERE fichier LIKE 'profils/%' AND len(fields) <= len(header))
WHERE COLUMNS(*) IS NOT NULL
"""

LENIENT_PROFILE_INGEST = f"""
SELECT fichier, num_ligne, coalesce({field_sql("code_stif_trns")}, '') AS ligne,
       coalesce(CASE WHEN list_contains(header, 'code_stif_arret') THEN {station_id_expr(field_sql("code_stif_arret"))}
                     ELSE {station_id_expr(field_sql("id_station"))} END, 0) AS id_station,
       coalesce({field_sql("trnc_horr_60")}, '') AS heure, coalesce({field_sql("cat_jour")}, '') AS jour_type,
       coalesce({number(field_sql("pourcentage_validations"))}, 0) AS pourcentage_validations
FROM {SPLIT_LINES} WHERE fichier LIKE 'profils/%' AND len(fields) <= len(header)
"""
