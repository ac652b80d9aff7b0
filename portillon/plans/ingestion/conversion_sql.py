"""DuckDB SQL for the row counts of the converted source tables."""

from portillon.plans.cleaning_sql import station_id_expr
from portillon.plans.ingestion.files_sql import SPLIT_LINES
from portillon.sources.deliveries import (
    PROFILE_FILES,
    PUNCTUALITY_FILES,
    STATION_FILES,
    FileLayout,
)


def _position(layout: FileLayout, name: str) -> str:
    pattern = layout.drifted.get(name, f"^{name}$")
    predicates = (
        f"trim(h) = '{name}'",
        f"lower(trim(h)) = lower('{name}')",
        f"regexp_matches(trim(h), '{pattern}')",
    )
    return f"coalesce({', '.join(f'list_position(list_transform(header, lambda h: {pred}), true)' for pred in predicates)})"


def _field_sql(layout: FileLayout, name: str) -> str:
    return f"nullif(fields[{_position(layout, name)}], '')"


def _validated_lines_sql(layout: FileLayout) -> str:
    key_position = _position(layout, layout.essential[0])
    has_required_columns = " AND ".join(
        f"{_position(layout, name)} IS NOT NULL" for name in layout.essential
    )
    return f"""(
    SELECT *, ({has_required_columns} AND len(fields) <= len(header)
               AND trim(fields[{key_position}], ' ' || chr(65279)) IS DISTINCT FROM trim(header[{key_position}])) IS TRUE AS loaded
    FROM {SPLIT_LINES} WHERE fichier LIKE '{layout.source}/%')"""


_ROW_COUNTS = "count(*) FILTER (loaded) AS row_count, count(*) FILTER (NOT loaded) AS rows_rejected"

SOURCE_TABLES_FROM_FILES = f"""
SELECT 'profils' AS table_name, {_ROW_COUNTS} FROM {_validated_lines_sql(PROFILE_FILES)}
UNION ALL SELECT 'arrets', {_ROW_COUNTS} FROM {_validated_lines_sql(STATION_FILES)}
UNION ALL SELECT 'ponctualite', {_ROW_COUNTS} FROM {_validated_lines_sql(PUNCTUALITY_FILES)}
UNION ALL SELECT 'stations', count(DISTINCT {station_id_expr(_field_sql(STATION_FILES, "ArRId"))}), 0
          FROM {_validated_lines_sql(STATION_FILES)} WHERE loaded
UNION ALL SELECT 'lignes', count(DISTINCT {_field_sql(PUNCTUALITY_FILES, "Ligne")}), 0
          FROM {_validated_lines_sql(PUNCTUALITY_FILES)} WHERE loaded AND {_field_sql(PUNCTUALITY_FILES, "Nom de la ligne")} IS NOT NULL
"""
