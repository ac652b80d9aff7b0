"""DuckDB SQL for the strictly validated table loads."""

from portillon.plans.cleaning_sql import (
    COMPLETE_MONTHS,
    COMPLETE_PROFILES,
    DELIVERED_STATIONS,
)

PUNCTUALITY_LOAD = f"SELECT * FROM {COMPLETE_MONTHS}"

WAREHOUSE_LOAD = f"""
SELECT table_name, rows_read, rows_read - accepted AS rows_rejected, rows_loaded FROM (
    SELECT 'stations' AS table_name, (SELECT count(*) FROM arrets) AS rows_read, count(*) AS accepted,
           count(DISTINCT id_station) AS rows_loaded
    FROM {DELIVERED_STATIONS}
    UNION ALL
    SELECT 'validations', (SELECT count(*) FROM profils), count(*), count(*)
    FROM {COMPLETE_PROFILES} SEMI JOIN {DELIVERED_STATIONS} USING (id_station)
    UNION ALL
    SELECT 'regularite', (SELECT count(*) FROM ponctualite), count(*), count(*) FROM {COMPLETE_MONTHS})
"""
