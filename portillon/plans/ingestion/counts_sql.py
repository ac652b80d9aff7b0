"""DuckDB SQL for the hourly count archive and incremental merge."""

from portillon.plans.cleaning_sql import CURRENT_SLOTS

VALIDATIONS_DAILY_FOLDERS = """
SELECT year(date_jour)::INT AS year, month(date_jour)::INT AS month, day(date_jour)::INT AS day, count(*) AS row_count,
       count(DISTINCT id_station) AS stations, sum(nb_validations)::BIGINT AS nb_validations_total
FROM validations GROUP BY date_jour
"""

DAILY_INCREMENTAL_MERGE = f"SELECT * FROM {CURRENT_SLOTS}"
