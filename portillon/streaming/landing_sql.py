"""DuckDB reference SQL for the landing stream's final ingestion metrics."""

STREAM_RAW_INGEST = """
SELECT date_jour, count(*) FILTER (accepted) AS rows_accepted, count(*) FILTER (NOT accepted) AS rows_rejected,
       count(*) FILTER (accepted AND recu_le::DATE >= date_jour + 2) AS rows_late,
       coalesce(sum(nb_validations) FILTER (accepted), 0)::BIGINT AS nb_validations_total
FROM (SELECT *, date_jour IS NOT NULL AND heure IS NOT NULL AND id_station IS NOT NULL AND ligne IS NOT NULL
                AND nb_validations IS NOT NULL AS accepted
      FROM validations)
GROUP BY date_jour
"""
