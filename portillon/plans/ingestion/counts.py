"""Store hourly counts in a date-partitioned archive and an incrementally merged table of current counts."""

import logging
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    isnotnull,
    when,
    xxhash64,
)

from portillon.plans.cleaning import (
    current_slots,
    is_complete_count,
    is_valid_hour,
    get_slot_versions,
)
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import Changes, IncrementalTable
from portillon.sources.scratch import materialize
from portillon.sources.sinks import DATE_PARTITION_COLUMNS, rebalance_by_day, overwrite
from portillon.sources.tables import SCHEMAS, resolve_current_path, read_table
from portillon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SLOT_SCHEMA = "date_jour date, heure int, id_station bigint, ligne string, id_releve bigint, nb_validations int"


def validations_daily_folders(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Archive all validations partitioned by year, month and day, and return summary statistics per partition."""
    path = Warehouse(spark, settings).path("archive", "validations")
    archived = overwrite(
        rebalance_by_day(read_table(spark, source_dir, "validations")),
        path,
        DATE_PARTITION_COLUMNS,
    )
    return archived.groupBy(*DATE_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct("id_station").alias("stations"),
        F.sum("nb_validations").alias("nb_validations_total"),
    )


def get_slot_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the incremental table of current slots, partitioned by day and sorted by station."""
    return IncrementalTable(
        spark, path, SLOT_SCHEMA, col("date_jour"), sorted_by=["id_station"]
    )


def daily_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    days_per_delivery: int = 21,
) -> DataFrame:
    """Merge the validations received since the last run into the table of current hourly counts.

    Only new or modified files are read. A backlog is merged in batches of ``days_per_delivery`` arrival dates. Each
    batch rewrites only the affected date partitions and checkpoints a fingerprint of its ids, so an interrupted run
    resumes after the last completed batch. Each slot keeps the row with the highest ``id_releve``, which makes the
    merge idempotent and independent of batch order.
    """
    warehouse = Warehouse(spark, settings)
    table = get_slot_table(spark, warehouse.path("current_counts"))
    manifest = warehouse.table_set("current_counts/ledger")
    listing = spark.read.format("binaryFile").load(
        resolve_current_path(spark, source_dir, "validations")
    )
    files = listing.select("path", "length", "modificationTime")
    pending_files = (
        files.subtract(manifest.read("merged_files")) if manifest.names() else files
    )
    validations = spark.read.schema(SCHEMAS["validations"]).parquet(
        *[file.path for file in pending_files.collect()]
    )

    arrival_date = col("recu_le").cast("date")
    arrivals = _summarize_arrivals(validations, arrival_date)
    fingerprints = arrivals.groupBy("day").agg(
        array(
            F.min("first_id"), F.max("last_id"), F.sum("row_count"), bit_xor("id_hash")
        )
    )
    pending_days = sorted(
        (day, fingerprint)
        for day, fingerprint in fingerprints.collect()
        if table.progress.get(day) != fingerprint
    )
    for batch in map(dict, batched(pending_days, days_per_delivery)):
        first_ids, last_ids, *_ = zip(*batch.values(), strict=True)
        # Ids are assigned on arrival, so filtering on their range lets the scan skip files from other batches.
        in_id_range = col("id_releve").between(min(first_ids), max(last_ids))
        versions = get_slot_versions(
            validations.filter(in_id_range & arrival_date.isin(*batch))
        )
        periods = table.periods_of(
            arrivals.filter(col("day").isin(*batch) & isnotnull("date_jour"))
        )
        table.merge(Changes(versions, periods), current_slots, progress=batch)
        log.info(
            "merged the validations received from %s to %s", min(batch), max(batch)
        )
    manifest.replace("merged_files", files)
    return table.read()


def _summarize_arrivals(validations: DataFrame, arrival_date: Column) -> DataFrame:
    """Aggregate id statistics by arrival ``day`` and ``date_jour`` (null for rows excluded from the merge).

    The result size is bounded by the number of dates, so it is coalesced to a single partition.
    """
    is_valid = is_complete_count() & is_valid_hour() & isnotnull("id_releve")
    summary = validations.groupBy(
        arrival_date.alias("day"), when(is_valid, col("date_jour")).alias("date_jour")
    ).agg(
        F.min("id_releve").alias("first_id"),
        F.max("id_releve").alias("last_id"),
        count("*").alias("row_count"),
        bit_xor(xxhash64("id_releve")).alias("id_hash"),
    )
    return materialize(summary.withColumn("day", col("day").cast("string"))).coalesce(1)
