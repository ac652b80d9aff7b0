"""Streaming ingestion of validations into a date-partitioned landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, when

from portillon.functions.measures import total
from portillon.plans.cleaning import is_complete_count
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.sinks import DATE_PARTITION_COLUMNS, with_date_partition_columns
from portillon.sources.tables import stream_table
from portillon.sources.warehouse import Warehouse
from portillon.streaming.runner import run_stream

ACCEPTED_TABLE = "accepted"
QUARANTINE_TABLE = "quarantine"

# A row is late if it is received at least this many days after its date.
LATE_DAYS = 2


def stream_raw_ingest(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Append validations to date partitions exactly once, quarantine incomplete rows, and return daily metrics.

    A single file sink writes both ``table=accepted`` and ``table=quarantine``, so each batch is read once and
    committed to both atomically. Read them through the sink's root directory, whose metadata log excludes files
    from failed tasks.
    """
    output_dir = Warehouse(spark, settings).path("streams", "landing")
    stream_df = stream_table(
        spark, source_dir, "validations", settings.stream_batch_bytes
    )
    target_table = when(is_complete_count(), ACCEPTED_TABLE).otherwise(QUARANTINE_TABLE)
    is_accepted = col("table") == ACCEPTED_TABLE
    routed_df = with_date_partition_columns(
        stream_df.withColumn("table", target_table), when(is_accepted, col("date_jour"))
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("table", *DATE_PARTITION_COLUMNS)
        .option("path", f"{output_dir}/rows")
    )
    run_stream(writer, output_dir, settings)

    return (
        spark.read.schema(routed_df.schema)
        .parquet(f"{output_dir}/rows")
        .groupBy("date_jour")
        .agg(
            count_if(is_accepted).alias("rows_accepted"),
            count_if(~is_accepted).alias("rows_rejected"),
            count_if(
                is_accepted & (datediff("recu_le", "date_jour") >= LATE_DAYS)
            ).alias("rows_late"),
            total(when(is_accepted, col("nb_validations"))).alias(
                "nb_validations_total"
            ),
        )
    )
