"""Non-transactional file sinks. Each writer overwrites the existing data and reads the result back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, month, year

DATE_PARTITION_COLUMNS = ("year", "month", "day")
PARQUET_OPTIONS = {"partitionOverwriteMode": "static"}

# Parquet codecs: the default, and a higher-compression one for tables that hold every hourly count.
QUICK, COMPACT = "snappy", "zstd"


def overwrite(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    compression: str = QUICK,
) -> DataFrame:
    """Write ``df`` as compressed Parquet, partitioned by ``partition_columns``."""
    df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(
        path, partitionBy=partition_columns, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as UTF-8 JSON Lines, including null fields."""
    df.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def with_date_partition_columns(df: DataFrame, date: Column) -> DataFrame:
    """Add the ``DATE_PARTITION_COLUMNS``; they are null for rows without a date."""
    return df.withColumns(
        {"year": year(date), "month": month(date), "day": dayofmonth(date)}
    )


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance for a date-partitioned write: small days produce one file, and large ones are split across tasks."""
    return with_date_partition_columns(df, col("date_jour")).hint(
        "rebalance", *DATE_PARTITION_COLUMNS
    )
