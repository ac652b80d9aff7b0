"""Partition sizing. Larger tables get more tasks rather than larger ones, which would spill."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from portillon.sources.files import Location
from portillon.sources.tables import resolve_current_path, read_table

# Session config: the target number of rows for one shuffle task to sort or aggregate.
ROWS_PER_TASK_KEY = "spark.portillon.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Spark sizes tasks in compressed bytes, and hourly counts are ten times larger in memory.
_TASK_BYTES = 16 * 2**20

_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_lock = threading.Lock()
_ref_counts: dict[SparkSession, int] = {}
_saved_conf: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for a table of ``row_count`` rows.

    Settings that already produce smaller tasks are kept. Contexts may overlap, including across threads; the
    session config is restored when the last one exits.
    """
    num_tasks = row_count // _get_rows_per_task(spark) + 1
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _lock:
        current_conf = {
            key: spark.conf.get(key, None)
            for key in (*_PARTITION_COUNT_KEYS, *_PARTITION_SIZE_KEYS)
        }
        overrides = {
            key: max(num_tasks, int(count))
            for key in _PARTITION_COUNT_KEYS
            if (count := spark.conf.get(key))
        }
        overrides |= {
            key: min(_TASK_BYTES, parse_bytes(current_conf[key] or str(_TASK_BYTES)))
            for key in _PARTITION_SIZE_KEYS
        }
        _saved_conf.setdefault(spark, current_conf)
        _ref_counts[spark] = _ref_counts.get(spark, 0) + 1
        _configure(spark, overrides)
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                _configure(spark, _saved_conf.pop(spark))


def sized_by_validations(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in ``bounded_tasks``, sized by the row count of ``validations`` when the job starts."""

    @wraps(job)
    def wrapper(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        table_exists = Location(
            spark, resolve_current_path(spark, source_dir, "validations")
        ).exists()
        with bounded_tasks(
            spark,
            read_table(spark, source_dir, "validations").count() if table_exists else 0,
        ):
            return job(spark, source_dir, *args, **kwargs)

    return wrapper


def can_partition_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` needs multiple tasks while each group of ``keys`` fits in a single task."""
    group_sizes_df = df.groupBy(*keys).count()
    max_group_size, total_rows = group_sizes_df.selectExpr(
        "zeroifnull(max(count))", "zeroifnull(sum(count))"
    ).first()
    return max_group_size <= _get_rows_per_task(df.sparkSession) < total_rows


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def _configure(spark: SparkSession, conf: dict) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))
