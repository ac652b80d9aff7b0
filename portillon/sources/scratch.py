"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from portillon.sources.files import Location
from portillon.sources.sinks import QUICK, overwrite

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_saved_cleanup_conf: dict[SparkSession, str] = {}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit, and return its URI."""
    scratch_dir = Location(
        spark, f"{_get_checkpoint_dir(spark).rstrip('/')}/portillon-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    return scratch_dir.uri


def _get_checkpoint_dir(spark: SparkSession) -> str:
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def materialize(df: DataFrame, compression: str = QUICK) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, a Parquet table can be counted from its footers, supports column pruning, and gives the
    optimizer accurate size statistics.
    """
    return overwrite(
        df, f"{create_scratch_folder(df.sparkSession)}/rows", compression=compression
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it finishes, instead of waiting for garbage collection.

    A chain of materialized steps then needs only the disk space of its largest step. Contexts may overlap,
    including across threads; the session config is restored when the last one exits.
    """
    with _cleanup_lock:
        _saved_cleanup_conf.setdefault(spark, spark.conf.get(SHUFFLE_CLEANUP_KEY))
        _cleanup_ref_counts[spark] += 1
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(SHUFFLE_CLEANUP_KEY, _saved_cleanup_conf.pop(spark))
