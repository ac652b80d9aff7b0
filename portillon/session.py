"""Spark session configuration for the jobs, and helpers for parallelism and concurrent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One line or station can account for a third of a table, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and the rows of a hot key compress several times better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A split window's plan lists its range boundaries, which would otherwise be repeated in every plan event.
    "spark.sql.maxPlanStringLength": "1m",
    # Recording the Python call site of every expression dominates the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds JARs to its session, and looking them up slows down every compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "portillon", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to be set at submit time."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_OPTIONS | dict(options or {}))
        .getOrCreate()
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target shuffle task count: the larger of default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_max_tasks(df: DataFrame) -> int:
    """Estimate an upper bound on the task count for ``df`` from shuffle parallelism and input file splits."""
    spark = df.sparkSession
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    num_splits = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            num_splits += (
                len(leaf.relation().inputFiles())
                + leaf.relation().sizeInBytes() // max_split_bytes
            )
    return get_shuffle_parallelism(spark) + num_splits


def create_child_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with isolated temporary views, copying the parent's config and applying ``overrides``."""
    child = spark.newSession()
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if child.conf.get(key, None) != value:
            child.conf.set(key, value)
    return child


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so that none waits on another's straggler tasks.

    All actions finish before this returns or raises. On failure, the first error in input order is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
