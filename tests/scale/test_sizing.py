import pytest

from portillon.sources.sizing import ROWS_PER_TASK_KEY, bounded_tasks, can_partition_by
from tests.helpers import session_options

WIDTH = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"


def test_shuffle_partitions_stay_scaled_until_outermost_context_exits(spark):
    original_conf = spark.conf.getAll
    with bounded_tasks(spark, 100_000_000):
        with pytest.raises(InterruptedError), bounded_tasks(spark, 10):
            raise InterruptedError
        assert spark.conf.get(WIDTH) == "201"
    assert spark.conf.getAll == original_conf


def test_preserves_settings_that_produce_smaller_tasks(spark):
    with session_options(spark, {WIDTH: "999", SPLIT: "1k"}), bounded_tasks(
        spark, 100_000_000
    ):
        assert (spark.conf.get(WIDTH), spark.conf.get(SPLIT)) == ("999", "1024")


def test_rejects_skewed_partition_key(spark):
    df = spark.range(100).selectExpr(
        "id % 10 AS even", "if(id < 11, NULL, id) AS skewed"
    )
    with session_options(spark, {ROWS_PER_TASK_KEY: "10"}):
        assert can_partition_by(df, ["even"]) and not can_partition_by(df, ["skewed"])
