from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from portillon.sources.atomic import (
    IncrementalTable,
    Journal,
    MissingTableError,
    TableSet,
)
from portillon.sources.scratch import CHECKPOINT_DIR_KEY, materialize
from tests.helpers import assert_same_rows, column

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
SCHEMA = "day date, n int"


def failing(rows):
    return rows.filter(raise_error(lit("planned failure")).isNull())


def test_journal_ignores_partial_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read() == {}
    for version in range(11):
        journal.write({"état": version})
    # Simulate an interrupted write with a truncated file.
    (tmp_path / "draft-interrupted").write_text('{"ét')
    assert journal.read() == {"état": 10}


def test_journal_rejects_stale_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.write({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.write({"by": "second"})
    assert second_writer.read() == {"by": "first"}


def test_replace_all_is_atomic(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    for num_rows in (1, 2, 3):
        tables.replace_all({"a": spark.range(num_rows), "b": spark.range(num_rows)})
    with pytest.raises(Exception, match="planned failure"):
        tables.replace_all({"a": spark.range(9), "b": failing(spark.range(9))})
    assert [tables.read(name).count() for name in tables.names()] == [3, 3]
    assert sorted(path.name for path in (tmp_path / "a").iterdir()) == [
        "copy-0",
        "copy-1",
    ]


def test_concurrent_transactions_can_replace_different_tables(spark, tmp_path):
    with TableSet(spark, str(tmp_path)).transaction() as stage:
        stage("slow", spark.range(1))
        TableSet(spark, str(tmp_path)).replace("quick", spark.range(2))
    assert TableSet(spark, str(tmp_path)).names() == ["quick", "slow"]


def test_replace_can_read_from_target_table(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.create_missing({"a": "id bigint"})
    for _ in range(3):
        tables.replace("a", tables.read("a").union(spark.range(1)))
    tables.create_missing({"a": "id bigint"})
    assert tables.read("a").count() == 3
    with pytest.raises(MissingTableError, match="available"):
        tables.read("b")


@pytest.fixture
def open_table(spark, tmp_path):
    def reopen():
        return IncrementalTable(spark, str(tmp_path), SCHEMA, col("day"))

    reopen().merge(
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], SCHEMA),
        lambda df: df,
        {"batch": 0},
    )
    return reopen


def test_merge_rewrites_only_affected_partitions(spark, open_table):
    original_files = open_table().read([str(MONDAY)]).inputFiles()
    open_table().merge(
        spark.createDataFrame([(TUESDAY, 3)], SCHEMA), lambda df: df, {"batch": 1}
    )
    assert column(open_table().read(), "n") == [1, 2, 3]
    assert open_table().read([str(MONDAY)]).inputFiles() == original_files
    assert open_table().progress == {"batch": 1}


def test_failed_merge_leaves_rows_and_progress_unchanged(spark, open_table):
    with pytest.raises(Exception, match="planned failure"):
        open_table().merge(
            spark.createDataFrame([(TUESDAY, 3)], SCHEMA), failing, {"batch": 1}
        )
    assert column(open_table().read(), "n") == [1, 2]
    assert open_table().progress == {"batch": 0}


def test_emptied_partition_returns_no_stale_rows(spark, open_table):
    partitions = {str(MONDAY), str(TUESDAY)}
    for rows in ([(MONDAY, 3), (TUESDAY, 4)], [(MONDAY, 5)], [], [(TUESDAY, 6)]):
        open_table().rewrite(partitions, spark.createDataFrame(rows, SCHEMA))
        assert_same_rows(open_table().read().collect(), rows)


def test_rewrite_rejects_rows_outside_target_partitions(spark, open_table):
    with pytest.raises(ValueError, match="outside the rewritten periods"):
        open_table().rewrite(
            {str(MONDAY)}, spark.createDataFrame([(TUESDAY, 9)], SCHEMA)
        )
    assert column(open_table().read(), "n") == [1, 2]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        str(Path(checkpoint_dir.removeprefix("file:")))
        in materialize(spark.range(3)).inputFiles()[0]
    )
