import pytest

from portillon.operators.windows import MIN_SPLIT_ROWS
from portillon.plans.medallion.silver import silver_build
from portillon.sources.sizing import ROWS_PER_TASK_KEY
from portillon.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    session_options,
    read_source_rows,
    get_job_sql,
)


@pytest.mark.parametrize(
    "options", [{}, {MIN_SPLIT_ROWS: "1", "spark.sql.shuffle.partitions": "40"}]
)
def test_silver_matches_sql_with_shared_shuffles(spark, awkward_dir, options):
    two_task_options = {
        ROWS_PER_TASK_KEY: str(len(read_source_rows(awkward_dir, "validations")) - 1)
    }
    with session_options(
        spark,
        options | two_task_options | {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_matches_sql(
            silver_build(spark, awkward_dir), get_job_sql(silver_build), awkward_dir
        )
