from portillon.sources.sizing import ROWS_PER_TASK_KEY
from portillon.streaming.load import stream_line_load
from tests.helpers import (
    assert_matches_sql,
    counts,
    session_options,
    get_job_sql,
    write_sources,
)
from tests.scale.helpers import get_write_plan, get_hash_shuffles


def test_window_aggregation_scales_shuffle_partitions_with_row_count(
    spark, tmp_path, writes
):
    source = write_sources(
        tmp_path,
        validations=counts(*[("2025-01-06", 8, 1, str(n), n) for n in range(200)]),
    )
    with session_options(spark, {ROWS_PER_TASK_KEY: "10"}):
        assert_matches_sql(
            stream_line_load(spark, source), get_job_sql(stream_line_load), source
        )
    assert {
        num_partitions
        for _, num_partitions in get_hash_shuffles(
            get_write_plan(writes, "line_load/rows")
        )
    } == {21}
