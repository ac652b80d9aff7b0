import pytest
from portillon.operators.joins import lookup_partitioned_by
from tests.helpers import assert_same_rows


def test_partitioned_lookup_preserves_duplicate_and_unmatched_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, "a")], "k int, j string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a", 5), (None, "a", 6), (2, "a", None), (3, "a", 7)],
        "k int, j string, v int",
    )
    expected = [
        (1, "a", 5),
        (1, "a", 5),
        (1, "b", None),
        (None, "a", 6),
        (2, "a", None),
    ]
    assert_same_rows(
        lookup_partitioned_by(df, lookup_df, ["k", "j"], ["k"]).collect(), expected
    )
