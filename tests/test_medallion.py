import logging
from dataclasses import replace
from datetime import date

import pytest
from portillon.plans.medallion.silver import SILVER_TABLE, silver_build
from tests.helpers import column, counts, write_sources


@pytest.fixture
def source(tmp_path):
    rows = counts(
        ("2025-01-06", 8, 1, "A", 5000),
        ("2025-01-07", 8, 1, "A", 5001),
        ("2025-01-07", 9, 1, None, 7),
    )
    return write_sources(
        tmp_path / "source",
        validations=rows,
        regularite=[(1, date(2025, 1, 6), "A", 90.0, 2, 1.5)],
    )


def test_silver_rebuild_overwrites_catalog_table(
    spark, source, settings, tmp_path, caplog
):
    silver_build(
        spark,
        write_sources(
            tmp_path / "old", validations=counts(("2020-05-05", 8, 1, "A", 1))
        ),
        settings,
    )
    with caplog.at_level(logging.INFO, "portillon"):
        silver_build(spark, source, settings)
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {settings.silver_database}.{SILVER_TABLE}"
    )
    assert column(partitions_df, "partition") == [
        "year=2025/month=1/day=6",
        "year=2025/month=1/day=7",
    ]
    for message in ("before_joins=3", "after_joins=3", "rank_station_par_ligne:bigint"):
        assert message in caplog.text
