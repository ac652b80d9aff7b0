from datetime import date, datetime

from portillon.plans.ingestion.counts import daily_incremental_merge, get_slot_table
from portillon.sources.tables import read_table
from tests.helpers import assert_same_rows, counts, write_sources


def test_scans_counts_once_for_planning_and_once_per_batch(
    spark, settings, tmp_path, writes, fetches
):
    source = write_sources(
        tmp_path,
        validations=counts(*[(f"2025-01-0{day}", 8, 1, "A", day) for day in (6, 7, 8)]),
    )
    daily_incremental_merge(spark, source, settings, days_per_delivery=1)
    scans = [
        line
        for plan in [*writes.values(), *fetches]
        for line in plan.splitlines()
        if "FileScan parquet" in line
    ]
    # All batches write to the same path, so only the last batch's plan is captured. It is representative of the rest.
    assert len([scan for scan in scans if "validations.parquet" in scan]) == 2


def test_invalid_rows_are_tracked_in_progress_but_create_no_partitions(
    spark, settings, tmp_path
):
    monday = date(2025, 1, 6)
    first_arrival = datetime(2025, 2, 1)
    second_arrival = datetime(2025, 2, 2)
    rows = [
        *[(1, monday, 8, 1, "", -5, first_arrival)] * 2,
        (2, date(2025, 1, 7), 24, 1, "A", 1, first_arrival),
        (3, date(2025, 1, 8), None, 1, "A", 1, first_arrival),
        (4, date(2025, 1, 9), 8, None, "A", 1, first_arrival),
        (None, date(2025, 1, 10), 8, 1, "A", 1, first_arrival),
        (5, date(2025, 1, 11), 8, 1, None, 1, second_arrival),
        (6, None, 8, 1, "A", 1, second_arrival),
        (7, monday, 8, 1, "", None, second_arrival),
    ]
    source = write_sources(tmp_path, validations=rows)
    merged_df = daily_incremental_merge(spark, source, settings, days_per_delivery=1)
    assert_same_rows(merged_df.collect(), [(monday, 8, 1, "", 1, -5)])

    table = get_slot_table(spark, f"{settings.warehouse_dir}/current_counts")
    fingerprints_df = spark.sql(
        "SELECT string(date(recu_le)), array(min(id_releve), max(id_releve), count(*), bit_xor(xxhash64(id_releve))) "
        "FROM {received} GROUP BY 1",
        received=read_table(spark, source, "validations"),
    )
    assert table.periods == [str(monday)] and table.progress == dict(
        fingerprints_df.collect()
    )
