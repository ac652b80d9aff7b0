"""Streaming passenger load metrics, updated incrementally as validations arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    hour,
    when,
    window,
)

from portillon.functions.dates import hour_start
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    SLOT_KEY,
    all_not_null,
    current_slots,
    get_current_slots_by_series,
    is_valid_hour,
    get_slot_versions,
)
from portillon.plans.ingestion.counts import get_slot_table
from portillon.plans.labels import with_station_name
from portillon.plans.medallion.marts import LOAD_GROUP_KEYS, LoadMart
from portillon.plans.medallion.silver import with_calendar
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import IncrementalTable
from portillon.sources.sinks import overwrite
from portillon.sources.sizing import sized_by_validations
from portillon.sources.tables import read_table, stream_table
from portillon.sources.warehouse import Warehouse
from portillon.streaming.runner import Progress, is_batch_applied, run_idempotent_stream

# The line load stream drops counts received more than this many hours after the end of their hourly slot.
MONITORED_DELAY_HOURS = 24

WINDOW_SCHEMA = (
    "ligne string, date_debut date, heure_debut int, "
    "nb_observations bigint, nb_validations_total bigint, nb_saturations bigint"
)
WINDOW_TOTALS = ("nb_observations", "nb_validations_total", "nb_saturations")

LOAD_MART_SCHEMA = (
    "ligne string, id_station bigint, heure int, jour_semaine int, nom_station string, "
    "nb_validations_avg double, nb_validations_max int, nb_validations_min int, nb_observations bigint"
)


def _compute_window_contributions(
    counts_df: DataFrame, saturation_threshold: int
) -> DataFrame:
    """Pre-aggregate counts by line and hour, then expand each row into its three-hour sliding windows."""
    hourly_df = counts_df.groupBy(
        "ligne", hour_start(col("date_jour"), col("heure")).alias("hour")
    ).agg(
        count("*").alias("nb_observations"),
        F.sum("nb_validations").alias("nb_validations_total"),
        count_if(col("nb_validations") > saturation_threshold).alias("nb_saturations"),
    )
    window_start = col("window.start")
    return hourly_df.select("*", window("hour", "3 hours", "1 hour")).select(
        "ligne",
        window_start.cast("date").alias("date_debut"),
        hour(window_start).alias("heure_debut"),
        *WINDOW_TOTALS,
    )


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in WINDOW_TOTALS]
    return windows.groupBy("ligne", "date_debut", "heure_debut").agg(*sum_exprs)


@sized_by_validations
def stream_line_load(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Maintain a table of passenger load per line over three-hour windows that slide by one hour.

    Late rows are filtered on their own receipt timestamp rather than on a stream watermark.
    """
    output_dir = Warehouse(spark, settings).path("streams", "line_load")
    window_table = IncrementalTable(spark, output_dir, WINDOW_SCHEMA, col("date_debut"))
    deadline = hour_start(col("date_jour"), col("heure") + 1 + MONITORED_DELAY_HOURS)
    on_time_stream = stream_table(
        spark, source_dir, "validations", settings.stream_batch_bytes
    ).filter(
        all_not_null(*LINE_DAY_KEY, "nb_validations")
        & when(is_valid_hour(), col("recu_le") <= deadline)
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        window_table.merge(
            _compute_window_contributions(batch_df, settings.saturation_threshold),
            _aggregate_windows,
            progress,
        )

    run_idempotent_stream(
        window_table, on_time_stream, process_batch, output_dir, settings
    )
    return window_table.read()


def _weekday_of(day: str) -> str:
    """Map a slot table partition (ISO date) to its mart partition (day of week, Sunday = 1)."""
    return str(date.fromisoformat(day).isoweekday() % 7 + 1)


def _compute_group_deltas(
    incoming_df: DataFrame, existing_df: DataFrame, is_existing_day: Column
) -> DataFrame:
    """Compute each group's sum and slot count deltas, plus the min/max of the new counts and of those they replace."""
    previous_df = existing_df.selectExpr(
        *SLOT_KEY, "id_releve AS old_id", "nb_validations AS old_count"
    )
    joined_df = incoming_df.filter(is_existing_day).join(
        previous_df, list(SLOT_KEY), "left"
    )
    slots_df = joined_df.unionByName(
        incoming_df.filter(~is_existing_day), allowMissingColumns=True
    )
    upserts_df = slots_df.filter("old_id IS NULL OR id_releve > old_id")
    return (
        with_calendar(upserts_df)
        .groupBy(*LOAD_GROUP_KEYS)
        .agg(
            expr("sum(nb_validations) - zeroifnull(sum(old_count)) AS added_total"),
            expr("count_if(old_id IS NULL) AS added_slots"),
            *[
                expr(f"{agg_name}(nb_validations) AS added_{agg_name}")
                for agg_name in ("max", "min")
            ],
            *[
                expr(f"{agg_name}(old_count) AS replaced_{agg_name}")
                for agg_name in ("max", "min")
            ],
        )
    )


def _apply_group_deltas(groups_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Apply deltas to the groups, flagging as ``stale`` any whose min or max was replaced and no new count reaches it."""
    # Each group has one integer count per week, few enough to recover the exact sum from the mean.
    total_expr = "zeroifnull(round(nb_validations_avg * nb_observations)) + zeroifnull(added_total)"
    observations_expr = "zeroifnull(nb_observations) + zeroifnull(added_slots)"
    return groups_df.join(deltas_df, list(LOAD_GROUP_KEYS), "full").selectExpr(
        *LOAD_GROUP_KEYS,
        f"({total_expr}) / ({observations_expr}) AS nb_validations_avg",
        f"{observations_expr} AS nb_observations",
        "greatest(nb_validations_max, added_max) AS nb_validations_max",
        "least(nb_validations_min, added_min) AS nb_validations_min",
        """(replaced_max = nb_validations_max AND added_max < replaced_max
            OR replaced_min = nb_validations_min AND added_min > replaced_min) IS TRUE AS stale""",
    )


def _recompute_stale_min_max(
    groups_df: DataFrame, slot_table: IncrementalTable, incoming_df: DataFrame
) -> DataFrame:
    """Recompute the min/max of stale groups, reading only the slots for their weekdays and station ID range."""
    stale_df = groups_df.filter("stale").drop(
        "nb_validations_max", "nb_validations_min"
    )
    weekdays, *station_bounds = stale_df.agg(
        collect_set("jour_semaine"), F.min("id_station"), F.max("id_station")
    ).first()
    if not weekdays:
        return groups_df
    history_df = slot_table.read(
        [day for day in slot_table.periods if int(_weekday_of(day)) in weekdays]
    ).unionByName(incoming_df)
    history_df = with_calendar(
        history_df.filter(col("id_station").between(*station_bounds))
    )
    matched_df = history_df.join(stale_df, list(LOAD_GROUP_KEYS), "semi")
    stats_df = LoadMart.summarise(with_calendar(current_slots(matched_df)))
    recomputed_df = stale_df.join(
        stats_df.select(*LOAD_GROUP_KEYS, "nb_validations_max", "nb_validations_min"),
        list(LOAD_GROUP_KEYS),
    )
    return groups_df.filter("NOT stale").unionByName(recomputed_df)


@sized_by_validations
def stream_frequentation_upsert(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Upsert streaming validations into the load mart, replacing earlier counts with their corrections.

    Each batch is compared with the existing slots for the days it covers, and the deltas are applied to each group.
    Other days are read only for groups whose min or max was invalidated by a correction. The mart is written before
    the slot table to keep replays idempotent: the deltas can either be recomputed or are already marked as applied.
    """
    output_dir = Warehouse(spark, settings).path("streams", "load_mart")
    slot_table = get_slot_table(spark, f"{output_dir}/slots")
    mart_table = IncrementalTable(
        spark, f"{output_dir}/mart", LOAD_MART_SCHEMA, col("jour_semaine")
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        incoming_df = overwrite(
            get_current_slots_by_series(batch_df), f"{output_dir}/last_batch"
        )
        batch_days = slot_table.periods_of(incoming_df)
        is_existing_day = (
            col("date_jour")
            .cast("string")
            .isin(*batch_days.intersection(slot_table.periods))
        )
        if not is_batch_applied(mart_table, progress):
            weekdays = set(map(_weekday_of, batch_days))
            mart_df = mart_table.read(weekdays)
            groups_df = _apply_group_deltas(
                mart_df,
                _compute_group_deltas(
                    incoming_df, slot_table.read(batch_days), is_existing_day
                ),
            )
            groups_df = _recompute_stale_min_max(
                overwrite(groups_df, f"{output_dir}/last_groups"),
                slot_table,
                incoming_df,
            )
            enriched_df = with_station_name(
                groups_df, read_table(spark, source_dir, "stations")
            )
            mart_table.rewrite(
                weekdays,
                enriched_df.select(*mart_df.columns),
                progress,
                all_filled=True,
            )
        merged_df = current_slots(
            slot_table.read(batch_days).unionByName(incoming_df.filter(is_existing_day))
        )
        slot_table.rewrite(
            batch_days,
            merged_df.unionByName(incoming_df.filter(~is_existing_day)),
            progress,
            all_filled=True,
        )

    versions_stream = get_slot_versions(
        stream_table(spark, source_dir, "validations", settings.stream_batch_bytes)
    )
    run_idempotent_stream(
        slot_table, versions_stream, process_batch, output_dir, settings
    )
    return mart_table.read()
