"""Streaming alerts on validations and punctuality data. Later corrections never retract an alert."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hour,
    make_interval,
    session_window,
    timestamp_diff,
    trunc,
)

from portillon.functions.dates import to_epoch_hour, date_from_epoch_hour, hour_start
from portillon.functions.levels import CRITICAL_PUNCTUALITY
from portillon.plans.cleaning import (
    LINE_DAY_KEY,
    SERIES_KEY,
    all_not_null,
    get_slot_versions,
)
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import IncrementalTable
from portillon.sources.sinks import overwrite
from portillon.sources.tables import stream_table
from portillon.sources.warehouse import Warehouse
from portillon.streaming.runner import Progress, is_batch_applied, run_idempotent_stream

EPISODE_SCHEMA = "ligne string, id_station bigint, date_debut date, heure_debut int, duree_heures int, nb_validations_max int"
LINE_ALERT_SCHEMA = "date_jour date, ligne string, taux_ponctualite_min double, nb_saturations bigint, nb_validations_max int"


def _merge_episodes(episodes_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent episodes per series, using session windows with each duration as the gap."""
    start = hour_start(col("date_debut"), col("heure_debut"))
    sessions_df = episodes_df.groupBy(
        *SERIES_KEY, session_window(start, make_interval(hours="duree_heures"))
    ).agg(F.max("nb_validations_max").alias("nb_validations_max"))
    window_start = col("session_window.start")
    window_end = col("session_window.end")
    return sessions_df.select(
        *SERIES_KEY,
        window_start.cast("date").alias("date_debut"),
        hour(window_start).alias("heure_debut"),
        timestamp_diff("HOUR", window_start, window_end)
        .cast("int")
        .alias("duree_heures"),
        "nb_validations_max",
    )


def _get_episode_date_ranges(episodes_df: DataFrame) -> dict[str, list[str]]:
    """Map each start date to the first and last date whose hours could overlap or extend one of its episodes."""
    start = to_epoch_hour(col("date_debut"), col("heure_debut"))
    date_range = array(
        F.min(date_from_epoch_hour(start - 1)),
        F.max(date_from_epoch_hour(start + col("duree_heures"))),
    ).cast("array<string>")
    return dict(
        episodes_df.groupBy(col("date_debut").cast("string")).agg(date_range).collect()
    )


def _find_overlapping_periods(table: IncrementalTable, days: set[str]) -> set[str]:
    """Return the periods, however old, whose recorded date range includes any of ``days``.

    A period with no recorded range is treated as unbounded.
    """
    date_ranges = {
        period: table.progress.get(period, (str(date.min), str(date.max)))
        for period in table.periods
    }
    return {
        period
        for period, (first, last) in date_ranges.items()
        if any(first <= day <= last for day in days)
    }


def stream_saturation_alerts(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Maintain a table with one alert per run of consecutive saturated hours for each station and line.

    Each saturated row becomes a one-hour episode and is merged with overlapping or adjacent ones, so a late row
    extends an episode or joins two, and a duplicate has no effect.
    """
    output_dir = Warehouse(spark, settings).path("streams", "saturation_alerts")
    episodes_table = IncrementalTable(
        spark, output_dir, EPISODE_SCHEMA, col("date_debut")
    )
    saturated_hours_df = (
        get_slot_versions(
            stream_table(spark, source_dir, "validations", settings.stream_batch_bytes)
        )
        .filter(col("nb_validations") > settings.saturation_threshold)
        .selectExpr(
            *SERIES_KEY,
            *("date_jour AS date_debut", "heure AS heure_debut"),
            *("1 AS duree_heures", "nb_validations AS nb_validations_max"),
        )
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        days = episodes_table.periods_of(batch_df)
        days |= _find_overlapping_periods(episodes_table, days)
        # Materialize first: if only the distinct days are selected, Spark's optimizer skips merging the sessions.
        merged_df = overwrite(
            _merge_episodes(episodes_table.read(days).unionByName(batch_df)),
            f"{output_dir}/last_fused",
        )
        episodes_table.rewrite(
            days, merged_df, {**progress, **_get_episode_date_ranges(merged_df)}
        )

    run_idempotent_stream(
        episodes_table, saturated_hours_df, process_batch, output_dir, settings
    )
    return episodes_table.read()


def _aggregate_alert_signals(signs: DataFrame) -> DataFrame:
    return signs.groupBy(*LINE_DAY_KEY).agg(
        F.min("taux_ponctualite_min").alias("taux_ponctualite_min"),
        F.sum("nb_saturations").alias("nb_saturations"),
        F.max("nb_validations_max").alias("nb_validations_max"),
    )


def stream_critical_lines(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Maintain an alert for each day on which a line is saturated and has critically low punctuality.

    A stream-stream join would pair every saturated count with every rate. Instead, both streams are aggregated
    into one stored row of signals per day and line, and a row with both signals becomes an alert.
    """
    output_dir = Warehouse(spark, settings).path("streams", "critical_lines")
    signals_table, alerts_table = (
        IncrementalTable(
            spark,
            f"{output_dir}/{name}",
            LINE_ALERT_SCHEMA,
            trunc("date_jour", "month"),
        )
        for name in ("signs", "alerts")
    )
    saturated_df = (
        stream_table(spark, source_dir, "validations", settings.stream_batch_bytes)
        .filter(col("nb_validations") > settings.saturation_threshold)
        .selectExpr(
            *LINE_DAY_KEY,
            "1L AS nb_saturations",
            "nb_validations AS nb_validations_max",
        )
    )
    rate = col("taux_ponctualite")
    critical_df = (
        stream_table(spark, source_dir, "regularite", settings.stream_batch_bytes)
        .filter((rate >= 0) & (rate < CRITICAL_PUNCTUALITY))
        .select(*LINE_DAY_KEY, rate.alias("taux_ponctualite_min"))
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        is_replay = is_batch_applied(signals_table, progress)
        months = (
            signals_table.periods_of(batch_df)
            if is_replay
            else signals_table.merge(batch_df, _aggregate_alert_signals, progress)
        )
        alerts_df = signals_table.read(months).filter(
            all_not_null("taux_ponctualite_min", "nb_saturations")
        )
        alerts_table.rewrite(months, alerts_df, progress)

    signals_df = saturated_df.unionByName(critical_df, allowMissingColumns=True).filter(
        all_not_null(*LINE_DAY_KEY)
    )
    run_idempotent_stream(alerts_table, signals_df, process_batch, output_dir, settings)
    return alerts_table.read()
