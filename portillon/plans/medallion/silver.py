"""The silver table: hourly counts enriched with station, punctuality, calendar, rank and lag columns.

The three windows run first, while rows are still narrow; the wide station attributes are joined last.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek

from portillon.functions.dates import flag, is_school_holiday, weekday_name
from portillon.functions.measures import relative_change_or_zero
from portillon.operators.accounting import log_counts
from portillon.operators.bundles import bundled, unbundled
from portillon.operators.joins import lookup, lookup_partitioned_by
from portillon.operators.ordering import Order, ascending, descending
from portillon.operators.windows import SplitWindow, split_windows
from portillon.plans.cleaning import (
    STATION_COLUMN_MAPPING,
    LINE_DAY_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SLOT_KEY,
    get_current_punctuality,
)
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.scratch import materialize
from portillon.sources.sinks import DATE_PARTITION_COLUMNS, rebalance_by_day
from portillon.sources.sizing import bounded_tasks, can_partition_by
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLES = ("validations", "stations", "regularite")
SILVER_TABLE = "validations_enrichies"
SILVER_COLUMNS = (
    *("id_releve", *SLOT_KEY, "nb_validations"),
    *STATION_COLUMN_MAPPING,
    *("taux_ponctualite", "nb_retards", "delai_moyen_minutes"),
    *("jour_semaine", "jour_nom", "est_vacances"),
    *(
        "rank_station_par_ligne",
        "nb_validations_semaine_precedente",
        "evolution_pct",
        "row_num_temps",
    ),
)

TIME_ORDER = ascending("date_jour", "heure", "id_releve", nulls_first=True)
DAY_ORDER = ascending("date_jour", "ligne", "id_releve", nulls_first=True)
ROWS_PER_WEEK = 7
PREVIOUS_WEEK_COUNT = "nb_validations_semaine_precedente"

# Columns that vary across rows with the same station, line and day.
HOURLY_COLUMNS = (
    "id_releve",
    "heure",
    "nb_validations",
    "rank_station_par_ligne",
    PREVIOUS_WEEK_COUNT,
    "row_num_temps",
)


class WindowColumn(NamedTuple):
    """A window column definition: partition keys, sort order and the function that adds the column."""

    keys: Sequence[str]
    order: Order
    add: Callable[[SplitWindow, DataFrame], DataFrame]


def _add_load_rank(window: SplitWindow, rows: DataFrame) -> DataFrame:
    """Rank rows by descending validation count within each line and hour of day."""
    return window.rank("rank_station_par_ligne", rows)


def _add_evolution(window: SplitWindow, rows: DataFrame) -> DataFrame:
    """Add the count lagged by seven rows per station and hour, and the percentage change from it.

    Seven rows equal one week only for a station on a single line that reports exactly once a day. The marts are
    defined this way; the ``week_over_week`` report compares by calendar date instead.
    """
    return _with_pct_change(
        window.lag(PREVIOUS_WEEK_COUNT, "nb_validations", ROWS_PER_WEEK, rows)
    )


def _with_pct_change(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "evolution_pct",
        relative_change_or_zero(col("nb_validations"), col(PREVIOUS_WEEK_COUNT)),
    )


def _add_time_row_number(window: SplitWindow, rows: DataFrame) -> DataFrame:
    """Add a chronological row number within each station and line."""
    return window.row_number("row_num_temps", rows)


LOAD_RANK = WindowColumn(
    ("ligne", "heure"), descending("nb_validations"), _add_load_rank
)
EVOLUTION = WindowColumn(("id_station", "heure"), DAY_ORDER, _add_evolution)
TIME_ROW_NUMBER = WindowColumn(SERIES_KEY, TIME_ORDER, _add_time_row_number)


def _build_windows(validations: DataFrame, *columns: WindowColumn) -> list[SplitWindow]:
    return split_windows(
        validations,
        [(column.keys, column.order) for column in columns],
        row_id="id_releve",
    )


def with_window_columns(validations: DataFrame, *columns: WindowColumn) -> DataFrame:
    """Add window columns, at the cost of one shuffle each."""
    df = validations
    for column, window in zip(
        columns, _build_windows(validations, *columns), strict=True
    ):
        df = column.add(window, df)
    return df


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the weekday (1 is Sunday), weekday name and school holiday flag derived from ``date_jour``."""
    day = col("date_jour")
    weekday = dayofweek(day)
    return rows.withColumns(
        {
            "jour_semaine": weekday,
            "jour_nom": weekday_name(weekday),
            "est_vacances": flag(is_school_holiday(day)),
        }
    )


def with_punctuality(rows: DataFrame, regularite: DataFrame) -> DataFrame:
    """Join the current punctuality record on line and date."""
    return lookup(rows, get_current_punctuality(regularite), LINE_DAY_KEY)


def get_punctuality_for_validation_days(
    validations: DataFrame, regularite: DataFrame
) -> DataFrame:
    """Return the current punctuality per line for the dates present in ``validations``.

    This small subset of the history is materialized so that Spark uses its actual size when choosing a broadcast join.
    """
    dates = validations.select("date_jour").distinct()
    return materialize(
        get_current_punctuality(regularite.join(dates, "date_jour", "left_semi"))
    )


def enrich(
    validations: DataFrame, stations: DataFrame, regularite: DataFrame
) -> DataFrame:
    """Return exactly one silver row per validations row, including rows with nulls or unmatched join keys.

    Two windows and both joins can be partitioned by station, so for a large table they share one shuffle, and each
    day's hourly rows are packed into one row for ``rebalance_by_day``. If a station is too large for a single task,
    each step shuffles separately and splits the skewed key.
    """
    punctuality = get_punctuality_for_validation_days(validations, regularite)
    if can_partition_by(validations, ["id_station"]):
        rank_window, lag_window, time_window = _build_windows(
            validations, LOAD_RANK, EVOLUTION, TIME_ROW_NUMBER
        )
        rates = lookup(
            validations.select(*SERIES_DAY_KEY).distinct(),
            punctuality,
            LINE_DAY_KEY,
            how="inner",
        )
        df = lookup_partitioned_by(
            LOAD_RANK.add(rank_window, validations),
            rates,
            SERIES_DAY_KEY,
            ["id_station"],
        )
        df = TIME_ROW_NUMBER.add(time_window, EVOLUTION.add(lag_window, df)).drop(
            "evolution_pct", "recu_le"
        )
        daily_bundles = bundled(df, SERIES_DAY_KEY, HOURLY_COLUMNS).join(
            stations, "id_station", "left"
        )
        df = _with_pct_change(
            unbundled(rebalance_by_day(daily_bundles), HOURLY_COLUMNS)
        )
        return with_calendar(df).select(*SILVER_COLUMNS, *DATE_PARTITION_COLUMNS)
    df = lookup(
        with_window_columns(validations, LOAD_RANK, EVOLUTION, TIME_ROW_NUMBER),
        punctuality,
        LINE_DAY_KEY,
    )
    return with_calendar(lookup(df, stations, ["id_station"])).select(*SILVER_COLUMNS)


def build_silver(warehouse: Warehouse, raw_dir: str) -> DataFrame:
    """Overwrite the silver table with enriched rows built from the three tables in ``raw_dir``."""
    raw_dfs = {name: read_table(warehouse.spark, raw_dir, name) for name in RAW_TABLES}
    with bounded_tasks(warehouse.spark, raw_dfs["validations"].count()):
        silver = warehouse.save_silver(SILVER_TABLE, enrich(**raw_dfs))
    log_counts("silver", before_joins=raw_dfs["validations"], after_joins=silver)
    log.info("silver: stored as %s", silver.schema.simpleString())
    return silver.select(*SILVER_COLUMNS)


def silver_build(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Build the silver table in the catalog, partitioned by day, and return its rows."""
    warehouse = Warehouse(spark, settings)
    warehouse.start_stage("silver")
    return build_silver(warehouse, source_dir)
