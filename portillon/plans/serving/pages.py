"""Pagination for marts and source tables. Each page includes the total row and page counts.

A page number below 1 or a page size outside 1 to 10,000 is rejected; a page past the end is empty. With a configured
warehouse, the first request after a table changes rebuilds its page index, and later requests are range reads. A
trial run computes the requested page directly, without storing an index.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from portillon.operators.accounting import union_all
from portillon.operators.ordering import Order, ascending, descending
from portillon.operators.paging import (
    Page,
    PageIndex,
    check_page_number,
    check_page_size,
    page_holding,
    read_page,
)
from portillon.operators.windows import split_window
from portillon.plans.cleaning import (
    parse_complete_months,
    get_complete_profiles,
    filter_by_line,
)
from portillon.plans.medallion.gold import with_load_time
from portillon.plans.medallion.marts import (
    EvolutionMart,
    LoadMart,
    PunctualityMart,
    SaturationMart,
)
from portillon.plans.serving.catalogue import ServedMart, get_served_mart
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.database import replace_content
from portillon.sources.files import Location
from portillon.sources.scratch import materialize
from portillon.sources.sinks import overwrite
from portillon.sources.tables import read_table, table_path
from portillon.sources.warehouse import Warehouse

PAGE_INDEX = ("pages", SaturationMart.name)
PAGE_INDEX_SCHEMA = (
    "id_releve bigint, date_jour date, heure int, ligne string, id_station bigint, nb_validations int, "
    "est_saturation int, position bigint, page bigint"
)

# Pages per partition of the indexed mart. Fetching a page only lists the files in one partition directory.
PAGES_PER_VOLUME = 20_000


def mart_page(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    mart: str = LoadMart.name,
    page: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """Return a page of any gold, profile, lenient or dashboard mart, in that mart's sort order."""
    served_mart = get_served_mart(mart)
    page_request = Page(page, page_size)
    if settings.warehouse_dir:
        return served_mart.index(spark, source_dir, settings).page(page_request)
    rows = materialize(served_mart.rows(spark, source_dir, settings))
    return read_page(rows, served_mart.full_order(rows), page_request)


def page_frequentation(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    page: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """Return a page of the load mart's averages, sorted by line, station, hour and weekday."""
    return mart_page(
        spark, source_dir, settings, LoadMart.name, page, page_size
    ).select(
        *("position", "ligne", "id_station", "heure", "jour_semaine", "nom_station"),
        *("nb_validations_avg", "nb_observations", "total", "total_pages"),
    )


def third_load_page(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Return rows 201 to 300 as an example of ``page_frequentation``."""
    return page_frequentation(spark, source_dir, settings, page=3)


def page_regularite(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    page: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """Return a page of the punctuality mart, latest day first, then least punctual line first."""
    return mart_page(spark, source_dir, settings, PunctualityMart.name, page, page_size)


def page_evolution(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    page: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """Return a page of the daily ridership mart, latest day first, then sorted by line and station."""
    return mart_page(spark, source_dir, settings, EvolutionMart.name, page, page_size)


def page_saturation(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    page: int = 1,
    page_size: int = 100,
) -> DataFrame:
    """Return a page of the saturation mart, latest hour first, then saturated stations first."""
    return mart_page(spark, source_dir, settings, SaturationMart.name, page, page_size)


def _get_source_page(
    rows: DataFrame, order: Order, page: Page, settings: Settings, path: str, name: str
) -> DataFrame:
    """Return a page of ``rows`` from the source table at ``path``, using index ``name`` if a warehouse is set."""
    spark = rows.sparkSession
    if not settings.warehouse_dir:
        return read_page(rows, order, page)
    index = PageIndex(spark, Warehouse(spark, settings).path("page_indexes", name))
    index.refresh(rows, order, f"{path} {Location(spark, path).version()}")
    return index.page(page)


def _build_index_name(table: str, ligne: str | None) -> str:
    return (
        table
        if ligne is None
        else f"{table}-line-{hashlib.sha256(ligne.encode()).hexdigest()}"
    )


def page_profiles_by_line(
    spark: SparkSession,
    source_dir: str,
    ligne: str | None = None,
    page: int = 1,
    page_size: int = 100,
    settings: Settings = TRIAL_RUN,
) -> DataFrame:
    """Return a page of complete profile rows sorted by station and hour slot, optionally filtered by line."""
    rows = filter_by_line(
        get_complete_profiles(read_table(spark, source_dir, "profils")), ligne
    )
    order = ascending(
        "id_station", "heure", "type_jour", "nom_station", "pct_validations", "ligne"
    )
    path = table_path(source_dir, "profils")
    return _get_source_page(
        rows,
        order,
        Page(page, page_size),
        settings,
        path,
        _build_index_name("profils", ligne),
    )


def second_page_of_line(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Return rows 101 to 200 of line 400 as an example of ``page_profiles_by_line``."""
    return page_profiles_by_line(spark, source_dir, "400", page=2, settings=settings)


def page_stations(
    spark: SparkSession,
    source_dir: str,
    page: int = 1,
    page_size: int = 100,
    settings: Settings = TRIAL_RUN,
) -> DataFrame:
    """Return a page of the station table, sorted by id."""
    rows = read_table(spark, source_dir, "stations")
    path = table_path(source_dir, "stations")
    return _get_source_page(
        rows, ascending("id_station"), Page(page, page_size), settings, path, "stations"
    )


def page_punctuality(
    spark: SparkSession,
    source_dir: str,
    ligne: str | None = None,
    page: int = 1,
    page_size: int = 100,
    settings: Settings = TRIAL_RUN,
) -> DataFrame:
    """Return a page of complete monthly punctuality rows, latest month first, optionally filtered by line."""
    rows = filter_by_line(
        parse_complete_months(read_table(spark, source_dir, "ponctualite")), ligne
    )
    order = descending("date_mois") + ascending(
        "ligne", "nom_ligne", "taux_ponctualite", "ratio_voyageurs_retard"
    )
    path = table_path(source_dir, "ponctualite")
    return _get_source_page(
        rows,
        order,
        Page(page, page_size),
        settings,
        path,
        _build_index_name("ponctualite", ligne),
    )


def profile_marts_serving(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    marts: Sequence[str] = (
        "profile_saturation",
        "lenient_saturation",
        "serving_saturation",
    ),
    page_size: int = 5000,
) -> DataFrame:
    """Index marts for pagination, publish them if a database is configured, and return per-page statistics.

    A statistic is null if the mart lacks the column it needs. Afterwards, ``mart_page`` serves individual pages
    from the indexes, and ``sql_over_marts`` runs SQL queries against the marts.
    """
    check_page_size(page_size)

    def index_and_publish(served_mart: ServedMart) -> DataFrame:
        index = served_mart.index(spark, source_dir, settings)
        if settings.database:
            replace_content(
                with_load_time(index.rows().drop("position")),
                settings.database,
                served_mart.name,
            )
        return _summarize_pages(index, page_size).select(
            lit(served_mart.name).alias("mart"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            index_and_publish,
            [get_served_mart(name) for name in dict.fromkeys(marts)],
        )
    )


def _summarize_pages(index: PageIndex, page_size: int) -> DataFrame:
    rows = index.rows()

    def coalesce_existing_columns(data_type: str, *column_names: str) -> Column:
        return coalesce(
            *[name for name in column_names if name in rows.columns], lit(None)
        ).cast(data_type)

    return rows.groupBy(page_holding("position", page_size).alias("page")).agg(
        count("*").alias("page_rows"),
        F.sum(coalesce_existing_columns("int", "est_saturation")).alias(
            "saturated_rows"
        ),
        F.sum(
            coalesce_existing_columns(
                "double", "pct_validations", "pourcentage_validations"
            )
        ).alias("share_total"),
        min_by(coalesce_existing_columns("string", "heure"), "position").alias(
            "first_heure"
        ),
        min_by(coalesce_existing_columns("string", "ligne"), "position").alias(
            "first_ligne"
        ),
        min_by(coalesce_existing_columns("bigint", "id_station"), "position").alias(
            "first_station"
        ),
        lit(index.total).cast("bigint").alias("total"),
    )


def mart_page_index(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    page_size: int = 5000,
) -> DataFrame:
    """Write all labelled counts with row and page numbers in serving order, so any page can be fetched directly."""
    check_page_size(page_size)
    mart = SaturationMart(settings)
    validations = read_table(spark, source_dir, "validations").select(
        "id_releve", "date_jour", "heure", "ligne", "id_station", "nb_validations"
    )
    indexed_df = (
        split_window(mart.with_label(validations), [], mart.serving_order)
        .row_number("position")
        .withColumn("page", page_holding("position", page_size))
        .withColumn("volume", page_holding("page", PAGES_PER_VOLUME))
        .sortWithinPartitions("volume", "position")
    )
    return overwrite(
        indexed_df, Warehouse(spark, settings).path(*PAGE_INDEX), ["volume"]
    ).drop("volume")


def indexed_page(spark: SparkSession, settings: Settings, page: int) -> DataFrame:
    """Read one page from the output of ``mart_page_index``, relying on Parquet statistics for data skipping."""
    check_page_number(page)
    index_dir = Location(spark, Warehouse(spark, settings).finished_path(*PAGE_INDEX))
    partition_dir = index_dir / f"volume={(page - 1) // PAGES_PER_VOLUME + 1}"
    paths = [partition_dir.uri] if partition_dir.exists() else []
    return (
        spark.read.schema(PAGE_INDEX_SCHEMA).parquet(*paths).filter(col("page") == page)
    )
