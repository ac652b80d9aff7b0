"""Load hourly count and daily punctuality text files into the two tables that feed the silver and gold layers."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    when,
    zeroifnull,
)

from portillon.functions.parsing import parse_day, parse_integer, parse_measurement
from portillon.operators.accounting import union_all
from portillon.operators.joins import lookup
from portillon.operators.ordering import ascending
from portillon.operators.windows import SplitWindow, split_window
from portillon.plans.cleaning import LINE_DAY_KEY
from portillon.plans.ingestion.files import LINEAGE_COLUMNS
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.atomic import MissingTableError
from portillon.sources.deliveries import (
    COUNT_FILES,
    DAILY_PUNCTUALITY_FILES,
    FileLayout,
    parse_and_validate_lines,
    read_delivery_files,
    source_name,
)
from portillon.sources.files import Location
from portillon.sources.scratch import materialize
from portillon.sources.sinks import COMPACT
from portillon.sources.sizing import bounded_tasks
from portillon.sources.tables import LOADED_TABLES, empty_table
from portillon.sources.warehouse import Warehouse

# Row ids are assigned in file chunks of this many lines, well below what a single task sorts.
STRETCH_LINES = 20_000
_STRETCH = ("fichier", "stretch")


class DatedSource(NamedTuple):
    """Load configuration for a source: file layout, column parsers, required columns, id column and main measure."""

    layout: FileLayout
    parsers: Mapping[str, Callable[[Column], Column]]
    required: tuple[str, ...]
    id_name: str
    measure: str


DATED_SOURCES = (
    DatedSource(
        COUNT_FILES,
        {
            "date_jour": parse_day,
            "heure": parse_integer,
            "id_station": partial(parse_integer, data_type="bigint"),
            "nb_validations": parse_integer,
        },
        tuple(COUNT_FILES.columns.values()),
        "id_releve",
        "nb_validations",
    ),
    DatedSource(
        DAILY_PUNCTUALITY_FILES,
        {
            "date_jour": parse_day,
            "taux_ponctualite": parse_measurement,
            "nb_retards": parse_integer,
            "delai_moyen_minutes": parse_measurement,
        },
        ("ligne",),
        "id_mesure",
        "taux_ponctualite",
    ),
)


def load_dated_files(
    spark: SparkSession,
    delivery_dir: str,
    settings: Settings = TRIAL_RUN,
    received: datetime | None = None,
) -> DataFrame:
    """Overwrite ``validations`` and ``regularite`` from the files in the subdirectories of the same names.

    Unparseable fields become null. Lines missing a required value and entire files missing a column are written to
    ``<source>_quarantine`` with their file, line number and reason. Valid rows get sequential ids in file and line
    order, and counts are timestamped with ``received`` (default: the start of the run date). All four tables are
    committed atomically to the warehouse's ``sources`` directory, which is a valid ``source_dir`` for batch jobs once
    it also has a station table.

    Returns loaded and quarantined row counts, plus the measure's sum and last value, per source, date and transit line.
    """
    for source in DATED_SOURCES:
        if not (Location(spark, delivery_dir) / source.layout.source).exists():
            raise MissingTableError(
                f"{delivery_dir} has no folder {source.layout.source}"
            )
    lines = read_delivery_files(spark, delivery_dir)
    received_at = lit(str(received or settings.run_date)).cast("timestamp_ntz")

    with Warehouse(spark, settings).table_set(
        f"sources/{LOADED_TABLES}"
    ).transaction() as stage:

        def load_source(source: DatedSource) -> DataFrame:
            name = source.layout.source
            parsed = materialize(_cast_and_validate(lines, source), COMPACT)
            accepted = parsed.filter("reason IS NULL").withColumn(
                "stretch", expr(f"num_ligne div {STRETCH_LINES}")
            )
            chunk_offsets, row_count = _compute_chunk_offsets(accepted)
            with bounded_tasks(spark, row_count):
                numbered = _assign_row_ids(
                    accepted, chunk_offsets, source.id_name
                ).withColumn("recu_le", received_at)
                loaded = stage(name, numbered.select(*empty_table(spark, name).columns))
            rejected = parsed.filter("reason IS NOT NULL").select(
                *LINEAGE_COLUMNS, "reason", "texte", *LINE_DAY_KEY
            )
            return _summarize_load(
                source, loaded, stage(f"{name}_quarantine", rejected)
            )

        return union_all(run_concurrently(spark, load_source, DATED_SOURCES))


def _cast_and_validate(lines: DataFrame, source: DatedSource) -> DataFrame:
    """Parse lines into typed columns and add a rejection ``reason``. Only rejected rows keep their raw text."""
    parsed = parse_and_validate_lines(lines, source.layout).withColumns(
        {name: parse(col(name)) for name, parse in source.parsers.items()}
    )
    reason = coalesce(
        "reason",
        *[when(col(name).isNull(), f"no_value: {name}") for name in source.required],
    )
    return parsed.withColumns(
        {"reason": reason, "texte": when(reason.isNotNull(), col("texte"))}
    )


def _compute_chunk_offsets(accepted: DataFrame) -> tuple[DataFrame, int]:
    """Return each chunk's offset (``rows_before``) among its source's accepted rows, and the accepted row count."""
    sizes = materialize(accepted.groupBy(*_STRETCH).agg(count("*").alias("size")))
    chunk_count, row_count = sizes.select(count("*"), zeroifnull(F.sum("size"))).first()
    window = split_window(
        sizes.withColumn("source", source_name()),
        ["source"],
        ascending(*_STRETCH),
        chunk_count,
    )
    return (
        window.running_total("reached", "size").selectExpr(
            *_STRETCH, "reached - size AS rows_before"
        ),
        row_count,
    )


def _assign_row_ids(
    accepted: DataFrame, chunk_offsets: DataFrame, name: str
) -> DataFrame:
    """Assign sequential ids starting at 1, ordered by file and line number.

    Chunks are never empty, so ``rows_before`` identifies each one and the file name need not be shuffled. Each chunk
    fits in a single task, so the window needs no split points.
    """
    window = SplitWindow(
        lookup(accepted, chunk_offsets, _STRETCH),
        ["rows_before"],
        ascending("num_ligne"),
        cuts=[],
    )
    return window.row_number("place").withColumn(
        name, col("rows_before") + col("place")
    )


def _summarize_load(
    source: DatedSource, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    measures = loaded.selectExpr(
        *LINE_DAY_KEY, f"{source.id_name} AS id", f"double({source.measure}) AS measure"
    )
    return (
        measures.unionByName(rejected.select(*LINE_DAY_KEY), allowMissingColumns=True)
        .groupBy(lit(source.layout.source).alias("source"), *LINE_DAY_KEY)
        .agg(
            count("id").alias("rows_loaded"),
            count_if(col("id").isNull()).alias("rows_quarantined"),
            zeroifnull(F.sum("measure")).alias("total"),
            max_by("measure", "id").alias("last_measure"),
        )
    )
