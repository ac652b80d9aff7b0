"""Validate and load delivered text files, read from ``delivery_dir`` if set and from ``fichiers_csv`` otherwise."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    size,
    try_element_at,
    when,
)

from portillon.functions.parsing import parse_identifier, parse_number
from portillon.operators.accounting import log_counts, row_counts
from portillon.plans.cleaning import all_not_null
from portillon.session import run_concurrently
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.deliveries import (
    LAYOUTS,
    PROFILE_FILES,
    PUNCTUALITY_FILES,
    STATION_FILES,
    find_column_by_name,
    read_delivery_lines,
    fits_header,
    extract_headers,
    is_data_line,
    filter_source_lines,
    parse_lines,
    source_name,
)
from portillon.sources.sinks import overwrite
from portillon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("fichier", "num_ligne")
PROFILE_COLUMNS = (
    "ligne",
    "id_station",
    "nom_station",
    "heure",
    "pct_validations",
    "type_jour",
)

# Raw table name -> (file layout, required non-null columns, output columns).
RAW_TABLES = {
    "validations": (
        PROFILE_FILES,
        tuple(PROFILE_FILES.columns.values()),
        PROFILE_COLUMNS,
    ),
    "stations": (STATION_FILES, ("id_station",), tuple(STATION_FILES.columns.values())),
    "regularite": (
        PUNCTUALITY_FILES,
        ("ligne",),
        tuple(PUNCTUALITY_FILES.columns.values()),
    ),
}


def source_file_check(
    spark: SparkSession, source_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Check that each delivered file has its source's required columns before loading.

    Returns one row per file and required column. Names must match exactly; column order and extra columns are ignored.
    """
    lines = read_delivery_lines(spark, source_dir, delivery_dir)
    required_by_source = map_from_arrays(
        lit([layout.source for layout in LAYOUTS]),
        lit([list(layout.essential) for layout in LAYOUTS]),
    )
    files = (
        lines.groupBy("fichier")
        .agg(count_if(is_data_line()).alias("data_lines"))
        .join(extract_headers(lines), "fichier", "left")
        .withColumn("expected", try_element_at(required_by_source, source_name()))
        .withColumn("missing", coalesce(array_except("expected", "header"), "expected"))
    )
    return files.withColumn("column_name", explode("expected")).select(
        "fichier",
        "column_name",
        (~array_contains("missing", col("column_name"))).alias("present"),
        (size("missing") == 0).alias("file_ok"),
        "data_lines",
    )


def bad_line_quarantine(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Quarantine lines whose field count does not match the header, keeping their raw text and lineage."""
    field_count = col("fields")
    expected_count = col("expected_fields")
    reason = (
        when(field_count > expected_count, "too_many_fields")
        .when(field_count < expected_count, "too_few_fields")
        .otherwise("no_header")
    )
    malformed = (
        parse_lines(read_delivery_lines(spark, source_dir, delivery_dir), {})
        .filter(~field_count.eqNullSafe(expected_count))
        .select(
            *LINEAGE_COLUMNS,
            reason.alias("fault"),
            field_count,
            expected_count,
            "texte"
        )
    )
    return overwrite(malformed, Warehouse(spark, settings).path("quarantine", "lines"))


def raw_layer_build(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load the profile, station and punctuality files into three raw tables and return load statistics per source.

    Values remain strings, with canonical column names. The archive index is counted but not stored.
    """
    warehouse = Warehouse(spark, settings)
    lines = read_delivery_lines(spark, source_dir, delivery_dir)

    def load_raw_table(table: str) -> tuple[str, DataFrame]:
        layout, required, columns = RAW_TABLES[table]
        source_lines = lines.filter(
            col("fichier").startswith(layout.source) & (source_name() == layout.source)
        )
        df = (
            parse_lines(source_lines, layout.positions())
            .filter(all_not_null(*required))
            .select(*columns)
        )
        return layout.source, overwrite(df, warehouse.path("raw_files", table))

    write_counts = row_counts(
        dict(run_concurrently(spark, load_raw_table, RAW_TABLES)),
        "source",
        "rows_written",
    )
    columns_by_source = {layout.source: list(layout.columns) for layout in LAYOUTS}
    read_counts = (
        lines.groupBy(source_name().alias("source"))
        .agg(
            count_distinct("fichier").alias("files"),
            count_if(is_data_line()).alias("rows_read"),
        )
        .filter(col("source").isin(*columns_by_source))
    )
    stats = overwrite(
        read_counts.join(write_counts, "source", "left").fillna(0),
        warehouse.path("raw_files", "account"),
    )
    for row in stats.collect():
        log.info("%s, columns %s", row.asDict(), columns_by_source[row.source])
    return stats


def profile_file_load(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Overwrite the typed profile table with the complete, parseable rows from the profile files."""
    lines = filter_source_lines(
        read_delivery_lines(spark, source_dir, delivery_dir), PROFILE_FILES
    )
    parsed = parse_lines(lines, PROFILE_FILES.positions()).withColumns(
        {
            "id_station": parse_identifier(col("id_station")),
            "pct_validations": parse_number(col("pct_validations")),
        }
    )
    accepted = parsed.filter(fits_header() & all_not_null(*PROFILE_COLUMNS)).select(
        *LINEAGE_COLUMNS, *PROFILE_COLUMNS
    )
    loaded = (
        Warehouse(spark, settings).table_set("loaded").replace("profiles", accepted)
    )
    log_counts("profile files", read=lines.filter(is_data_line()), kept=loaded)
    return loaded


def lenient_profile_ingest(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load profile files, tolerating schema drift. Only lines with extra fields are skipped.

    Missing string columns or fields default to an empty string, and missing or unparseable numbers to 0.
    """
    positions = {
        "ligne": find_column_by_name("code_stif_trns"),
        "id_station": find_column_by_name("code_stif_arret", "id_station"),
        "heure": find_column_by_name("trnc_horr_60"),
        "jour_type": find_column_by_name("cat_jour"),
        "pourcentage_validations": find_column_by_name("pourcentage_validations"),
    }
    numeric_columns = {
        "id_station": parse_identifier(col("id_station")),
        "pourcentage_validations": parse_number(col("pourcentage_validations")),
    }
    parsed = parse_lines(
        filter_source_lines(
            read_delivery_lines(spark, source_dir, delivery_dir), PROFILE_FILES
        ),
        positions,
    )
    filled = (
        parsed.filter(fits_header())
        .select(*LINEAGE_COLUMNS, *positions)
        .withColumns(numeric_columns)
        .fillna("")
        .fillna(0)
    )
    loaded = (
        Warehouse(spark, settings)
        .table_set("loaded")
        .replace("lenient_profiles", filled)
    )
    log_counts("lenient profile files", loaded=loaded)
    return loaded
