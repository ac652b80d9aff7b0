"""Parsing of delivered text files: ``;``-delimited, unquoted, with headers that vary between files.

Spark's CSV reader applies one header to every file in a directory. Here the files are read as a table of numbered
lines, and each line is joined to its own file's header, so a file of any size can be parsed in parallel.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullifzero,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)

from portillon.functions.evaluation import prevent_inlining
from portillon.functions.parsing import empty_as_null
from portillon.operators.joins import lookup
from portillon.sources.scratch import materialize
from portillon.sources.sinks import COMPACT
from portillon.sources.tables import read_table

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class FileLayout:
    """The expected columns of a source's files. All are strings until cast during loading."""

    source: str
    columns: Mapping[str, str]
    essential: tuple[str, ...]
    drifted: Mapping[str, str] = field(default_factory=dict)

    def positions(self) -> dict[str, Column]:
        """Map each canonical column name to its position in the file header."""
        return {
            canonical: find_column_by_name(name)
            for name, canonical in self.columns.items()
        }

    def position_despite_drift(self, name: str) -> Column:
        """Find a column's position by exact name, then case-insensitively, then by its ``drifted`` pattern."""
        patterns = [
            rf"(?iu)^\Q{name}\E$",
            *([self.drifted[name]] if name in self.drifted else []),
        ]
        return coalesce(find_column_by_name(name), *map(column_matching, patterns))


# Each layout lists the source directory, the mapping from header names to canonical names, the required columns,
# and patterns for the alternative header names that some deliveries use.
PROFILE_FILES = FileLayout(
    "profils",
    {
        "code_stif_trns": "ligne",
        "code_stif_res": "reseau",
        "code_stif_arret": "id_station",
        "id_zdc": "id_zone",
        "libelle_arret": "nom_station",
        "cat_jour": "type_jour",
        "trnc_horr_60": "heure",
        "pourcentage_validations": "pct_validations",
    },
    ("code_stif_trns", "code_stif_arret", "pourcentage_validations"),
    {
        "code_stif_arret": "^id_station$",
        "libelle_arret": "^nom_station$",
        "pourcentage_validations": "^pourc.*_valid",
    },
)
STATION_FILES = FileLayout(
    "arrets",
    {
        "ArRId": "id_station",
        "ArRName": "nom_station",
        "ArRTown": "ville",
        "ArRFareZone": "zone_tarifaire",
        "ArRAccessibility": "accessibilite",
        "ArRGeopoint": "localisation",
    },
    ("ArRId", "ArRName", "ArRTown"),
)
PUNCTUALITY_FILES = FileLayout(
    "ponctualite",
    {
        "Date": "mois",
        "Ligne": "ligne",
        "Nom de la ligne": "nom_ligne",
        "Taux de ponctualité": "taux_ponctualite",
        "Nombre de voyageurs à l'heure pour un voyageur en retard": "ratio_voyageurs_retard",
    },
    ("Date", "Ligne", "Taux de ponctualité"),
    {"Taux de ponctualité": "(?i)^taux.*ponctualit"},
)
ARCHIVE_INDEX_FILES = FileLayout(
    "historique",
    {"annee": "annee", "reseau_ferre": "adresse"},
    ("annee", "reseau_ferre"),
)
LAYOUTS = (PROFILE_FILES, STATION_FILES, PUNCTUALITY_FILES, ARCHIVE_INDEX_FILES)


def _make_dated_layout(source: str, *names: str) -> FileLayout:
    return FileLayout(
        source, {"date": "date_jour"} | {name: name for name in names}, ("date", *names)
    )


COUNT_FILES = _make_dated_layout(
    "validations", "heure", "id_station", "ligne", "nb_validations"
)
DAILY_PUNCTUALITY_FILES = _make_dated_layout(
    "regularite", "ligne", "taux_ponctualite", "nb_retards", "delai_moyen_minutes"
)


def source_name() -> Column:
    """Extract the source name, which is the first directory in the file path."""
    return substring_index("fichier", "/", 1)


def filter_source_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Keep only the lines from files in the layout's source directory."""
    return lines_df.filter(col("fichier").startswith(f"{layout.source}/"))


def is_data_line() -> Column:
    """Check that a line follows the header and is not empty."""
    return (col("num_ligne") > 1) & (col("texte") != "")


def extract_headers(lines_df: DataFrame, *, trim: bool = False) -> DataFrame:
    """Return the ``header`` as an array of column names for each ``fichier`` that has one."""
    names = split(regexp_replace("texte", rf"\A{BYTE_ORDER_MARK}", ""), SEPARATOR)
    if trim:
        names = transform(names, lambda name: F.trim(name))
    return lines_df.filter("num_ligne = 1").select("fichier", names.alias("header"))


def find_column_by_name(*candidates: str) -> Column:
    """Return the position of the first header field with a candidate name, trying the candidates in order."""
    return coalesce(
        *[nullifzero(array_position("header", name)) for name in candidates]
    )


def find_column_containing(substring: str) -> Column:
    """Return the position of the first header field whose name contains ``substring``."""
    return nullifzero(
        array_position(transform("header", lambda name: name.contains(substring)), True)
    )


def column_matching(pattern: str) -> Column:
    """Return the position of the first header field whose name matches a regular expression."""
    return nullifzero(
        array_position(transform("header", lambda name: name.rlike(pattern)), True)
    )


def parse_lines(
    lines_df: DataFrame,
    positions: Mapping[str, Column],
    *,
    trim_header: bool = False,
    **header_exprs: Column,
) -> DataFrame:
    """Parse data lines into one string column per entry in ``positions``; empty or missing fields become null.

    Also adds the field counts of the line (``fields``) and header (``expected_fields``, null if the file has no
    header), plus any ``header_exprs``. Positions are resolved once per file and materialized, so Spark has accurate
    size statistics and can broadcast them when they fit, without first shuffling the text.
    """
    layouts_df = extract_headers(lines_df, trim=trim_header).select(
        "fichier",
        size("header").alias("expected_fields"),
        *[column.alias(name) for name, column in header_exprs.items()],
        *[
            (position - 1).cast("int").alias(f"_index_{name}")
            for name, position in positions.items()
        ],
    )
    joined_df = lines_df.filter(is_data_line()).join(
        materialize(layouts_df), "fichier", "left"
    )
    return joined_df.withColumn(
        "_values", prevent_inlining(split("texte", SEPARATOR))
    ).select(
        *lines_df.columns,
        size("_values").alias("fields"),
        "expected_fields",
        *header_exprs,
        *[
            empty_as_null(get("_values", f"_index_{name}")).alias(name)
            for name in positions
        ],
    )


def fits_header() -> Column:
    """Check that a parsed line has a header and no extra fields, which would misalign its values."""
    return col("fields") <= col("expected_fields")


def parse_and_validate_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse a source's data lines, tolerating header drift, and add a rejection ``reason`` (null if valid)."""
    positions = {name: layout.position_despite_drift(name) for name in layout.columns}
    key = layout.essential[0]
    parsed_df = parse_lines(
        filter_source_lines(lines_df, layout),
        {layout.columns[name]: position for name, position in positions.items()},
        trim_header=True,
        lacking=concat_ws(
            ", ", *[when(positions[name].isNull(), name) for name in layout.essential]
        ),
        key_name=try_element_at("header", positions[key].cast("int")),
    )
    rejection_reason = (
        when(col("expected_fields").isNull(), "no_header")
        .when(col("lacking") != "", concat(lit("file_lacks: "), "lacking"))
        .when(~fits_header(), "too_many_fields")
        .when(
            btrim(layout.columns[key], lit(f" {BYTE_ORDER_MARK}")) == col("key_name"),
            "repeated_header",
        )
    )
    return parsed_df.select(
        *lines_df.columns, *layout.columns.values(), rejection_reason.alias("reason")
    )


def read_delivery_lines(
    spark: SparkSession, source_dir: str, delivery_dir: str | None
) -> DataFrame:
    """Read lines from the files in the subdirectories of ``delivery_dir`` if set, otherwise from ``fichiers_csv``."""
    return (
        read_delivery_files(spark, delivery_dir)
        if delivery_dir
        else read_table(spark, source_dir, "fichiers_csv")
    )


def read_delivery_files(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read the files ``<delivery_dir>/<source>/<name>`` as a table of ``fichier``, ``num_ligne`` and ``texte``.

    Large files are read in splits. A line's number is its position in its split plus the line count of the file's
    earlier splits, so no task has to read a whole file and the text is never sorted.
    """
    encoded_path = replace(
        substring_index("_metadata.file_path", "/", -2), lit("+"), lit("%2B")
    )
    raw_df = spark.read.text(f"{delivery_dir}/*/*").select(
        url_decode(encoded_path).alias("fichier"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("texte"),
    )
    lines_df = materialize(raw_df, COMPACT)
    splits_df = lines_df.groupBy("fichier", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_number = F.sum("lines").over(
        Window.partitionBy("fichier").orderBy("split")
    )
    offsets_df = splits_df.select(
        "fichier", "split", (last_line_number - col("last_serial")).alias("shift")
    )
    return lookup(lines_df, materialize(offsets_df), ["fichier", "split"]).select(
        "fichier", (col("serial") + col("shift")).alias("num_ligne"), "texte"
    )
