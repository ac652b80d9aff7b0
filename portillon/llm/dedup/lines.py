"""Remove boilerplate lines duplicated across documents, such as notices, licences and menus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
)

from portillon.llm.corpus import ROW_KEY, WHITESPACE, ascii_lower, row_key
from portillon.operators.joins import lookup
from portillon.sources.scratch import materialize


def drop_repeated_lines(
    documents: DataFrame, *, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines of ``text`` found in at least ``min_documents`` documents, keeping them in the highest ``doc_id``.

    Lines are normalized for comparison by trimming whitespace and lowercasing A-Z. Normalized lines shorter than
    ``min_length`` code points are always kept. All rows and columns are preserved; ``text`` is rebuilt from the
    remaining lines, and ``n_lines`` (before dropping) and ``n_dropped`` are added or overwritten.

    Null or empty text counts as one empty line and is returned as an empty string. Rows sharing a ``doc_id`` count as
    one document, as do all rows with a null id, which sorts lowest. Only hashes and positions are aggregated and
    joined; the text is shuffled at most once, to join it with the positions to drop.
    """
    lines = materialize(_hash_lines(documents, min_length))
    line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
    duplicate_lines = (
        line_doc_pairs.groupBy("line_hash")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    dropped_positions = (
        lookup(lines, duplicate_lines, ["line_hash"], how="inner")
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    joined = lookup(
        documents.select(*row_key(), struct("*").alias("row")),
        dropped_positions,
        ROW_KEY,
        nulls_match=True,
    )
    return _reassemble_documents(
        joined.select("row", _split_lines("row.text").alias("lines"), "dropped")
    )


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """The position and the 128-bit hash of the key of every line that is long enough to be dropped."""
    trimmed_line = btrim("line", lit(WHITESPACE))
    return (
        documents.select(*row_key(), "text")
        .select(*ROW_KEY, posexplode(_split_lines("text")).alias("position", "line"))
        .filter(length(trimmed_line) >= min_length)
        .select(
            *ROW_KEY,
            "position",
            unhex(md5(ascii_lower(trimmed_line))).alias("line_hash")
        )
    )


def _reassemble_documents(df: DataFrame) -> DataFrame:
    dropped_positions = coalesce("dropped", array())
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    updated_row = (
        col("row")
        .withField(
            "text",
            array_join(
                transform(kept_positions, lambda position: get("lines", position)), "\n"
            ),
        )
        .withField("n_lines", size("lines").cast("bigint"))
        .withField("n_dropped", size(dropped_positions).cast("bigint"))
    )
    return df.select(updated_row.alias("row")).select("row.*")
