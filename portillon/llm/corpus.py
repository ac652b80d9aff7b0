"""Corpus table schemas, plus the word and row key definitions shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
    xxhash64,
)

from portillon.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Word delimiters: the same six characters that ``bytes.split`` uses.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")


def read_corpus(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(source_dir, table_name)
    )


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a table with ``doc_id`` and ``text``."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using ``lower`` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def utf8(col_name: str) -> Column:
    """Encode a string column as UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return (
        coalesce(col(col_name).cast("string"), lit("")).cast("binary").alias(col_name)
    )
