"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from portillon.llm.corpus import SCHEMAS
from portillon.sources.tables import table_path
from tests.helpers import SPARK_TYPES, assert_same_rows

TEXTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key node position line lines dropped text_hash size block start length words group cell rank score host "
    "path shard digest features kept component offset document spans weight"
).split()


def table(spark, rows, schema):
    """Create a DataFrame coalesced to two partitions, with dummy columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns(
        {name: lit("junk") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed, num_words, vocab_size=5000):
    """Generate sentences of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join("aeioubnrst"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (index % 9 == 8 or index == num_words - 1)
        for index, word in enumerate(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_stored_rows(corpus_dir, table_name):
    return pq.read_table(table_path(corpus_dir, table_name)).to_pylist()


def write_corpus(spark, corpus_dir, **tables):
    """Write all corpus tables to a directory; unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            spark.createDataFrame(tables.get(name, []), schema).toArrow(),
            table_path(corpus_dir, name),
        )
    return str(corpus_dir)


def assert_matches_corpus_sql(result_df, sql, corpus_dir):
    """Assert that the result's schema and rows match the SQL run in DuckDB over the corpus tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(table_path(corpus_dir, name)))
            ).create_view(name)
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df.collect(), expected.fetchall())
