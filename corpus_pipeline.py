"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the last
return the ``documents`` schema, with ``n_chars`` kept in sync with the text; other columns are dropped. See each
operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from portillon.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from portillon.llm.dedup.lines import drop_repeated_lines
from portillon.llm.dedup.near_duplicates import drop_near_duplicates
from portillon.llm.mixing.blocks import mix_sources
from portillon.llm.packing import pack_documents
from portillon.llm.quality.scoring import drop_low_quality
from portillon.llm.queries import (
    END_OF_DOCUMENT_ID,
    rotating_weights,
    training_labels,
    resolve_vocabulary_file,
)
from portillon.sources.scratch import freeing_shuffles, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), training_labels(spark, sf_dir)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents. A document with no lines left is kept with empty text."""
    return _recompute_n_chars(drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight. A document yields one row each time it is sampled, in full or in part."""
    return _recompute_n_chars(
        mix_sources(docs.select(*DOCUMENT_COLUMNS), rotating_weights).passages()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Return one row per document segment, with its token ids."""
    return pack_documents(docs, resolve_vocabulary_file(), end_id=END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
