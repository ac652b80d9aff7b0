"""Queries that run each operator on a full corpus table with production parameters, given (spark, source_dir)."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
)

from portillon.llm.archives.reader import read_packages, resolve_revisits
from portillon.llm.archives.writer import write_packages
from portillon.llm.corpus import read_corpus
from portillon.llm.dedup.lines import drop_repeated_lines
from portillon.llm.dedup.near_duplicates import find_near_duplicate_groups
from portillon.llm.mixing.blocks import mix_sources
from portillon.llm.mixing.sources import WeightRule
from portillon.llm.packing import pack_documents
from portillon.llm.quality.scoring import score_quality
from portillon.llm.search.bit_sliced import exact_top_k
from portillon.llm.search.learned_index import approximate_top_k
from portillon.llm.web.main_text import extract_main_text
from portillon.llm.web.url_filter import ALLOW, BLOCK, UrlFilter
from portillon.sources.scratch import materialize, create_scratch_folder

VOCABULARY_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

_QUERY_PREDICATE = "vec_id % 20 = 0"


def resolve_vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or Path(os.environ['TOKENIZER_DIR']).resolve().as_uri()}/{VOCABULARY_FILENAME}"


# Weights cycle through 1, 2, 3 in source order.
rotating_weights = WeightRule(lambda source_idx, _name: 1 + source_idx % 3)


def held_out() -> Column:
    """Return a predicate on ``doc_id`` for the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus(spark, source_dir, "labels").filter(~held_out())


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the packages back, and report each page's record type and full payload size and hash."""
    records = read_packages(
        write_packages(
            read_corpus(spark, source_dir, "pages"), create_scratch_folder(spark)
        )
    )
    records = records.filter(
        assert_true(col("error").isNull(), concat_ws(": ", "path", "error")).isNull()
    )
    metrics = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    record_stats = records.withColumns(metrics).select(
        "page_id", *metrics, "record_type", "record_id", "refers_to_id"
    )
    resolved = resolve_revisits(materialize(record_stats), list(metrics))
    return resolved.select("page_id", *metrics, "record_type", "refers_to")


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    documents = read_corpus(spark, source_dir, "documents")
    pieces = pack_documents(
        documents, resolve_vocabulary_file(tokenizer_dir), end_id=END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_corpus(spark, source_dir, "documents"), shingle_words=4
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and report each document's line counts and output hash."""
    deduplicated = drop_repeated_lines(
        read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours of every twentieth vector by quantised inner product."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter(_QUERY_PREDICATE))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page and add its character count."""
    texts = extract_main_text(read_corpus(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    url_filter = UrlFilter.build(
        rules.toDF("host", "path", "verdict"), create_scratch_folder(spark)
    )
    return url_filter.judge(read_corpus(spark, source_dir, "pages"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix sources by ``rotating_weights`` with the corpus word count as the budget, and report per-document usage."""
    return mix_sources(
        read_corpus(spark, source_dir, "documents"), rotating_weights
    ).accounts()


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every twentieth vector using a learned index."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter(_QUERY_PREDICATE))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality. ``predicted`` is 1 for scores of at least 0.3."""
    scored = score_quality(
        read_corpus(spark, source_dir, "documents"), training_labels(spark, source_dir)
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "strength"
    )
