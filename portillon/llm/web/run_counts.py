"""Count how many of a host's pages contain each token n-gram, aggregated across the host's batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    every,
    explode_outer,
    floor,
    least,
)
from xxhash import xxh3_64_intdigest

from portillon.llm.tasks import Rows, map_groups, map_rows
from portillon.operators.joins import lookup
from portillon.sources.scratch import materialize

BATCH_KEY = ["host", "lot"]
BATCH_KEY_SCHEMA = "host string, lot bigint"


def hash_page_ngrams(
    vocabulary: Sequence[str], pages: Sequence[np.ndarray], min_tokens: int
) -> list[np.ndarray]:
    """Return a 64-bit hash of every n-gram in each page. Hashes depend only on token text, not on vocabulary order."""
    vocab_hashes = np.array(
        [xxh3_64_intdigest(token.encode()) for token in vocabulary], np.uint64
    )

    def hash_ngrams(token_hashes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(token_hashes) - min_tokens + 1, 0), np.uint64)
        for offset in range(min_tokens):
            hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15 + token_hashes[
                offset : offset + len(hashes)
            ]
        return hashes.view(np.int64)

    return [hash_ngrams(vocab_hashes[page]) for page in pages]


def count_pages_per_hash(
    page_hashes: Sequence[np.ndarray], skip_pages: int
) -> np.ndarray:
    """Return a (hash, page count) row per distinct hash. The first ``skip_pages`` pages are not counted."""
    distinct_hashes = [_deduplicate_sorted(hashes) for hashes in page_hashes]
    ngrams, counts = np.unique(np.concatenate(distinct_hashes), return_counts=True)
    for hashes in distinct_hashes[:skip_pages]:
        counts[np.searchsorted(ngrams, hashes)] -= 1
    return np.column_stack([ngrams, counts])


def count_host_ngrams(
    batches_df: DataFrame,
    read_ngrams: Callable[[bytes], tuple[list[np.ndarray], int]],
    runs_per_task: int,
) -> DataFrame:
    """For each batch, return rows of packed host-wide page ``counts`` for the n-grams it shares with other batches.

    ``read_ngrams`` converts a batch's ``content`` into the arguments of ``count_pages_per_hash``, whose result has
    ``runs`` rows. An n-gram in any batch's ``wanted`` list is counted in all batches of that host. If any batch has a
    null ``wanted``, or the host's candidate list is too large for one task, all of the host's n-grams are counted.
    """
    candidates_df = batches_df.select(
        "host", explode_outer("wanted").alias("run")
    ).distinct()
    hosts_df = batches_df.groupBy("host").agg(
        count("*").alias("lots"),
        F.sum("runs").alias("runs"),
        every(col("wanted").isNotNull()).alias("listed"),
    )
    prunable_df = (
        candidates_df.groupBy("host")
        .count()
        .filter(col("count") <= runs_per_task)
        .join(hosts_df.filter("listed"), "host")
    )
    shortlists_df = (
        candidates_df.join(prunable_df, "host", "semi")
        .groupBy("host")
        .agg(collect_list("run").alias("shortlist"))
    )
    max_shuffled_ngrams = least("runs", col("lots") * array_size("shortlist"))
    num_buckets = (floor(max_shuffled_ngrams / runs_per_task) + 1).alias("buckets")
    hosts_df = materialize(
        lookup(hosts_df, shortlists_df, ["host"]).select(
            "host", "shortlist", num_buckets
        )
    )

    def partition_counts(rows: Iterator[tuple]) -> Rows:
        for host, batch_id, content, shortlist, num_buckets in rows:
            page_hashes, skip_pages = read_ngrams(content)
            counts = count_pages_per_hash(page_hashes, skip_pages)
            if shortlist is not None:
                counts = counts[
                    np.isin(
                        counts[:, 0], np.array(shortlist, np.int64), assume_unique=True
                    )
                ]
            counts = counts[np.argsort(counts[:, 0] % num_buckets, kind="stable")]
            bucket_ids, starts = np.unique(
                counts[:, 0] % num_buckets, return_index=True
            )
            for bucket_id, bucket_counts in zip(
                bucket_ids.tolist(), np.split(counts, starts)[1:], strict=True
            ):
                yield host, batch_id, bucket_id, bucket_counts.tobytes()

    def aggregate_counts(key: tuple, rows: Iterator[tuple]) -> Rows:
        counts_by_batch = {
            batch_id: _unpack_counts(counts) for batch_id, counts in rows
        }
        ngrams, counts = np.concatenate(list(counts_by_batch.values())).T
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        totals = np.bincount(ngram_ids, counts).astype(np.int64)[ngram_ids]
        start = 0
        for batch_id, batch_counts in counts_by_batch.items():
            host_counts = totals[start : start + len(batch_counts)]
            start = start + len(batch_counts)
            if (is_shared := host_counts > batch_counts[:, 1]).any():
                yield key[0], batch_id, np.column_stack(
                    [batch_counts[:, 0], host_counts]
                )[is_shared].tobytes()

    contents_df = lookup(batches_df.select(*BATCH_KEY, "content"), hosts_df, ["host"])
    bucketed_df = map_rows(
        contents_df,
        partition_counts,
        f"{BATCH_KEY_SCHEMA}, bucket bigint, counts binary",
    )
    return map_groups(
        bucketed_df,
        ["host", "bucket"],
        aggregate_counts,
        f"{BATCH_KEY_SCHEMA}, counts binary",
    )


def update_token_page_counts(
    page_counts: Sequence[np.ndarray],
    page_hashes: Sequence[np.ndarray],
    host_counts: bytes,
    min_tokens: int,
) -> None:
    """Increase each token's page count, in place, to the highest ``host_counts`` value of any n-gram covering it."""
    ngram_counts = _unpack_counts(host_counts)
    ngrams, totals = ngram_counts[np.argsort(ngram_counts[:, 0])].T.copy()
    for counts, hashes in zip(page_counts, page_hashes, strict=True):
        indices = np.searchsorted(ngrams, hashes) % len(ngrams)
        starts = np.flatnonzero(ngrams[indices] == hashes)
        matched_totals = totals[indices[starts]]
        for offset in range(min_tokens):
            counts[starts + offset] = np.maximum(
                counts[starts + offset], matched_totals
            )


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _unpack_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, np.int64).reshape(-1, 2)
