"""Extract the main text of crawled pages by removing boilerplate repeated across a host's pages."""

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, pmod, xxhash64

from portillon.llm.corpus import utf8
from portillon.llm.tasks import Rows, lots, map_groups
from portillon.llm.web.markup import Block, parse_page
from portillon.llm.web.run_counts import (
    BATCH_KEY,
    BATCH_KEY_SCHEMA,
    count_host_ngrams,
    hash_page_ngrams,
    count_pages_per_hash,
    update_token_page_counts,
)
from portillon.llm.web.suffix_array import compute_token_page_counts
from portillon.llm.web.urls import url_host
from portillon.operators.joins import lookup
from portillon.sources.scratch import freeing_shuffles, materialize

_TEXT_SCHEMA = "page_id bigint, url string, text string"

# Unique-text scores use fixed-point integers so that their sum does not depend on page order.
_WORD_FIXED_POINT_SCALE = 2**32


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying an n-gram of ``min_tokens`` tags and words as boilerplate.

    Outside the article, it must appear on at least ``min_pages`` and ``min_share`` of the host's distinct pages. Inside
    it, where quotations and reprints legitimately repeat, ``site_wide_pages`` and ``site_wide_share`` apply instead.
    """

    min_tokens: int = 6
    min_pages: int = 2
    min_share: float = 0.01
    site_wide_pages: int = 8
    site_wide_share: float = 0.8


class _Span(NamedTuple):
    """A compact form of ``Block`` that omits its text and enclosing elements."""

    start: int
    end: int
    path: int
    declared: bool
    only_links: bool


@dataclass(frozen=True)
class _Pages:
    """Parsed, deduplicated pages: their tokens, as indices into ``vocabulary``, and their eligible blocks."""

    vocabulary: np.ndarray
    tokens: list[np.ndarray]
    blocks: list[list[_Span]]

    @classmethod
    def parse(cls, htmls: Sequence[bytes]) -> "_Pages":
        token_arrays, page_blocks = [], []
        for html in htmls:
            tokens, blocks = parse_page(html.decode(errors="replace"))
            token_arrays.append(pa.array(tokens, pa.string()))
            page_blocks.append(_filter_eligible_blocks(blocks))
        encoded_chunks = pa.chunked_array(token_arrays).dictionary_encode().chunks
        vocabulary = encoded_chunks[-1].dictionary.to_numpy(zero_copy_only=False)
        return cls(
            vocabulary,
            [chunk.indices.to_numpy() for chunk in encoded_chunks],
            page_blocks,
        )

    def runs(self, min_tokens: int) -> list[np.ndarray]:
        return hash_page_ngrams(self.vocabulary, self.tokens, min_tokens)

    def spreads(self, min_tokens: int, host_counts: bytes = b"") -> list[np.ndarray]:
        """Return each token's host-wide page count, using ``host_counts`` for n-grams shared with other batches."""
        page_counts = compute_token_page_counts(self.tokens, min_tokens)
        if host_counts:
            update_token_page_counts(
                page_counts, self.runs(min_tokens), host_counts, min_tokens
            )
        return page_counts

    def unique_words(
        self, page_counts: list[np.ndarray], skip_pages: int = 0
    ) -> Counter:
        """Score unique text per DOM path outside declared content. The first ``skip_pages`` pages contribute zero."""
        path_scores = Counter()
        for page_idx, (blocks, counts) in enumerate(
            zip(self.blocks, page_counts, strict=True)
        ):
            for block in blocks:
                if not block.declared:
                    score = round(
                        (
                            _WORD_FIXED_POINT_SCALE / counts[block.start : block.end]
                        ).sum()
                    )
                    path_scores[block.path] += (
                        0 if block.only_links or page_idx < skip_pages else score
                    )
        return path_scores

    def texts(
        self,
        page_counts: list[np.ndarray],
        path_scores: Counter,
        host_pages: int,
        repetition: BoilerplateThresholds,
    ) -> list[str]:
        min_repeated = max(repetition.min_pages, repetition.min_share * host_pages)
        min_site_wide = max(
            repetition.site_wide_pages, repetition.site_wide_share * host_pages
        )
        return [
            "\n".join(
                " ".join(self.vocabulary[tokens[block.start : block.end]].tolist())
                for block in _filter_unique_blocks(
                    blocks, counts >= min_repeated, counts >= min_site_wide, path_scores
                )
            )
            for tokens, blocks, counts in zip(
                self.tokens, self.blocks, page_counts, strict=True
            )
        ]


@dataclass(frozen=True)
class _Lot:
    """A size-bounded batch of a large host's pages. ``rows`` holds (``page_id``, ``url``, index into ``pages``) tuples.

    ``carried`` is 1 if the first page duplicates one already counted in an earlier batch, and 0 otherwise.
    """

    pages: _Pages
    rows: list[tuple]
    carried: int

    def packed(self) -> bytes:
        pickled = pickle.dumps(self)
        return len(pickled).to_bytes(8) + pa.Codec(
            "zstd", compression_level=6
        ).compress(pickled, asbytes=True)

    @staticmethod
    def unpacked(content: bytes) -> "_Lot":
        return pickle.loads(
            pa.decompress(content[8:], int.from_bytes(content[:8]), "zstd")
        )


def extract_main_text(
    pages: DataFrame,
    *,
    repetition: BoilerplateThresholds = BoilerplateThresholds(),
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Map each (``page_id``, ``url``, ``html``) row to (``page_id``, ``url``, ``text``), with one text block per line.

    The token streams of a host's distinct pages are concatenated, and a suffix array finds their shared n-grams.
    Blocks covered by those n-grams are removed according to ``BoilerplateThresholds``. Repetition cannot detect reader
    comments, rotating ads or the template of a single page, so blocks are also removed if the markup identifies them
    as boilerplate or places them outside a declared article. If no article is declared, the DOM path with the most
    unique text across the host is treated as the article.

    A host larger than ``shard_bytes`` is hash-partitioned into shards of about that size, each with its own suffix
    array. The distinct page count, the page count per n-gram (by 64-bit hash) and the unique-text score per DOM path
    are summed across shards, so ``shard_bytes`` bounds task memory without affecting the output. Pages are never
    truncated.

    Null HTML produces empty text. Pages without a host are grouped under the empty host. Duplicate pages are counted
    once and get the same text. An article that is mostly repeated is treated as a reprint and kept in full.
    """
    df = pages.select(
        url_host(col("url")).alias("host"),
        col("page_id").cast("bigint"),
        "url",
        utf8("html"),
    )
    row_bytes = octet_length("html") + coalesce(octet_length("url"), lit(0)) + 256
    hosts_df = df.groupBy("host").agg(
        ceil(F.sum(row_bytes) / shard_bytes).alias("shards")
    )
    large_hosts_df = materialize(hosts_df.filter("shards > 1"))
    df = lookup(df, large_hosts_df, ["host"])

    def extract_texts(_key: tuple, rows: Iterator[tuple]) -> Rows:
        rows = list(rows)
        distinct_htmls = list(dict.fromkeys(html for *_, html in rows))
        text_by_html = dict(
            zip(
                distinct_htmls,
                extract_host_texts(distinct_htmls, repetition),
                strict=True,
            )
        )
        return ((page_id, url, text_by_html[html]) for page_id, url, html in rows)

    texts_df = map_groups(
        df.filter("shards is null").drop("shards"),
        ["host"],
        extract_texts,
        _TEXT_SCHEMA,
    )
    if large_hosts_df.isEmpty():
        return texts_df
    with freeing_shuffles(pages.sparkSession):
        batches_df = materialize(
            _parse_batches(df.filter("shards is not null"), repetition, shard_bytes)
        )
        return texts_df.union(_extract_batch_texts(batches_df, repetition, shard_bytes))


def extract_host_texts(
    htmls: Sequence[bytes], repetition: BoilerplateThresholds
) -> list[str]:
    """Extract the main text from each of a single host's distinct UTF-8 pages."""
    pages = _Pages.parse(htmls)
    page_counts = pages.spreads(repetition.min_tokens)
    return pages.texts(
        page_counts, pages.unique_words(page_counts), len(htmls), repetition
    )


def _parse_batches(
    df: DataFrame, repetition: BoilerplateThresholds, shard_bytes: int
) -> DataFrame:
    """Return one row per parsed batch, with its page count (``pages``) and the n-grams to count host-wide (``wanted``).

    A page with no declared article needs counts for every n-gram. Declared articles only lose site-wide n-grams. An
    n-gram on a given fraction of a host's pages reaches that fraction in at least one batch, so that batch requests
    the count for the whole host.
    """

    def parse_shard(key: tuple, rows: Iterator[tuple]) -> Rows:
        (host, shard), last_html = key, None
        for batch_idx, batch_rows in enumerate(lots(rows, 2 * shard_bytes)):
            indices = {}
            page_refs = [
                (page_id, url, indices.setdefault(html, len(indices)))
                for html, page_id, url in batch_rows
            ]
            htmls = list(indices)
            batch, last_html = (
                _Lot(_Pages.parse(htmls), page_refs, int(htmls[0] == last_html)),
                htmls[-1],
            )
            num_new_pages = len(htmls) - batch.carried
            ngrams, counts = count_pages_per_hash(
                batch.pages.runs(repetition.min_tokens), batch.carried
            ).T
            candidates = None
            if all(block.declared for blocks in batch.pages.blocks for block in blocks):
                candidates = ngrams[
                    counts >= max(1, int(repetition.site_wide_share * num_new_pages))
                ].tolist()
            yield host, shard << 32 | batch_idx, num_new_pages, len(
                ngrams
            ), candidates, batch.packed()

    # Partition and sort by content so that duplicate pages are adjacent.
    sharded_df = df.select(
        "host",
        pmod(xxhash64("html"), "shards").alias("shard"),
        "html",
        "page_id",
        "url",
    )
    schema = f"{BATCH_KEY_SCHEMA}, pages bigint, runs bigint, wanted array<bigint>, content binary"
    return map_groups(sharded_df, ["host", "shard"], parse_shard, schema)


def _extract_batch_texts(
    batches_df: DataFrame, repetition: BoilerplateThresholds, shard_bytes: int
) -> DataFrame:
    """Extract the main text of each batch's pages using host-wide statistics."""

    def read_ngrams(content: bytes) -> tuple[list[np.ndarray], int]:
        batch = _Lot.unpacked(content)
        return batch.pages.runs(repetition.min_tokens), batch.carried

    def score_paths(key: tuple, rows: Iterator[tuple]) -> Rows:
        contents, counts = _non_null_column_values(rows)
        for content in contents:
            batch = _Lot.unpacked(content)
            scores = batch.pages.unique_words(
                batch.pages.spreads(repetition.min_tokens, b"".join(counts)),
                batch.carried,
            )
            yield from ((*key, *path_score) for path_score in scores.items())

    def extract_texts(_key: tuple, rows: Iterator[tuple]) -> Rows:
        [content], [host_pages], counts, paths, scores = _non_null_column_values(rows)
        batch = _Lot.unpacked(content)
        path_scores = Counter(dict(zip(paths, map(int, scores), strict=True)))
        page_counts = batch.pages.spreads(repetition.min_tokens, b"".join(counts))
        texts = batch.pages.texts(page_counts, path_scores, host_pages, repetition)
        return (
            (page_id, url, texts[page_idx]) for page_id, url, page_idx in batch.rows
        )

    counts_df = materialize(
        count_host_ngrams(
            batches_df, read_ngrams, runs_per_task=max(shard_bytes // 8, 1)
        )
    )
    undeclared_df = _union_tables(
        batches_df.filter("wanted is null").select(*BATCH_KEY, "content"), counts_df
    )
    scores_df = materialize(
        map_groups(
            undeclared_df,
            BATCH_KEY,
            score_paths,
            f"{BATCH_KEY_SCHEMA}, path bigint, words bigint",
        )
    )
    host_scores_df = scores_df.groupBy("host", "path").agg(
        F.sum(col("words").cast("decimal(28)")).alias("words")
    )
    host_pages_df = batches_df.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    inputs_df = _union_tables(
        batches_df.select(*BATCH_KEY, "content"),
        lookup(batches_df.select(*BATCH_KEY), host_pages_df, ["host"]),
        counts_df,
        lookup(scores_df.drop("words"), host_scores_df, ["host", "path"]),
    )
    return map_groups(inputs_df, BATCH_KEY, extract_texts, _TEXT_SCHEMA)


def _union_tables(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def _non_null_column_values(rows: Rows) -> list[list]:
    """Return each column's values from unioned rows, dropping the nulls filled in for missing columns."""
    return [
        [value for value in column if value is not None]
        for column in zip(*rows, strict=True)
    ]


def _filter_eligible_blocks(blocks: list[Block]) -> list[_Span]:
    """Drop blocks that the markup identifies as boilerplate or places outside the declared main content."""
    blocks = [block for block in blocks if not block.region.furniture]
    declared_level = max((block.region.declared for block in blocks), default=0)
    return [
        _Span(
            block.start,
            block.end,
            block.region.path,
            bool(declared_level),
            block.only_links,
        )
        for block in blocks
        if block.region.declared == declared_level
    ]


def _filter_unique_blocks(
    blocks: list[_Span],
    repeated_mask: np.ndarray,
    site_wide_mask: np.ndarray,
    path_scores: Counter,
) -> list[_Span]:
    """Return the blocks of a page that are not repeated boilerplate. The masks flag tokens in repeated n-grams."""
    if not blocks:
        return []
    starts, ends = np.array([(block.start, block.end) for block in blocks]).T
    word_counts = ends - starts

    def compute_coverage(mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], mask.cumsum()])
        return (prefix_sums[ends] - prefix_sums[starts]) / word_counts

    article_path = max((block.path for block in blocks), key=path_scores.__getitem__)
    in_article = np.array(
        [block.declared or block.path == article_path for block in blocks]
    )
    is_notice = in_article & (compute_coverage(site_wide_mask) == 1)
    is_reprint = 2 * word_counts[is_notice].sum() > word_counts[in_article].sum()
    is_link_only = np.array([block.only_links for block in blocks])
    keep_mask = np.where(
        in_article,
        ~is_notice | is_reprint,
        ~is_link_only & (compute_coverage(repeated_mask) < 0.5),
    )
    return [block for block, keep in zip(blocks, keep_mask, strict=True) if keep]
