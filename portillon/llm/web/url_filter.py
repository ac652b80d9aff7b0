"""Allow or block URLs using a rule list stored as sorted digest arrays that tasks memory-map.

Crawled pages are never shuffled, and the rule list is never fully loaded: a lookup touches only a few memory pages of
a file shared by all workers on a machine.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    flatten,
    left,
    lit,
    pmod,
    regexp_replace,
    right,
    shiftright,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from portillon.llm.corpus import ascii_lower
from portillon.llm.tasks import resolve_filesystem, ship_library
from portillon.llm.web.urls import url_host, url_path
from portillon.sources.files import Location

ALLOW, BLOCK = "allow", "block"

# Maximum index size to copy to every executor when the files cannot be memory-mapped in place.
MAX_REPLICATED_BYTES = 8 * 2**30

_SHARD_SCHEMA = (
    "shard int, uri string, bytes bigint, longest_host int, path_lengths array<int>"
)


@dataclass(frozen=True)
class UrlFilter:
    """A sharded index of URL rules. Shard n holds the sorted 64-bit xxHash digests where ``digest % shards == n``."""

    files: dict[int, str]
    shards: int
    digest_bits: int
    longest_host: int
    path_lengths: list[int]
    in_place: bool

    @classmethod
    def build(
        cls,
        rules_df: DataFrame,
        folder: str,
        *,
        shard_rules: int = 1_000_000,
        digest_bits: int = 64,
    ) -> Self:
        """Index (``host``, ``path``, ``verdict``) rules in a new shared ``folder``, with one task and file per shard.

        Hosts are lowercased. Null paths become empty, and non-empty paths get a leading slash if it is missing. Rules
        without a host or a valid verdict are ignored. When rules conflict, block takes precedence.
        """
        spark = rules_df.sparkSession
        ship_library(spark)
        path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
        entries_df = (
            rules_df.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
            .groupBy(ascii_lower(col("host")).alias("host"), path.alias("path"))
            .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
            .withColumn("rule", concat("host", "path"))
            .withColumn("digest", _digest(col("rule"), digest_bits))
        )
        num_shards = max(math.ceil(rules_df.count() / shard_rules), 1)
        target = Location(spark, folder).qualified()
        manifest_df = (
            entries_df.withColumn("shard", pmod("digest", lit(num_shards)).cast("int"))
            .groupBy("shard")
            .applyInArrow(lambda shard: _write_shard(shard, target), _SHARD_SCHEMA)
        )
        metadata_columns = {"shards": lit(num_shards), "digest_bits": lit(digest_bits)}
        manifest_df.withColumns(metadata_columns).write.parquet(f"{folder}/list")
        return cls.load(spark, folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, *, in_place: bool | None = None
    ) -> Self:
        """Load an index, reading it ``in_place`` from a mounted folder or otherwise copying it to every executor."""
        manifest = (
            spark.read.schema(f"{_SHARD_SCHEMA}, shards int, digest_bits int")
            .parquet(f"{folder}/list")
            .collect()
        )
        if not manifest:
            return cls({}, 1, 64, 0, [], True)
        if in_place is None:
            in_place = manifest[0].uri.startswith("file:")
        if not in_place:
            if sum(row.bytes for row in manifest) > MAX_REPLICATED_BYTES:
                raise ValueError(
                    "this index is too large to copy to every executor; build it in a mounted folder"
                )
            for row in manifest:
                spark.sparkContext.addFile(row.uri)
        return cls(
            {row.shard: row.uri for row in manifest},
            manifest[0].shards,
            manifest[0].digest_bits,
            max(row.longest_host for row in manifest),
            sorted({length for row in manifest for length in row.path_lengths}),
            in_place,
        )

    def judge(self, pages_df: DataFrame, default: str = ALLOW) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
        precedence, with ties broken by the longer host. If no rule matches, as for a null or malformed URL, ``rule``
        is null and the verdict is ``default``.
        """
        ship_library(pages_df.sparkSession)
        match_udf = arrow_udf(self._best_rules, "rule string, blocks boolean")
        urls_df = pages_df.select(
            "page_id",
            url_host(col("url")).alias("host"),
            url_path(col("url")).alias("path"),
        )
        digests = transform("keys", lambda key: _digest(key, self.digest_bits))
        matched_df = urls_df.withColumn("keys", self._possible_rules()).withColumn(
            "best", match_udf("keys", digests)
        )
        verdict = (
            when(col("best.blocks"), BLOCK)
            .when(~col("best.blocks"), ALLOW)
            .otherwise(default)
        )
        return matched_df.select(
            "page_id", "host", "path", "best.rule", verdict.alias("verdict")
        )

    def _possible_rules(self) -> Column:
        """Build lookup keys by combining each domain suffix, longest first, with each path prefix of an indexed length."""
        # Only the end of the host can match. A truncated label yields a domain longer than any rule's host.
        labels = split(right("host", lit(self.longest_host + 1)), r"\.")
        domains = transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )
        lengths = F.filter(
            lit(self.path_lengths).cast("array<int>"),
            lambda length: length <= F.length("path"),
        )
        return flatten(
            transform(
                domains,
                lambda domain: transform(
                    lengths, lambda n: concat(domain, left("path", n))
                ),
            )
        )

    def _best_rules(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        shards = {shard_id: self._mapped(uri) for shard_id, uri in self.files.items()}
        for keys, digests in batches:
            yield _find_longest_matches(
                keys,
                *_probe_shards(
                    shards, self.shards, keys.flatten(), digests.flatten().to_numpy()
                ),
            )

    def _mapped(self, uri: str) -> pa.RecordBatch:
        path = (
            resolve_filesystem(uri)[1]
            if self.in_place
            else SparkFiles.get(uri.rpartition("/")[2])
        )
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def _digest(key: Column, bits: int) -> Column:
    return shiftright(xxhash64(key), 64 - bits)


def _write_shard(entries: pa.Table, folder: str) -> pa.Table:
    """Write a shard under a unique filename per attempt. Only files from successful tasks are added to the manifest."""
    filename = f"rules-{uuid.uuid4().hex}.arrow"
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    table = (
        entries.select(["digest", "rule", "blocks"]).sort_by("digest").combine_chunks()
    )
    with fs.open_output_stream(f"{path}/{filename}") as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write_table(table)
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "uri": [f"{folder}/{filename}"],
            "bytes": [table.nbytes],
            "longest_host": [pc.max(pc.utf8_length(entries["host"]))],
            "path_lengths": pa.array(
                [pc.utf8_length(entries["path"]).unique().to_numpy()]
            ),
        }
    )


def _probe_shards(
    shards: dict[int, pa.RecordBatch],
    num_shards: int,
    keys: pa.Array,
    digests: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the keys that match any rule and a block rule. Compare full keys to handle hash collisions."""
    is_match, is_blocked = np.zeros((2, len(keys)), bool)
    for shard_id, shard in shards.items():
        stored = shard["digest"].to_numpy()
        key_idx = np.flatnonzero(digests % num_shards == shard_id)
        pos = np.searchsorted(stored, digests[key_idx])
        end = np.searchsorted(stored, digests[key_idx], side="right")
        while (in_range := pos < end).any():
            key_idx = key_idx[in_range]
            pos = pos[in_range]
            end = end[in_range]
            is_equal = pc.equal(shard["rule"].take(pos), keys.take(key_idx)).to_numpy(
                zero_copy_only=False
            )
            is_match[key_idx[is_equal]] = True
            is_blocked[key_idx[is_equal]] = (
                shard["blocks"].take(pos[is_equal]).to_numpy(zero_copy_only=False)
            )
            pos += 1
    return is_match, is_blocked


def _find_longest_matches(
    keys: pa.ListArray, is_match: np.ndarray, is_blocked: np.ndarray
) -> pa.StructArray:
    flat_keys = keys.flatten()
    matches = np.flatnonzero(is_match)
    matches = matches[
        np.argsort(-pc.utf8_length(flat_keys).to_numpy()[matches], kind="stable")
    ]
    url_idx, first_idx = np.unique(
        pc.list_parent_indices(keys).to_numpy()[matches], return_index=True
    )
    best_matches = np.full(len(keys), -1)
    best_matches[url_idx] = matches[first_idx]
    indices = pa.array(best_matches, mask=best_matches < 0)
    return pa.StructArray.from_arrays(
        [flat_keys.take(indices), pa.array(is_blocked).take(indices)],
        ["rule", "blocks"],
    )
