"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes whose signatures are within the Hamming radius are guaranteed to share an index key. Most nodes share no key
   and need no further work.
3. The remaining nodes are grouped by the minimum node id they share a key with, and compared in blocks of bounded
   size. This connects nearly every duplicate group, regardless of its size.
4. If a key still spans several blocks and components, the nodes outside its largest component are compared with its
   other blocks. After that, every pair that shares a key has been compared or is transitively connected.

No step enumerates all pairs in a bucket or collects a bucket into one task, and no bucket is truncated.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from portillon.llm.corpus import utf8
from portillon.llm.dedup.linking import SimilarityRule
from portillon.llm.dedup.signatures import MinHashScheme, shingle_set
from portillon.llm.tasks import Rows, map_groups, map_rows
from portillon.operators.components import connected_components
from portillon.operators.joins import lookup
from portillon.sources.scratch import freeing_shuffles, materialize

MAX_FALSE_NEGATIVE_PROBABILITY = 1e-4

# Added to each document's text size, so that blocks of short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 2048

# Each node produces about 200 keys. A task can count the keys of this many nodes in memory without spilling.
_NODES_PER_TASK = 4000


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold_percent: int = 80,
    code: MinHashScheme = MinHashScheme(),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold_percent``; every
    link is verified on the full sets. ``component_id`` is the minimum id in a document's connected component, and
    only that document is marked ``kept``. With the default MinHash scheme, the false negative rate is 1 in 100,000
    at exactly 80 percent similarity and 1 in a billion at 85 percent. Raises ``ValueError`` if the scheme's false
    negative rate at the threshold is too high.

    A text that is null or has no words has no shingles and no links. Rows with the same id count as one document,
    which can be linked through any of its texts. Rows with a null id have no links or component, and are not kept.
    """
    if code.miss_probability(threshold_percent / 100) > MAX_FALSE_NEGATIVE_PROBABILITY:
        raise ValueError(
            f"{code} would miss pairs at {threshold_percent} percent; allow more chunk errors"
        )
    rule = SimilarityRule(shingle_words, threshold_percent, code)
    texts = documents.select(col("doc_id").cast("bigint").alias("node"), utf8("text"))

    schema = "node bigint, n_shingles bigint, digest binary, signature array<bigint>"
    with freeing_shuffles(documents.sparkSession):
        fingerprints = materialize(
            map_rows(texts, partial(_compute_fingerprints, rule), schema)
        )
        components = _find_duplicate_components(
            texts,
            fingerprints.filter("n_shingles > 0 AND node IS NOT NULL"),
            rule,
            block_bytes,
        )
    component = coalesce("component", "node")
    return lookup(fingerprints, components, ["node"]).select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        coalesce(component == col("node"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first.
    """
    retained_ids = (
        find_near_duplicate_groups(documents, **options).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    return (
        rows.groupBy("doc_id")
        .agg(min_by("row", utf8("row.text")).alias("row"))
        .select("row.*")
    )


def _compute_fingerprints(rule: SimilarityRule, rows: Iterator[tuple]) -> Rows:
    for node, text in rows:
        shingles = shingle_set(text, rule.shingle_words)
        signature = rule.code.chunked(rule.code.signature(shingles))
        yield node, len(shingles), xxh3_128_digest(shingles.tobytes()), signature


def _find_duplicate_components(
    texts: DataFrame, fingerprints: DataFrame, rule: SimilarityRule, block_bytes: int
) -> DataFrame:
    nodes = materialize(
        fingerprints.groupBy("digest", "signature").agg(F.min("node").alias("node"))
    )
    exact_matches = lookup(
        fingerprints,
        nodes.select("digest", col("node").alias("component")),
        ["digest"],
        how="inner",
    )

    keys = rule.code.index_keys(
        nodes.repartition(nodes.count() // _NODES_PER_TASK + 1, "node")
    )
    shared_keys = materialize(_filter_shared_keys(keys))
    candidates = materialize(
        _get_candidate_texts(
            texts, shared_keys.groupBy("node").agg(F.min("lowest").alias("home"))
        )
    )
    blocks = materialize(_blocks(candidates, block_bytes))

    local_components = _components_from_edges(
        _find_intra_block_edges(candidates, blocks, rule)
    )
    cross_edges = _find_cross_block_edges(
        candidates,
        shared_keys,
        _with_components(blocks, local_components),
        rule,
        block_bytes,
    )
    return _components_from_edges(
        exact_matches.select("node", "component")
        .union(local_components)
        .union(cross_edges)
    )


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Keep the rows whose key is shared by several nodes, adding the key's minimum node id as ``lowest``."""
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return lookup(keys, buckets.filter("size > 1").drop("size"), ["key"], how="inner")


def _get_candidate_texts(texts: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    candidates = lookup(texts, blocking_keys, ["node"], how="inner").distinct()
    return candidates.withColumn("weight", octet_length("text") + _ROW_OVERHEAD_BYTES)


def _with_salt_bucket_count(rows: DataFrame, key: str, block_bytes: int) -> DataFrame:
    """Add ``slices``, the number of salt buckets each key needs to stay within ``block_bytes`` per bucket."""
    bucket_counts = rows.groupBy(key).agg(
        ceil(F.sum("weight") / block_bytes).alias("slices")
    )
    return lookup(rows, bucket_counts, [key], how="inner")


def _salt_bucket(salt: int) -> Column:
    return pmod(xxhash64("node", lit(salt)), "slices")


def _blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node a ``block`` and a ``second_block`` by salting its blocking key, ``home``.

    The second assignment makes the salt buckets of a skewed key overlap, so that their components can merge.
    """
    nodes = candidates.groupBy("node", "home").agg(F.sum("weight").alias("weight"))
    return _with_salt_bucket_count(nodes, "home", block_bytes).select(
        "node",
        "weight",
        "home",
        xxhash64("home", _salt_bucket(0)).alias("block"),
        xxhash64("home", _salt_bucket(1)).alias("second_block"),
    )


def _find_intra_block_edges(
    candidates: DataFrame, blocks: DataFrame, rule: SimilarityRule
) -> DataFrame:
    assignments = blocks.select(
        "node",
        explode(array_distinct(array("block", "second_block"))).alias("meeting"),
        col("node").alias("component"),
        lit(True).alias("asks"),
        lit(True).alias("answers"),
    )
    return _compare_candidates(candidates, assignments, rule)


def _with_components(blocks: DataFrame, components: DataFrame) -> DataFrame:
    nodes = lookup(blocks, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    sizes = nodes.groupBy("component").agg(count("*").alias("component_size"))
    return materialize(lookup(nodes, sizes, ["component"], how="inner"))


def _find_unresolved_keys(shared_keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes of keys that span multiple components and multiple blocks.

    ``stray`` flags the nodes outside the key's largest component.
    """
    keyed_nodes = lookup(shared_keys, nodes, ["node"], how="inner")
    key_stats = keyed_nodes.groupBy("key").agg(
        max_by("component", struct("component_size", "component")).alias("largest"),
        (
            (F.min("component") != F.max("component"))
            & (F.min("block") != F.max("block"))
        ).alias("unsettled"),
    )
    return lookup(
        keyed_nodes, key_stats.filter("unsettled"), ["key"], how="inner"
    ).select(
        "key",
        "node",
        "component",
        "weight",
        "home",
        "block",
        (col("component") != col("largest")).alias("stray"),
    )


def _plan_cross_block_comparisons(unresolved: DataFrame) -> DataFrame:
    """Pair each query node (``stray``) once with every other block (``host``) that contains one of its keys.

    Most of a node's keys map to the same blocks. To limit fan-out, the set of blocks for each (``key``, ``home``) is
    hashed to an id (``stop``), and each node's ids are deduplicated before they are expanded back into blocks.
    """
    key_blocks = unresolved.groupBy("key", "home").agg(
        sort_array(collect_set("block")).alias("hosts")
    )
    block_sets = materialize(
        key_blocks.select("key", "hosts", xxhash64("hosts").alias("stop"))
    )
    sets_by_key = block_sets.groupBy("key").agg(
        sort_array(collect_set("stop")).alias("route")
    )
    queries = lookup(unresolved.filter("stray"), sets_by_key, ["key"], how="inner")
    sets_by_node = queries.groupBy("node", "component", "weight", "block").agg(
        collect_set("route").alias("routes")
    )
    probes = sets_by_node.withColumn("stop", explode(array_distinct(flatten("routes"))))
    targets = block_sets.select("stop", explode("hosts").alias("host")).distinct()
    return (
        probes.join(targets, "stop")
        .filter("block != host")
        .select("node", "component", "weight", "host")
        .distinct()
    )


def _find_cross_block_edges(
    candidates: DataFrame,
    shared_keys: DataFrame,
    nodes: DataFrame,
    rule: SimilarityRule,
    block_bytes: int,
) -> DataFrame:
    """Compare the nodes outside a key's largest component with that key's other blocks.

    If a block receives many queries, they are salted and its target rows are replicated to every salt bucket.
    """
    unresolved = materialize(_find_unresolved_keys(shared_keys, nodes))
    comparisons = materialize(_plan_cross_block_comparisons(unresolved))
    queries = _with_salt_bucket_count(comparisons, "host", block_bytes)
    targets = lookup(
        unresolved.select("node", "component", col("block").alias("host")).distinct(),
        queries.select("host", "slices").distinct(),
        ["host"],
        how="inner",
    ).withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))

    def assign(rows: DataFrame, is_query: bool) -> DataFrame:
        roles = lit(is_query).alias("asks"), lit(not is_query).alias("answers")
        return rows.select(
            "node", xxhash64("host", "slice").alias("meeting"), "component", *roles
        )

    assignments = assign(
        queries.withColumn("slice", _salt_bucket(2)), is_query=True
    ).union(assign(targets, is_query=False))
    return _compare_candidates(candidates, assignments, rule)


def _compare_candidates(
    candidates: DataFrame, assignments: DataFrame, rule: SimilarityRule
) -> DataFrame:
    rows = assignments.join(candidates, "node").select(
        "meeting", "component", "text", "asks", "answers"
    )
    return materialize(
        map_groups(
            rows, ["meeting"], rule.merged_components, "node bigint, component bigint"
        )
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    endpoints = explode(array("node", "component")).alias("node")
    return connected_components(
        edges.filter("node != component").select(
            endpoints, col("component").alias("link")
        )
    )
