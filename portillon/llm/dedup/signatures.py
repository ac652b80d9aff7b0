"""Shingle sets, b-bit MinHash signatures, and the multi-index join keys used to find similar signatures.

Signatures follow Li and König, "b-Bit Minwise Hashing" (2010). Keys follow Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode, xxhash64

from portillon.llm.ngrams import distinct, hash_ngrams, hash_words

_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``ngram_size`` words has one shingle, and a text without words has none.
    """
    word_hashes = hash_words(text.lower().split())
    return (
        distinct(hash_ngrams(word_hashes, min(ngram_size, len(word_hashes))))
        if len(word_hashes)
        else word_hashes
    )


@dataclass(frozen=True)
class MinHashScheme:
    """Signature layout: ``chunks`` chunks of ``chunk_symbols`` symbols, each the low ``bits`` of one MinHash value.

    The Hamming distance between two signatures is the number of symbols in which they differ. If it is at most
    ``radius``, then by the pigeonhole principle some chunk differs in at most ``chunk_errors`` symbols.
    """

    bits: int = 10
    chunk_symbols: int = 6
    chunks: int = 32
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits > 16
            or self.bits * self.chunk_symbols > 63
            or self.chunk_errors >= self.chunk_symbols
        ):
            raise ValueError(
                "a symbol has at most 16 bits, and a chunk at most 63 bits and more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures over ``radius`` apart."""
        p_diff = (1 - similarity) * (1 - 2**-self.bits)
        n = self.symbols
        return sum(
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the b-bit MinHash signature of a shingle set."""
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes % 2**self.bits).astype(np.uint16)

    def chunked(self, signature: np.ndarray) -> list[int]:
        """Bit-pack a signature into one integer per chunk."""
        place_values = 1 << self.bits * np.arange(self.chunk_symbols)
        return (signature.reshape(self.chunks, -1) @ place_values).tolist()

    def index_keys(self, signatures: DataFrame) -> DataFrame:
        """Explode chunked signatures into (``node``, ``key``) rows, one per chunk and combination of masked symbols.

        Masked symbols act as wildcards, so their possible values do not need to be enumerated.
        """
        symbol_masks = [
            (2**self.bits - 1) << self.bits * position
            for position in range(self.chunk_symbols)
        ]
        masks = [
            sum(symbol_masks) - sum(wildcards)
            for wildcards in combinations(symbol_masks, self.chunk_errors)
        ]
        return (
            signatures.select("node", posexplode("signature").alias("place", "chunk"))
            .withColumn(
                "mask", explode(array(*(lit(mask).cast("bigint") for mask in masks)))
            )
            .select(
                "node",
                xxhash64("place", "mask", col("chunk").bitwiseAND(col("mask"))).alias(
                    "key"
                ),
            )
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random multipliers, made odd so that each defines a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.symbols, dtype=np.uint32
            )
            | 1
        )
