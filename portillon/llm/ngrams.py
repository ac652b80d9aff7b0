"""64-bit hashing of a text's words and word n-grams."""

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd number with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash for each n-gram, or an empty array if there are fewer than ``ngram_size`` words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:count]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
        )
    return ngram_hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For short arrays this is several times faster than ``np.unique``."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]
