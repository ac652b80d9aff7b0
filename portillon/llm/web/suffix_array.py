"""Find token n-grams shared by multiple pages, using a suffix array over the concatenated pages."""

from collections.abc import Sequence

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling (Manber and Myers, 1993).

    A suffix's rank is the number of suffixes known to be smaller. Each pass doubles the compared prefix length and
    sorts only the suffixes that are still tied.
    """
    num_tokens = len(tokens)
    suffixes = np.argsort(tokens)
    rank = np.full(num_tokens + 1, -1)
    positions = np.arange(num_tokens)
    keys = tokens[suffixes]
    prefix_length = 1
    while len(positions):
        boundaries = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes[positions]] = np.maximum.accumulate(
            np.where(boundaries[:-1], positions, 0)
        )
        positions = positions[~(boundaries[:-1] & boundaries[1:])]
        tied = suffixes[positions]
        keys = (
            rank[tied] * (num_tokens + 1)
            + rank[np.minimum(tied + prefix_length, num_tokens)]
            + 1
        )
        sort_order = np.argsort(keys)
        suffixes[positions], keys, prefix_length = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffixes


def compute_token_page_counts(
    pages: Sequence[np.ndarray], min_tokens: int
) -> list[np.ndarray]:
    """For each token of each page, return the highest page count of any n-gram of length ``min_tokens`` covering it.

    Tokens are non-negative integers. A token in no shared n-gram has a count of 1; repeats within a page are ignored.
    """
    lengths = np.array([len(page) + 1 for page in pages])
    # End each page with a unique separator so that matches cannot cross page boundaries.
    tokens = np.concatenate(
        [
            part
            for page_idx, page in enumerate(pages)
            for part in (page, [-1 - page_idx])
        ]
    )
    suffixes = build_suffix_array(tokens)

    # Suffixes that start with the same n-gram are adjacent in the suffix array.
    matches = np.arange(1, len(tokens))
    for offset in range(min_tokens):
        matches = matches[
            tokens[suffixes[matches] + offset] == tokens[suffixes[matches - 1] + offset]
        ]
    boundaries = np.ones(len(tokens) + 1, bool)
    boundaries[matches] = False
    is_repeated = ~(boundaries[:-1] & boundaries[1:])
    starts = suffixes[is_repeated]
    ngram_ids = boundaries[:-1][is_repeated].cumsum()
    page_indices = np.searchsorted(lengths.cumsum(), starts, side="right")
    ngram_page_counts = np.bincount(
        np.unique(ngram_ids * len(pages) + page_indices) // len(pages)
    )[ngram_ids]

    page_counts = np.ones(len(tokens), np.int64)
    for offset in range(min_tokens):
        page_counts[starts + offset] = np.maximum(
            page_counts[starts + offset], ngram_page_counts
        )
    return [part[:-1] for part in np.split(page_counts, lengths.cumsum()[:-1])]
