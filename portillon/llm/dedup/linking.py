"""Link near-duplicates within a bounded block: filter by signature distance, then verify on the full shingle sets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from portillon.llm.dedup.signatures import MinHashScheme, shingle_set


@dataclass(frozen=True)
class SimilarityRule:
    """Links two texts if their signatures are within the Hamming radius and they meet the Jaccard threshold."""

    shingle_words: int
    threshold_percent: int
    code: MinHashScheme

    def merged_components(
        self, _block_key: tuple, rows: Iterable[tuple]
    ) -> Iterator[tuple[int, int]]:
        """Merge the linked components of a block and yield (old id, minimum id) for each id that changes.

        Rows are (component, text, asks, answers), where ``asks`` marks query rows and ``answers`` marks target rows.
        Every query is compared with every target unless the two are already connected. The closest signatures are
        checked first, so connecting a cluster of near-duplicates takes about one set comparison per member.
        """
        components, texts, is_query, is_target = zip(*rows, strict=True)
        shingle_sets = [shingle_set(text, self.shingle_words) for text in texts]
        signatures = np.stack(
            [self.code.signature(shingles) for shingles in shingle_sets]
        )
        overlaps = _OverlapCounter(shingle_sets)
        labels = np.array(components)
        pending = np.array(is_target) & (overlaps.sizes > 0)
        for row in np.flatnonzero(is_query):
            pending[row] = False
            targets = np.flatnonzero(pending & (labels != labels[row]))
            distances = (signatures[targets] != signatures[row]).sum(axis=1)
            neighbors = targets[
                np.argsort(distances, kind="stable")[
                    : np.count_nonzero(distances <= self.code.radius)
                ]
            ]
            while len(neighbors):
                # Check one candidate per component first; the rest are only needed if it does not match.
                checked = np.zeros(len(neighbors), bool)
                checked[np.unique(labels[neighbors], return_index=True)[1]] = True
                matches = overlaps.similar(
                    row, neighbors[checked], self.threshold_percent
                )
                if not len(matches):
                    matches, checked[:] = (
                        overlaps.similar(
                            row, neighbors[~checked], self.threshold_percent
                        ),
                        True,
                    )
                merged_labels = np.append(labels[matches], labels[row])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
                neighbors = neighbors[~checked & (labels[neighbors] != labels[row])]
        yield from {
            pair
            for pair in zip(components, labels.tolist(), strict=True)
            if pair[0] != pair[1]
        }


class _OverlapCounter:
    """Computes one-to-many set intersection sizes using a boolean mask over the block's shingles."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._members = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self._flags = np.zeros(len(vocabulary), bool)

    def similar(
        self, row: int, candidates: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity with ``row`` is at least ``threshold_percent``.

        Every candidate must have a non-empty shingle set.
        """
        if not len(candidates):
            return candidates
        sizes = self.sizes[candidates]
        self._flags[self._members[row]] = True
        hits = self._flags[
            np.concatenate([self._members[candidate] for candidate in candidates])
        ]
        self._flags[self._members[row]] = False
        intersections = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * intersections
            >= threshold_percent * (self.sizes[row] + sizes - intersections)
        ]
