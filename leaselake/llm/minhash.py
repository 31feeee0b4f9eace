"""Shingling, MinHash signatures and the in-memory similarity join for one tile (block pair)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from leaselake.llm.words import WHITESPACE, TokenizedTexts, lengths_to_offsets

# Each signature entry packs the coordinate into the low bits and the min-hash into the high bits.
COORDINATE_MASK = 0xFF
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent` percent. The false negative probability is below `miss_rate` for a pair
    exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent from 1 to 100"
            )
        if not 0 < self.coordinates <= COORDINATE_MASK + 1 or self.min_collisions < 1:
            raise ValueError(
                "coordinates must be at most 256, and enough to meet the miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The number of coordinates a candidate pair must agree on, derived from `miss_rate`."""
        k, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts(texts, WHITESPACE, fold_case=True)
        starts, hashes = words.shingles(self.shingle_words)
        offsets = np.searchsorted(starts, words.bounds)
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
        return [
            np.delete(arr, np.flatnonzero(arr[1:] == arr[:-1])) for arr in sorted_hashes
        ]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set, packing each coordinate-value pair into 64 bits."""
        multipliers = np.random.PCG64(self.seed).random_raw(
            self.coordinates
        ) | np.uint64(1)
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = np.multiply.outer(
                    multipliers, shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return min_hashes.view(np.int64) << COORDINATE_MASK.bit_length() | np.arange(
            self.coordinates
        )


class SignatureIndex:
    """An in-memory inverted index over the MinHash signatures of a bounded number of texts.

    `cluster_ids` holds each text's current cluster. Only edges between different clusters are
    searched for, so a tile of n near duplicates yields n - 1 edges rather than all pairs.
    """

    def __init__(
        self, minhash: MinHashConfig, texts: Sequence[bytes], cluster_ids: np.ndarray
    ):
        self._min_percent = minhash.min_percent
        self._min_collisions = minhash.min_collisions
        self._classes = cluster_ids.copy()
        self._sets = minhash.shingle_sets(texts)
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._most_shared = _count_shared_shingles(self._sets)
        self._signatures = minhash.signatures(self._sets)
        order = np.argsort(self._signatures, axis=None)
        self._entries = self._signatures.flat[order]
        self._postings = order // minhash.coordinates

    def link(
        self,
        query_idx: int,
        first_candidate: int,
        prefix: np.ndarray,
        in_bucket: np.ndarray,
    ) -> Iterator[int]:
        """Merge the query text's cluster with those of its matches, yielding one match per cluster.

        Only texts from index `first_candidate` onward are considered. `prefix` holds the
        coordinates of the query's shortest posting lists, in the global list order. A pair is left
        to another tile unless `in_bucket` is true for the first prefix coordinate it agrees on.
        """
        is_eligible = self._may_match(query_idx) & (
            self._classes != self._classes[query_idx]
        )
        is_eligible[:first_candidate] = False
        if not is_eligible.any():
            return
        candidates, collisions = self._merge_lists(query_idx, is_eligible, prefix)
        prefix_matches = (
            self._signatures[np.ix_(candidates, prefix)]
            == self._signatures[query_idx, prefix]
        )
        is_match = in_bucket[prefix_matches.argmax(axis=1)] & (
            collisions >= self._min_collisions
        )
        candidates = candidates[is_match][
            np.argsort(-collisions[is_match], kind="stable")
        ]
        # Verify the best candidate first. Among near duplicates it almost always passes, and
        # merging its cluster lets us skip most of the others.
        for batch in (candidates[:1], candidates[1:]):
            for match_idx in self._confirmed(
                query_idx, batch[self._classes[batch] != self._classes[query_idx]]
            ):
                if self._classes[match_idx] != self._classes[query_idx]:
                    self._classes[self._classes == self._classes[match_idx]] = (
                        self._classes[query_idx]
                    )
                    yield match_idx

    def _may_match(self, query_idx: int) -> np.ndarray:
        """Return a mask of texts whose Jaccard upper bound with the query meets the threshold."""
        max_overlap = np.minimum(self._most_shared, self._most_shared[query_idx])
        return 100 * max_overlap >= self._min_percent * (
            self._sizes + self._sizes[query_idx] - max_overlap
        )

    def _merge_lists(self, query_idx: int, is_eligible: np.ndarray, prefix: np.ndarray):
        """Return the candidates found in the prefix posting lists and their collision counts.

        The longer lists are not scanned; their coordinates are probed only for these candidates.
        """
        signature = self._signatures[query_idx]
        starts = np.searchsorted(self._entries, signature[prefix])
        ends = np.searchsorted(self._entries, signature[prefix], "right")
        postings = np.concatenate(
            [self._postings[start:end] for start, end in zip(starts, ends)]
        )
        collisions = np.bincount(postings, minlength=len(self._sets))

        candidates = np.flatnonzero(is_eligible & (collisions > 0))
        suffix = np.delete(np.arange(len(signature)), prefix)
        suffix_matches = (
            self._signatures[np.ix_(candidates, suffix)] == signature[suffix]
        )
        return candidates, collisions[candidates] + suffix_matches.sum(axis=1)

    def _confirmed(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity meets the threshold."""
        if not len(candidates):
            return candidates
        query_set = self._sets[query_idx]
        candidate_shingles = np.concatenate([self._sets[i] for i in candidates])
        is_shared = (
            query_set.take(np.searchsorted(query_set, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_size = len(query_set) + self._sizes[candidates] - overlap
        return candidates[100 * overlap >= self._min_percent * union_size]


def _count_shared_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles in each set that also appear in at least one other set."""
    all_shingles = np.concatenate(shingle_sets)
    all_shingles.sort()
    is_duplicate = np.append(all_shingles[1:] == all_shingles[:-1], False)
    return np.array(
        [
            is_duplicate[np.searchsorted(all_shingles, shingles)].sum()
            for shingles in shingle_sets
        ]
    )
