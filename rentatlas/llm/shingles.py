"""Word shingling and prefix-filter signatures for set similarity joins.

All sets use one global ordering, rarest shingles first. If a match may lack up to ``m`` of a set's shingles, the
prefix must be long enough that sharing no signature implies at least ``m + 1`` missing shingles. Rare shingles are
signatures on their own. Frequent ones would produce false-positive candidates, so they are used only in combinations
of two or three, and the prefix is extended to compensate (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local
similarity search for unstructured text", 2016).
"""

import operator
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentatlas.llm.words import Words, hash_strings

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WIDEST = 3


def exact_shingles(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``length``-word shingles, lowercasing ASCII letters only.

    A text with fewer than ``length`` words gives a single shingle, and a text with no words gives none.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(length, len(words))))))


def hash_shingles(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's :func:`exact_shingles`."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary).view(np.uint64)[words.codes]
    window_hashes = _hash_windows(word_hashes, length)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < length:
            yield _hash_windows(word_hashes[start:stop], max(stop - start, 1))
        else:
            sorted_hashes = np.sort(window_hashes[start : stop - length + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    window_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        window_hashes = (
            window_hashes ^ word_hashes[offset : offset + len(window_hashes)]
        ) * _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32
    return window_hashes.view(np.int64)


def get_counter_indexes(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return (shingles.view(np.uint64) >> 32) * np.uint64(n_counters) >> 32


@dataclass(frozen=True)
class PrefixScheme:
    """Shingle ordering and frequency classes, based on hashed document frequencies.

    Counts never underestimate, so a shingle with a count up to ``class_limits[0]`` is guaranteed to be rare. Those
    up to ``class_limits[1]`` are combined in pairs and the rest in triples. The counts affect only the cost of a
    join, not its result.
    """

    counts: np.ndarray
    class_limits: tuple[int, int]
    threshold: Fraction

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and, for each, an upper bound on its overlap with a set first matched on it."""
        size = len(shingles)
        required_coverage = min(size - self._least_overlap(size) + 1, size)
        doc_freqs = self.counts[get_counter_indexes(shingles, len(self.counts))]
        order = np.argsort(doc_freqs, kind="stable")
        if not size or doc_freqs[order[required_coverage - 1]] <= self.class_limits[0]:
            return shingles[order[:required_coverage]], size - np.arange(
                required_coverage
            )

        widths = np.searchsorted(self.class_limits, doc_freqs[order]) + 1
        overlap_bounds: dict[int, int] = {}
        for n_buckets, max_width in self._layouts(size):
            buckets, coverage = defaultdict(list), 0
            for shingle, width in zip(
                shingles[order].tolist(), np.minimum(widths, max_width).tolist()
            ):
                bucket = buckets[width, shingle % n_buckets]
                for other_shingles in combinations(bucket, width - 1):
                    signature = reduce(operator.xor, other_shingles, shingle)
                    overlap_bounds[signature] = max(
                        overlap_bounds.get(signature, 0), size - coverage
                    )
                bucket.append(shingle)
                coverage += len(bucket) >= width
                if coverage == required_coverage:
                    break
        return np.array(list(overlap_bounds), np.int64), np.array(
            list(overlap_bounds.values())
        )

    def _layouts(self, size: int) -> set[tuple[int, int]]:
        """Return the layouts for a set as (buckets per class, maximum combination width) pairs.

        The width is capped so that the prefix can still reach the required coverage. Shingles are combined only
        within a bucket, and the bucket count grows with set size, which keeps the number of signatures linear in set
        size. A pair uses the layout of its smaller set, so layouts are included for every possible smaller match.
        """
        layouts = set()
        for bits in range(
            self._least_overlap(size).bit_length(), size.bit_length() + 1
        ):
            min_size = 1 << (bits - 1)
            min_overlap = self._least_overlap(min_size)
            n_buckets = max(min_size - min_overlap, 1)
            valid_widths = (
                width
                for width in range(1, _WIDEST + 1)
                if n_buckets * width * (width - 1) // 2 < min_overlap
            )
            layouts.add((n_buckets, max(valid_widths)))
        return layouts

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)
