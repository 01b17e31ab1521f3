"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015), which stores a sequence as one bit plane per symbol bit.

Each plane stores one bit of every symbol, and the symbols are then stably partitioned by that bit, zeros first.
Rank queries map a position down through the planes, and select queries map it back up. Equal symbols end up
contiguous, which makes counting and locating them cheap.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from rentatlas.llm.batches import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A bit vector that supports rank and select using one cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        widths = np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        return self._ones_before[block] + _popcount_low_bits(
            self._blocks[block], widths
        ).sum(axis=1)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        prefix_counts = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        ranks = ranks - prefix_counts[block]
        is_before_target = (
            np.bitwise_count(words).cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
        )
        ranks = ranks - (np.bitwise_count(words) * is_before_target).sum(
            axis=1, dtype=np.int64
        )
        word_index = is_before_target.sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        offset = np.zeros(len(words), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (_popcount_low_bits(word, offset + step) <= ranks)
        return block * _BLOCK_BITS + word_index * 64 + offset

    def descend(self, positions: np.ndarray, bits) -> np.ndarray:
        """Map ``positions`` to the next plane, given the symbols' ``bits`` in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )


class WaveletMatrix:
    """A sequence of token ids encoded as indices into ``alphabet``.

    The alphabet holds only the ids present, most frequent first, to minimise the number of planes.
    """

    def __init__(self, alphabet: np.ndarray, planes: Sequence[bytes], size: int):
        self.alphabet, self.size = alphabet, size
        self.planes = [BitPlane(packed, size) for packed in planes]

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[token_ids], []
        for level in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = codes & (1 << level) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes, len(token_ids))

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned_codes = codes
            codes = np.empty_like(codes)
            zero_positions = np.flatnonzero(~bits)
            codes[zero_positions] = partitioned_codes[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = partitioned_codes[len(zero_positions) :] | (
                1 << level
            )
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions`` without decoding the full sequence."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = (
                np.frombuffer(plane.packed, np.uint8)[positions >> 3] >> (positions & 7)
                & 1
            )
            codes = codes << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, stop)``."""
        return len(self._run(token_id, start, self.size if stop is None else stop)[1])

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        bits, run = self._run(token_id, 0, self.size)
        positions = np.arange(run.start, run.stop)
        for plane, bit in reversed(list(zip(self.planes, bits))):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run(self, token_id: int, start: int, stop: int) -> tuple[list[int], range]:
        """Return the token's code bits and the range its occurrences in ``[start, stop)`` occupy after the last plane."""
        (matches,) = np.nonzero(self.alphabet == token_id)
        if not len(matches):
            return [], range(0)
        bits = [
            int(matches[0]) >> level & 1 for level in reversed(range(len(self.planes)))
        ]
        bounds = np.clip([start, stop], 0, self.size)
        for plane, bit in zip(self.planes, bits):
            bounds = plane.descend(bounds, bit)
        return bits, range(*bounds)


def _popcount_low_bits(words: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Count the set bits among the lowest ``widths`` bits of each word."""
    return np.bitwise_count(words << (64 - widths).astype(np.uint64)).astype(np.int64)
