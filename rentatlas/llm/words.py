"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rentatlas.llm.batches import lengths_to_offsets, to_byte_strings, from_utf8_buffer


@dataclass(frozen=True)
class Words:
    """Tokenised texts, where text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_start: np.ndarray
    ) -> "Words":
        """Split the buffer at each text boundary and each byte flagged in ``is_start``, preserving every byte."""
        is_boundary = np.append(is_start, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = from_utf8_buffer(data, word_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return signed 64-bit hashes that are deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(strings)), np.uint64, len(strings)
    ).view(np.int64)
