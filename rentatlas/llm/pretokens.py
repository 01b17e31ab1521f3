"""Pre-tokenize texts at guaranteed token boundaries, so each distinct piece is encoded about once per worker."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from rentatlas.llm.batches import (
    lengths_to_offsets,
    to_byte_strings,
    make_list_array,
    to_utf8_buffer,
)
from rentatlas.llm.words import Words

# The split pattern of word-level byte BPE: contractions, words, single digits and runs of other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class PieceCache:
    """Cache of results for recently seen short pieces. It is cleared when full to bound memory use."""

    def __init__(self, capacity: int = 600_000, max_piece_bytes: int = 48):
        self._capacity = capacity
        self._longest = max_piece_bytes
        self._known: dict[bytes, bytes] = {}

    def look_up(
        self, pieces: pa.Array, compute: Callable[[list[str]], Iterable[bytes]]
    ) -> list[bytes]:
        """Return the result for each of the distinct ``pieces``, calling ``compute`` on the cache misses."""
        keys = to_byte_strings(pieces).tolist()
        results = list(map(self._known.get, keys))
        missing = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            missing, compute([keys[index].decode() for index in missing]), strict=True
        ):
            results[index] = result
        if len(self._known) + len(missing) > self._capacity:
            self._known.clear()
            missing = range(min(len(keys), self._capacity))
        self._known.update(
            (keys[index], results[index])
            for index in missing
            if len(keys[index]) <= self._longest
        )
        return results


class PiecewiseEncoder:
    """Encode texts by tokenizing their distinct pieces and concatenating the token ids.

    ``spec`` is a parsed ``tokenizer.json``. Texts are split before a space that precedes a word, around a newline
    that precedes a word, and between a letter and punctuation or a digit. Texts are passed through unsplit unless
    the tokenizer is known to split at these boundaries itself.
    """

    def __init__(self, spec: dict):
        self._memo = PieceCache()
        added_tokens = [token["content"].encode() for token in spec["added_tokens"]]
        self._leads_word = ~_make_byte_mask(
            bytes(range(33))
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        self._may_cut = _splits_at_words(spec) and not any(
            set(token) & set(b" .,;:!?\n") for token in added_tokens
        )
        self._signs = _PUNCTUATION_DIGIT_MASK & ~_make_byte_mask(b"".join(added_tokens))

    def encode(
        self, texts: pa.Array, encode_pieces: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        """Return token ids per text. ``encode_pieces`` must return each piece's ids as native 32-bit integers."""
        data, offsets = to_utf8_buffer(texts)
        is_start = (
            self._cuts(data, offsets)
            if self._may_cut and len(data)
            else np.zeros(len(data), bool)
        )
        pieces = Words.cut(data, offsets, is_start)
        packed_ids = self._memo.look_up(pieces.vocabulary, encode_pieces)
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        token_ids = make_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), lengths_to_offsets(lengths)
        ).take(pieces.codes)
        return make_list_array(
            token_ids.values, token_ids.offsets.to_numpy()[pieces.bounds]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(
            ((data | 32) - np.uint8(ord("a")) >= 26) & (data < 128)
        )
        before, current, after = (
            data.take(positions + shift, mode="clip") for shift in (-1, 0, 1)
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        precedes_word = self._leads_word[after] & ~is_start[positions + 1]
        is_punct_or_digit = self._signs[current]
        is_newline = current == ord("\n")
        split_before = ((is_punct_or_digit | is_newline) & _LETTER_MASK[before]) | (
            precedes_word & (is_newline | (current == ord(" ")))
        )
        # An apostrophe may form a contraction with the letters after it.
        split_after = (
            is_punct_or_digit & (current != ord("'")) & _LETTER_MASK[after]
        ) | (precedes_word & is_newline)
        is_start[positions.compress(split_before)] = is_start[
            positions.compress(split_after) + 1
        ] = True
        return is_start[:-1]


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_PUNCTUATION_DIGIT_MASK = _make_byte_mask((string.punctuation + string.digits).encode())
_LETTER_MASK = _make_byte_mask(string.ascii_letters.encode())


def _splits_at_words(spec: dict) -> bool:
    if any(
        token[option]
        for token in spec["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ):
        return False
    pretokenizer = spec["pre_tokenizer"] or {}
    normalizer = spec["normalizer"] or {"normalizers": []}
    pretokenizers = pretokenizer.get("pretokenizers", [pretokenizer])
    normalizers = normalizer.get("normalizers", [normalizer])
    match pretokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            safe_normalizers = (
                {"type": "NFC"},
                {"type": "Lowercase"},
                collapse_whitespace,
            )
            return pattern == _WORD_PATTERN and all(
                step in safe_normalizers for step in normalizers
            )
    return False
