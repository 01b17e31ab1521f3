"""Text structure counts and the derived ratios that quality models use as features."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from rentatlas.llm.batches import to_byte_strings
from rentatlas.llm.words import Words

# Byte values included in each character count. In UTF-8, every code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if code not in b" \t\n\v\f\r" and not 0x80 <= code <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_full_stops": b".",
}

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "full_stops_per_word": ("n_full_stops", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

COUNTS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)


def count_structure(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute every statistic in ``COUNTS`` for each text. All are 0 for a text with no words.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once in the text.
    """
    byte_strings = to_byte_strings(texts)
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in byte_strings
        ]
    )
    char_counts = (
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in _COUNTED_BYTES.values()
    )
    line_counts = np.array([_count_lines(text) for text in byte_strings]).T
    return dict(
        zip(
            COUNTS,
            (words.counts, *char_counts, *line_counts, *_count_repetition(words)),
            strict=True,
        )
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repetition(words: Words) -> tuple[np.ndarray, np.ndarray]:
    # Word ids are never shared between texts, so a trigram that spans two texts can never repeat.
    text_indices = words.owners
    n_texts = len(words.counts)
    unigram_ids, unique_keys = pd.factorize(text_indices << 32 | words.codes)
    bigram_ids, _ = pd.factorize(unigram_ids[:-1] * len(unique_keys) + unigram_ids[1:])
    trigram_ids, _ = pd.factorize(bigram_ids[:-1] * len(unique_keys) + unigram_ids[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    repeat_mask = np.zeros(len(unigram_ids), bool)
    for offset in range(3):
        repeat_mask[repeat_starts + offset] = True
    return np.bincount(unique_keys >> 32, minlength=n_texts), np.bincount(
        text_indices[repeat_mask], minlength=n_texts
    )
