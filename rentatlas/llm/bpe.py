"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

Later characters in a word can change its earlier tokens, but only through a chain of merges of increasing rank, each
extending one token further back. The merge list determines the longest such chain, which bounds the lookahead. A
token that ends before the lookahead region is final and can be emitted, so words of any length are encoded in
constant memory (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentatlas.llm.batches import cache_per_worker, make_struct_array, make_text_udf
from rentatlas.llm.corpus import text_or_empty, with_struct_fields
from rentatlas.llm.pretokens import PiecewiseEncoder

_DECODE_CHUNK_SIZE = 16_384


def encode(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library's output for the full text without adding special tokens.

    Null or empty text produces an empty list. Rows are encoded independently, so duplicates and null document ids
    need no special handling.
    """
    get_codec = cache_per_worker(
        docs_df.sparkSession, BpeCodec, Path(tokenizer_file).read_bytes()
    )
    encode_udf = make_text_udf(
        docs_df.sparkSession, lambda texts: get_codec().encode(texts), "array<int>"
    )
    return docs_df.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, BpeCodec, Path(tokenizer_file).read_bytes()
    )
    decode_udf = make_text_udf(
        df.sparkSession, lambda ids: get_codec().decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf(F.coalesce("token_ids", F.array())))


def round_trip(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the outputs of :func:`encode` and :func:`decode` in a single pass through one Python worker."""
    get_codec = cache_per_worker(
        docs_df.sparkSession, BpeCodec, Path(tokenizer_file).read_bytes()
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return make_struct_array(token_ids=ids, decoded=get_codec().decode(ids))

    round_trip_udf = make_text_udf(
        docs_df.sparkSession, encode_and_decode, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs_df, round_trip_udf(text_or_empty()))


def compute_lookahead_bound(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of characters that must follow a token before further input cannot change it.

    A merge can change its left token only if its right token starts at a position that earlier merges can still
    affect. The extra 1 accounts for the last character, which may turn out to end the word.
    """
    lookahead_by_token: dict[str, int] = {}
    for left, right in merges:
        right_lookahead = max(
            lookahead_by_token.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), len(left) + right_lookahead
        )
    return max(lookahead_by_token.values(), default=0) + 1


class BpeTransducer:
    """Encodes a word into token ids while buffering at most ``window`` characters."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[tuple[str, str]],
        end_of_word_suffix: str = "",
    ):
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead is known to suffice"
            )
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = array("i", (vocabulary[left + right] for left, right in merges))
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._inner = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._final = {
            token_id: vocabulary[token + end_of_word_suffix]
            for token, token_id in self._inner.items()
        }
        self.lookahead = compute_lookahead_bound(merges)
        self.window = 2 * self.lookahead + max(self._lengths.values())

    def tokens(self, characters: Iterable[str]) -> Iterator[int]:
        symbols = map(self._inner.__getitem__, characters)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            for token in self._merge(buffer.copy()):
                if len(buffer) - self._lengths[token] < self.lookahead:
                    break
                del buffer[: self._lengths[token]]
                yield token
            buffer += islice(symbols, self.window - len(buffer))
        if buffer:
            buffer[-1] = self._final[buffer[-1]]
            yield from self._merge(buffer)

    def _merge(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._merged)
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while ranks and (min_rank := min(ranks)) != no_merge_rank:
            i = ranks.index(min_rank)
            del ranks[i], tokens[i]
            tokens[i] = token = self._merged[min_rank]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], token), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((token, tokens[i + 1]), no_merge_rank)
        return tokens


class StreamDecoder:
    """Incrementally decodes token ids in chunks of any size, buffering only the bytes of an incomplete character."""

    def __init__(self, token_bytes: np.ndarray, separator: bytes):
        self._token_bytes = token_bytes
        self._separator = separator
        self._lead = b""
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
        if not len(valid_ids):
            return ""
        data = self._lead + self._separator.join(self._token_bytes[valid_ids].tolist())
        self._lead = self._separator
        return self._utf8.decode(data)

    def finish(self) -> str:
        return self._utf8.decode(b"", final=True)


class BpeCodec:
    """A byte-level BPE ``tokenizer.json``. Its own normaliser and splitter find the words; the merging is done here."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        spec = json.loads(tokenizer.to_str())
        _check_supported(spec)
        model = spec["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._pieces = PiecewiseEncoder(spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_tokens_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_tokens_regex or '(?!)'})")
        self.transducer = BpeTransducer(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )

        # A tokenizer without a decoder joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([to_bytes(token) for token in tokens], object)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._pieces.encode(
            texts, lambda pieces: map(self._encode_piece, pieces)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        texts = []
        for start, stop in pairwise(id_lists.offsets.to_numpy().tolist()):
            decoder = self.decoder()
            parts = [
                decoder.feed(ids[i : min(i + _DECODE_CHUNK_SIZE, stop)])
                for i in range(start, stop, _DECODE_CHUNK_SIZE)
            ]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    def decoder(self) -> StreamDecoder:
        return StreamDecoder(self._token_bytes, self._separator)

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("i")
        for part in self._added_pattern.split(piece):
            if part in self._added:
                ids.append(self._added[part])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                ids.extend(self.transducer.tokens(word))
        return ids.tobytes()


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte map. Printable bytes use their own code points; the rest are numbered from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


_CHAR_TO_BYTE = _build_byte_alphabet()


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or _CHAR_TO_BYTE.keys() - model["vocab"].keys()
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model[name]
    ]
    options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    unsupported += [
        name for name in options if any(token[name] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {', '.join(unsupported)}"
        )
