"""Sharded storage for a tokenised corpus that can be searched without decoding.

The token ids of all documents are concatenated in ascending ``doc_id`` order and split into shards at document
boundaries. Each shard is a wavelet matrix in one Zstandard-compressed Parquet file. Spark writes the files, so any
storage it supports can be used, and task retries leave no partially written shards.

    <path>/shards   one file per shard: its documents, alphabet, bit planes and offset within its partition
    <path>/parts    the global start offset of each partition (the shards of one task); written last
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rentatlas.frames import create_small_dataframe
from rentatlas.llm.batches import (
    lengths_to_offsets,
    add_package_to_worker_path,
    make_list_array,
    from_utf8_buffer,
    iter_text_slices,
)
from rentatlas.llm.corpus import text_or_empty
from rentatlas.llm.pretokens import PiecewiseEncoder
from rentatlas.llm.wavelet import WaveletMatrix

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet array<int>, planes array<binary>"
)
_PART_SCHEMA = "part int, part_start long"
_PIECES_PER_CALL = 2_000

# The byte-level pre-tokenizer does not split a piece matching this pattern, and only remaps its leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_BYTE_LEVEL_SPACE = "\u0120"


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_tokens: int = 2**21,
) -> "TokenShards":
    """Encode each full text with the tokenizers library, append ``end_id`` and write the ids to a new ``path``.

    A shard ends with the first document that brings it to at least ``shard_tokens``, so documents are never split.
    Null or empty text is encoded as just ``end_id``. Null document ids sort first, and rows with duplicate ids are
    all kept, ordered by text hash. Other columns are not stored. Empty input produces a dataset with no shards.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError(
            "end_id must not be negative, and shard_tokens must be positive"
        )
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    broadcast_encoder = spark.sparkContext.broadcast(_LibraryEncoder(tokenizer_file))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        encoded_chunks = (
            chunk.set_column(
                2, "ids", broadcast_encoder.value.encode(chunk["text"], end_id)
            )
            for chunk in chunks
        )
        offset = 0
        for documents in _rebatch_by_shard(encoded_chunks, shard_tokens):
            shard = _build_shard_row(documents, offset)
            offset += shard["n_tokens"][0].as_py()
            yield shard

    # Use the input partition id as the last range key so that many identical rows can be split across tasks.
    keyed_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    keyed_df = keyed_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    shards_df = sorted_df.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(build_shards, _SHARD_SCHEMA)
    options = {
        "maxRecordsPerFile": "1",
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    shards_df.write.options(**options).parquet(f"{path}/shards")

    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    tokens_by_partition = dict(
        sorted(written_df.groupBy("part").sum("n_tokens").collect())
    )
    partition_offsets = zip(
        tokens_by_partition, accumulate(tokens_by_partition.values(), initial=0)
    )
    create_small_dataframe(
        spark, partition_offsets, StructType.fromDDL(_PART_SCHEMA)
    ).coalesce(1).write.parquet(f"{path}/parts")
    return TokenShards(spark, path)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def places(self, positions: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        offsets = positions - self.bounds[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


class TokenShards:
    """Reader for :func:`write_token_shards` output. Positions are zero-based token offsets in the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        add_package_to_worker_path(spark)
        # Safe to broadcast: the table has at most one row per write task.
        partitions_df = F.broadcast(
            spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
        )
        shards_df = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .join(partitions_df, "part")
        )
        self._shards = shards_df.withColumn(
            "start", F.col("part_start") + F.col("offset")
        )

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, token_ids)``. Packed ids are little-endian unsigned 32-bit integers."""

        def read_documents(shard: _Shard) -> dict:
            flat_ids = shard.matrix.ids()
            offsets = shard.bounds
            if packed:
                token_ids = from_utf8_buffer(flat_ids.astype("<u4"), 4 * offsets).view(
                    pa.binary()
                )
            else:
                token_ids = make_list_array(flat_ids, offsets)
            starts = shard.start + offsets[:-1]
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": np.diff(offsets),
                "token_ids": token_ids,
            }

        ids_type = "binary" if packed else "array<int>"
        return _map_shards(
            self._shards,
            read_documents,
            f"doc_id long, start long, n_tokens long, token_ids {ids_type}",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, doc_id, offset, token_id)`` for each existing position in ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, shard.matrix.size)
            )
            return shard.places(positions) | {
                "token_id": shard.matrix.access(positions)
            }

        return _map_shards(
            self._covering(start, stop),
            read_tokens,
            "position long, doc_id long, offset long, token_id int",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``(token_id, n_occurrences)`` for each requested id that occurs in the corpus."""
        requested_ids = np.unique(np.array(token_ids, np.int32))

        def count_occurrences(shard: _Shard) -> dict:
            matched_ids = np.intersect1d(requested_ids, shard.matrix.alphabet)
            return {
                "token_id": matched_ids,
                "n": np.array(
                    [shard.matrix.count(token_id) for token_id in matched_ids], np.int64
                ),
            }

        shard_counts_df = _map_shards(
            self._shards, count_occurrences, "token_id int, n long"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("n").alias("n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` for each occurrence of a token; ``offset`` is within its document."""
        matching_df = self._shards.where(F.array_contains("alphabet", token_id))
        schema = "position long, doc_id long, offset long"
        return _map_shards(
            matching_df,
            lambda shard: shard.places(shard.matrix.occurrences(token_id)),
            schema,
        )

    def _covering(self, start: int, stop: int) -> DataFrame:
        """Return the shards that overlap ``[start, stop)``.

        The extra filter on ``part`` lets predicate pushdown skip other files using Parquet footer statistics.
        """
        overlapping_df = self._shards.where(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return overlapping_df.where(
            F.col("part").between(
                *overlapping_df.agg(F.min("part"), F.max("part")).first()
            )
        )


class _LibraryEncoder:
    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        spec = json.loads(self._tokenizer.to_str())
        self._pieces = PiecewiseEncoder(spec)
        self._keeps_plain_words = (
            spec["normalizer"] is None
            and (spec["pre_tokenizer"] or {}).items()
            >= {"type": "ByteLevel", "add_prefix_space": False}.items()
            and not any(
                re.fullmatch("[ A-Za-z]*", token["content"])
                for token in spec["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        token_ids = self._pieces.encode(texts, self._encode_pieces)
        offsets = token_ids.offsets.to_numpy()
        return make_list_array(
            np.insert(token_ids.values.to_numpy(), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each piece.

        Where possible, plain words go directly to the tokenizer's model, since preprocessing a word costs twice as
        much as applying its BPE merges.
        """
        word_matches = (
            list(map(_PLAIN_WORD.fullmatch, pieces))
            if self._keeps_plain_words
            else [None] * len(pieces)
        )
        fallback_encodings = self._encode_texts(
            [piece for piece, word_match in zip(pieces, word_matches) if not word_match]
        )
        tokenize = self._tokenizer.model.tokenize
        for piece, word_match in zip(pieces, word_matches):
            if word_match:
                yield array(
                    "i",
                    [
                        token.id
                        for token in tokenize(piece.replace(" ", _BYTE_LEVEL_SPACE))
                    ],
                ).tobytes()
            else:
                yield next(fallback_encodings)

    def _encode_texts(self, pieces: list[str]) -> Iterator[bytes]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("i", encoding.ids).tobytes()


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input rows into one batch per shard."""
    buffer, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_row(documents: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(documents["ids"].flatten().to_numpy())
    array_cols = {
        "doc_ids": documents["doc_id"],
        "doc_lengths": documents["ids"].value_lengths().cast(pa.int64()),
        "alphabet": matrix.alphabet,
        "planes": pa.array([plane.packed for plane in matrix.planes], pa.binary()),
    }
    scalar_cols = {
        "part": documents["part"][:1],
        "offset": [offset],
        "n_tokens": [matrix.size],
    }
    return pa.record_batch(
        scalar_cols
        | {
            name: make_list_array(values, [0, len(values)])
            for name, values in array_cols.items()
        }
    )


def _map_shards(
    shards_df: DataFrame, shard_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, doc_lengths, alphabet, planes in zip(*batch.columns):
                offsets = lengths_to_offsets(doc_lengths.values.to_numpy())
                matrix = WaveletMatrix(
                    alphabet.values.to_numpy(), planes.as_py(), int(offsets[-1])
                )
                yield pa.record_batch(
                    shard_fn(_Shard(start.as_py(), doc_ids.values, offsets, matrix))
                )

    return shards_df.select(
        "start", "doc_ids", "doc_lengths", "alphabet", "planes"
    ).mapInArrow(process_batches, schema)
