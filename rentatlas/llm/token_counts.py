"""Count tokens under a unigram model, using a Viterbi forward pass memoised in a trie.

The best segmentation of a prefix does not depend on what follows it. Distinct pre-tokens are therefore inserted
into a trie where each node stores the score and token count of its prefix's best segmentation. A prefix is
computed once for all pre-tokens that share it, and token sequences are never materialised.
"""

import math
import struct
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentatlas.llm.batches import make_struct_array, make_text_udf, to_utf8_buffer
from rentatlas.llm.corpus import text_or_empty, with_struct_fields
from rentatlas.llm.pretokens import PieceCache
from rentatlas.llm.words import Words

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10
_WORDS_PER_TRIE = 5_000
_TERMINAL = struct.Struct("dd")


def count_tokens(docs: DataFrame, model: "UnigramModel") -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the most likely segmentation of each full text.

    Ties are broken by the fewest tokens. Null and empty texts have 0 tokens and log-probability 0.
    Rows are processed independently, so duplicates and null ids need no special handling.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "n_tokens long, log_probability double"
    count_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.count(texts), schema
    )
    return with_struct_fields(docs, count_udf(text_or_empty()))


def token_totals(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate :func:`count_tokens` output into document and token totals per group, including null groups."""
    total_tokens = F.coalesce(F.sum("n_tokens"), F.lit(0))
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), total_tokens.alias("n_tokens")
    )


class UnigramModel:
    """A unigram vocabulary of pieces and their log-probabilities.

    As in SentencePiece, ``▁`` represents a space, and one is prepended to every non-empty text. An
    out-of-vocabulary character scores lower than any piece and falls back to one token per byte.
    """

    def __init__(self, log_probabilities: Mapping[str, float]):
        piece_scores = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in log_probabilities.items()
        }
        prefix_scores = {
            piece[:end]: -math.inf
            for piece in piece_scores
            for end in range(1, len(piece))
        }
        self.scores = prefix_scores | piece_scores
        self.unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._memo = PieceCache()

        # A pre-token starts at any non-letter ASCII byte, unless some piece spans that byte and the preceding one.
        separable = np.tile(
            [code < 128 and not chr(code).isalpha() for code in range(256)], (256, 1)
        )
        for byte_pair in {
            byte_pair
            for piece in piece_scores
            for byte_pair in pairwise(piece.encode())
        }:
            separable[byte_pair] = False
        self._separable = separable.ravel()

    @classmethod
    def load(cls, model_file: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        A unigram model provides its own log-probabilities. A BPE model stores only integer ranks, so its pieces
        are assigned probabilities by Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(weights / weights.sum())
        # Round to float32, as in the model file, so that float64 sums are exact and ties compare equal.
        return cls(
            dict(
                zip(
                    map(model.id_to_piece, piece_ids),
                    scores.astype(np.float32).tolist(),
                )
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        prefix_space = pc.if_else(pc.equal(texts, ""), "", " ")
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(
                prefix_space, pc.replace_substring(texts, SPACE_MARK, " "), ""
            )
        )
        pretokens = Words.cut(
            data,
            offsets,
            self._separable[np.roll(data, 1).astype(np.uint16) << 8 | data],
        )
        packed_results = self._memo.look_up(pretokens.vocabulary, self._terminals)
        scores, token_counts = np.frombuffer(b"".join(packed_results)).reshape(-1, 2).T
        text_indices = pretokens.owners
        return make_struct_array(
            n_tokens=np.bincount(
                text_indices, token_counts[pretokens.codes], len(texts)
            ).astype(np.int64),
            log_probability=np.bincount(
                text_indices, scores[pretokens.codes], len(texts)
            ).astype(float),
        )

    def _terminals(self, pretokens: list[str]) -> Iterator[bytes]:
        """Return each pre-token's packed score and token count, in input order.

        Sorting groups pre-tokens with shared prefixes, so using a small trie per batch loses almost no reuse.
        """
        results, sorted_pretokens = {}, sorted(pretokens)
        for start in range(0, len(sorted_pretokens), _WORDS_PER_TRIE):
            trie = ForwardTrie(self)
            for pretoken in sorted_pretokens[start : start + _WORDS_PER_TRIE]:
                results[pretoken] = _TERMINAL.pack(*trie.insert(pretoken))
        return map(results.get, pretokens)


class ForwardTrie:
    """A trie keyed by prefix. Each node stores its forward score, token count and partial piece matches.

    A partial match is the text since a candidate token boundary, with the score and token count at that boundary.
    """

    # Longer prefixes are rarely shared, so they are computed but not cached.
    DEPTH = 64

    def __init__(self, model: UnigramModel):
        self._model = model
        self.nodes: dict[str, tuple] = {"": (0.0, 0, ())}

    def insert(self, pretoken: str) -> tuple[float, int]:
        """Insert a pre-token and return the score and token count at its terminal node."""
        nodes = self.nodes
        depth = min(len(pretoken), self.DEPTH)
        while pretoken[:depth] not in nodes:
            depth -= 1
        node = nodes[pretoken[:depth]]
        for end, character in enumerate(pretoken[depth:], depth + 1):
            node = self._child(node, character)
            if end <= self.DEPTH:
                nodes[pretoken[:end]] = node
        return node[:2]

    def _child(self, parent: tuple, character: str) -> tuple:
        scores, (parent_score, parent_count, partial_matches) = (
            self._model.scores,
            parent,
        )
        best_score = parent_score + self._model.unknown_score
        best_count = parent_count + len(character.encode())
        next_matches = []
        for prefix, boundary_score, boundary_count in (
            *partial_matches,
            ("", parent_score, parent_count),
        ):
            piece = prefix + character
            if piece in scores:
                next_matches.append((piece, boundary_score, boundary_count))
                candidate_score = boundary_score + scores[piece]
                if candidate_score > best_score or (
                    candidate_score == best_score and boundary_count < best_count
                ):
                    best_score = candidate_score
                    best_count = boundary_count + 1
        return best_score, best_count, next_matches
