import hashlib
import json
import math
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, normalizers

from rentatlas.llm import batches, bpe, queries
from rentatlas.llm.corpus import get_tokenizer_path
from rentatlas.llm.pretokens import PieceCache, PiecewiseEncoder
from rentatlas.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from rentatlas.llm.token_counts import (
    ForwardTrie,
    UnigramModel,
    count_tokens,
    token_totals,
)
from rentatlas.llm.token_shards import _LibraryEncoder, write_token_shards
from rentatlas.llm.wavelet import WaveletMatrix
from tests.builders import frame
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
)

FRAGMENTS = [
    *" \n\t.,!'<\xa0\u2003\u0301",
    "  ",
    "'s",
    "'ll",
    "a",
    "The",
    "é",
    "Σ",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
    "".join
)


@cache
def library(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(file_name))


@cache
def codec(file_name: str) -> bpe.BpeCodec:
    return bpe.BpeCodec(library(file_name).to_str().encode())


def encode_with_reference(file_name: str, text: str | None) -> list[int]:
    return library(file_name).encode(text or "", add_special_tokens=False).ids


def read_texts_by_id(data_dir: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def test_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    slices = batches.iter_text_slices(pa.array(["ab", "cd", "long text", "", "e"]))
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_piece_cache_evicts_when_full_and_returns_correct_values():
    piece_cache = PieceCache(capacity=3)
    cache_misses = []
    for pieces in ("ab", "bc", "de", "ae"):
        values = piece_cache.look_up(
            pa.array(list(pieces)),
            lambda uncached: cache_misses.extend(uncached) or map(str.encode, uncached),
        )
        assert b"".join(values).decode() == pieces
    assert cache_misses == list("abcdea")


def test_word_is_encoded_once_regardless_of_surrounding_punctuation():
    encoder = PiecewiseEncoder(json.loads(library(BYTE_TOKENIZER).to_str()))
    cache_misses = []
    texts = pa.array(["word%%%", "word$$$", "(word)", "word.\nword"])
    encoder.encode(
        texts, lambda uncached: cache_misses.extend(uncached) or [b""] * len(uncached)
    )
    assert sorted(cache_misses) == ["\n", "$$$", "%%%", "(", ")", ".", "word"]


@pytest.mark.parametrize("file_name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_piecewise_encoding_matches_full_text_encoding(file_name):
    rng = random.Random(1)
    fragments = [
        *FRAGMENTS,
        *"%(-_=|>sKe\r\x1c\x85\u0338",
        " word",
        "42",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    expected = [encode_with_reference(file_name, text) for text in texts]
    encoded = _LibraryEncoder(get_tokenizer_path(file_name)).encode(pa.array(texts), 2)
    assert encoded.to_pylist() == [[*ids, 2] for ids in expected]
    assert codec(file_name).encode(pa.array(texts)).to_pylist() == expected


class TestBpe:
    @pytest.mark.parametrize("file_name", [WORD_TOKENIZER, BYTE_TOKENIZER])
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def test_encode_and_decode_match_reference_tokenizer(self, file_name, texts):
        ids = codec(file_name).encode(pa.array(texts))
        assert ids.to_pylist() == [
            encode_with_reference(file_name, text) for text in texts
        ]
        expected = [
            library(file_name).decode(row, skip_special_tokens=False)
            for row in ids.to_pylist()
        ]
        assert codec(file_name).decode(ids).to_pylist() == expected

    @pytest.mark.parametrize("file_name", [WORD_TOKENIZER, BYTE_TOKENIZER])
    def test_transducer_streams_tokens_before_consuming_the_full_word(self, file_name):
        word = make_random_text(random.Random(8), 3_000).replace(" ", "")
        transducer = codec(file_name).transducer
        characters = iter(word)
        next(transducer.tokens(characters))
        assert len(list(characters)) == len(word) - transducer.window > 10_000
        assert list(transducer.tokens(word)) == encode_with_reference(file_name, word)

    def test_lookahead_is_sufficient_for_random_merge_lists(self):
        rng = random.Random(9)
        for _ in range(150):
            tokens, merges = ["a", "b", "c"], []
            while len(merges) < 8:
                if "".join(merge := tuple(rng.choices(tokens, k=2))) not in tokens:
                    tokens.append("".join(merge))
                    merges.append(merge)
            vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
            word = "".join(rng.choices(tokens, k=200))
            expected = [
                token.id for token in models.BPE(vocabulary, merges).tokenize(word)
            ]
            assert list(bpe.BpeTransducer(vocabulary, merges).tokens(word)) == expected

    def test_lookahead_bound_only_counts_merge_chains_of_increasing_rank(self):
        chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
        assert (
            bpe.compute_lookahead_bound(chain),
            bpe.compute_lookahead_bound(chain[::-1]),
        ) == (5, 2)

    def test_incremental_decoding_matches_reference_for_split_and_invalid_utf8(self):
        rng = np.random.default_rng(10)
        ids = np.array(
            [
                *encode_with_reference(BYTE_TOKENIZER, "漢\U0001f3e0"),
                *rng.integers(256, size=3_000),
                160,
            ]
        )
        decoder = codec(BYTE_TOKENIZER).decoder()
        text = "".join(map(decoder.feed, ids[:, None])) + decoder.finish()
        assert text == library(BYTE_TOKENIZER).decode(ids.tolist()) and text.startswith(
            "漢\U0001f3e0"
        )

    def test_rejects_unsupported_tokenizer(self):
        with pytest.raises(ValueError, match="byte-level"):
            bpe.BpeCodec(Tokenizer(models.WordLevel({"a": 0})).to_str().encode())

    def test_edge_case_rows_round_trip(self, spark):
        path = get_tokenizer_path(BYTE_TOKENIZER)
        rows = bpe.decode(
            bpe.encode(make_edge_case_documents(spark).coalesce(1), path), path
        ).collect()
        assert [row.decoded for row in rows] == [
            row.text or "" for row in make_edge_case_documents(spark).collect()
        ]
        assert_conflicting_columns_preserved(rows)
        invalid_df = frame(
            spark, "token_ids array<int>", [(None,), ([None, -1, 64, 10**6],)]
        )
        assert collect_sorted_rows(bpe.decode(invalid_df, path), "decoded") == [
            ("",),
            ("a",),
        ]
        assert bpe.round_trip(documents(spark, []), path).collect() == []

    @pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
    def test_digests_match_reference_tokenizer(self, spark, request, tables):
        def compute_digests(text: str | None) -> tuple:
            ids = encode_with_reference(WORD_TOKENIZER, text)
            hash_inputs = " ".join(map(str, ids)), library(WORD_TOKENIZER).decode(
                ids, skip_special_tokens=False
            )
            return len(ids), *(
                hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
            )

        data_dir = request.getfixturevalue(tables)
        expected = [
            (doc_id, *compute_digests(text))
            for doc_id, text in read_texts_by_id(data_dir)
        ]
        assert collect_sorted_rows(queries.bpe_digests(spark, data_dir)) == expected


class TestTokenCounts:
    PIECES = {
        "▁": -2.0,
        "a": -2.0,
        "b": -3.0,
        "ab": -5.0,
        "▁a": -1.0,
        "▁▁": -1.5,
        "b.": -2.0,
        "bab": -4.0,
        "a▁b": -1.0,
    }

    def by_plain_search(self, text: str | None) -> tuple[int, float]:
        text = "▁" + text.replace(" ", "▁") if text else ""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            candidates = [(best[-1][0] - 15, best[-1][1] - len(text[end - 1].encode()))]
            for start in range(max(end - 3, 0), end):
                candidates.append(
                    (
                        best[start][0] + self.PIECES.get(text[start:end], -math.inf),
                        best[start][1] - 1,
                    )
                )
            best.append(max(candidates))
        return -best[-1][1], best[-1][0]

    def test_counts_match_full_text_viterbi_search(self):
        rng = random.Random(11)
        texts = [
            "".join(rng.choices("aabb .é▁", k=rng.randrange(30))) for _ in range(500)
        ]
        counts = UnigramModel(self.PIECES).count(pa.array(texts)).to_pylist()
        assert [tuple(row.values()) for row in counts] == list(
            map(self.by_plain_search, texts)
        )

    def test_trie_reuses_nodes_for_shared_prefixes(self):
        trie = ForwardTrie(UnigramModel(self.PIECES))
        assert [trie.insert(word)[1] for word in ("abab", "abb", "ab")] == [2, 2, 1]
        assert sorted(trie.nodes) == ["", "a", "ab", "aba", "abab", "abb"]

    def test_handles_edge_cases_and_empty_input(self, spark):
        counts_df = count_tokens(
            make_edge_case_documents(spark), UnigramModel(self.PIECES)
        )
        rows = counts_df.collect()
        assert [(row.n_tokens, row.log_probability) for row in rows] == [
            self.by_plain_search(row.text) for row in rows
        ]
        assert_conflicting_columns_preserved(rows)
        assert collect_sorted_rows(token_totals(counts_df, "lang")) == [
            (None, len(rows), sum(row.n_tokens for row in rows))
        ]
        assert collect_sorted_rows(
            token_totals(count_tokens(documents(spark, []), UnigramModel({})))
        ) == [(0, 0)]

    def test_corpus_counts_match_reference_unigram_model(self, spark, sample_dir):
        scores = UnigramModel.load(get_tokenizer_path(PIECE_MODEL)).scores
        pieces = [
            (piece, score) for piece, score in scores.items() if score > -math.inf
        ]
        fallback = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
        unigram = Tokenizer(
            models.Unigram(fallback + pieces, unk_id=0, byte_fallback=True)
        )
        unigram.normalizer = normalizers.Prepend(" ")
        expected = [
            (doc_id, len(unigram.encode(text)))
            for doc_id, text in read_texts_by_id(sample_dir)
        ]
        assert (
            collect_sorted_rows(
                queries.document_token_counts(spark, sample_dir), "doc_id", "n_tokens"
            )
            == expected
        )


class TestTokenShards:
    @pytest.mark.parametrize(
        "size, symbols",
        [(1, 1), (700, 1), (512, 2), (1025, 37), (9000, 256), (200_000, 90_000)],
    )
    def test_wavelet_matrix_queries_match_numpy(self, size, symbols):
        rng = np.random.default_rng(size)
        ids = rng.integers(symbols, size=size) * 3
        matrix = WaveletMatrix.build(ids)
        positions = rng.integers(size, size=200)
        assert np.array_equal(matrix.ids(), ids) and np.array_equal(
            matrix.access(positions), ids[positions]
        )
        for token in [*ids[positions[:8]], 1]:
            assert np.array_equal(
                matrix.occurrences(token), np.flatnonzero(ids == token)
            )
            assert matrix.count(token, size // 3, size // 2) == np.sum(
                ids[size // 3 : size // 2] == token
            )

    def test_reads_documents_tokens_counts_and_occurrences_from_shards(
        self, spark, tmp_path
    ):
        docs = make_edge_case_documents(spark)
        path = get_tokenizer_path(BYTE_TOKENIZER)
        shards = write_token_shards(docs, str(tmp_path), path, 2, shard_tokens=20)
        texts = collect_sorted_rows(docs, "doc_id", "text")
        encoded = [
            (doc_id, [*encode_with_reference(BYTE_TOKENIZER, text), 2])
            for doc_id, text in texts
        ]
        token_rows = [
            (doc_id, offset, token)
            for doc_id, ids in encoded
            for offset, token in enumerate(ids)
        ]
        sequence = [
            (position, *token_row) for position, token_row in enumerate(token_rows)
        ]

        assert [
            row[1:]
            for row in collect_sorted_rows(
                shards.documents(), "start", "doc_id", "token_ids"
            )
        ] == encoded
        assert (
            collect_sorted_rows(shards.tokens(15, 70)) == sequence[15:70]
            and collect_sorted_rows(shards.tokens(10**9, 10**10)) == []
        )
        eos_occurrences = [row[:3] for row in sequence if row[3] == 2]
        assert collect_sorted_rows(shards.occurrences(2)) == eos_occurrences
        assert collect_sorted_rows(shards.counts([2, 50256, 50255])) == [
            (2, len(eos_occurrences)),
            (50256, 1),
        ]
        shard_metadata = [
            pq.read_metadata(file) for file in tmp_path.glob("shards/*.parquet")
        ]
        assert len(shard_metadata) > 3 and all(
            file.num_rows == 1 for file in shard_metadata
        )
        with pytest.raises(AnalysisException, match="already exists"):
            write_token_shards(docs, str(tmp_path), path, 2)

    def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe(
        self, spark, tmp_path
    ):
        spec = json.loads(library(BYTE_TOKENIZER).to_str())
        spec["pre_tokenizer"]["add_prefix_space"] = True
        (path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
        shards = write_token_shards(
            documents(spark, ["One, two."]), f"{tmp_path}/out", str(path), 0
        )
        assert shards.documents().first().token_ids == [
            *Tokenizer.from_file(str(path)).encode("One, two.").ids,
            0,
        ]

    def test_handles_empty_input(self, spark, tmp_path):
        shards = write_token_shards(
            documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), 2
        )
        assert shards.documents().collect() == []

    @pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
    def test_index_offsets_and_checksums_match_reference_tokenizer(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        expected = []
        start = 0
        for doc_id, text in read_texts_by_id(data_dir):
            ids = np.array([*encode_with_reference(BYTE_TOKENIZER, text), 2], "<u4")
            expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
            start += len(ids)
        assert (
            collect_sorted_rows(queries.token_file_index(spark, data_dir)) == expected
        )
