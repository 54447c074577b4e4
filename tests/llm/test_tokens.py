"""Tests that encoding, packing and sharding are lossless and match the tokenizer libraries."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.errors import InputError
from musterbook.llm import best_fit, bpe, packing, queries, tokens
from musterbook.llm.tokens import DocumentEncoder, resolve_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0 　'.,!-asZé世1٣😀́", "'ll", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=[queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
def ranked(request):
    """Return a BPE model, its codec and a reference tiktoken encoder for the same ranks."""
    vocabulary = bpe.read_ranks(resolve_vocabulary_path(request.param))
    model = bpe.build_model(vocabulary)
    return model, bpe.Codec(model), make_tiktoken_encoder(vocabulary)


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(
        resolve_vocabulary_path(queries.TOKENIZER).read_text("utf-8"), 0
    )


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TEXTS)
def test_serialised_model_matches_tiktoken_and_round_trips(ranked, texts):
    _, codec, reference_encode = ranked
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [pack_token_ids(reference_encode(text)) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_pre_token_is_encoded_without_splitting(ranked):
    _, codec, reference_encode = ranked
    text = "".join(filter(str.isalpha, generate_text(0, 6_000)))
    assert codec.encode(pa.array([text])).to_pylist() == [
        pack_token_ids(reference_encode(text))
    ]


def test_pre_tokenizer_matches_tiktoken_across_unicode(ranked):
    _, codec, reference_encode = ranked
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 37),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != pack_token_ids(reference_encode(text))
    ] == []


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoding_is_correct_after_cache_overflow(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 100)
    for seed in range(3):
        assert encoder(pa.array([generate_text(seed, 50)]))[0].tolist() == ids_of(
            generate_text(seed, 50)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = resolve_vocabulary_path("word_bpe_49k.json").read_text("utf-8")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("It's  A test.", add_special_tokens=False)
        .ids
    )
    ids, _ = DocumentEncoder(tokenizer_json, 7)(pa.array(["It's  A test.", None]))
    assert ids.tolist() == [*expected, 7, 7]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(InputError, match="256"):
        bpe.build_model([b"a", b"b", b"ab"])


def test_edge_case_rows_round_trip(ranked, odd_docs, no_docs):
    model, _, reference_encode = ranked
    encoded_df = bpe.encode(odd_docs, model)
    assert_same_rows(
        encoded_df,
        [
            (doc_id, pack_token_ids(reference_encode(text or "")))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_same_rows(
        bpe.decode(encoded_df, model),
        [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert bpe.round_trip(no_docs, model).collect() == []


def test_round_trip_query_digests_match_reference(spark, tiny_dir):
    reference_encode = make_tiktoken_encoder(
        bpe.read_ranks(resolve_vocabulary_path(queries.RANKS))
    )
    expected = []
    for row in queries.read_table(spark, tiny_dir).collect():
        ids = reference_encode(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trips(spark, tiny_dir), expected)


def test_packing_edge_case_rows_is_contiguous_and_lossless(odd_docs, no_docs, ids_of):
    tokenizer_path = resolve_vocabulary_path(queries.TOKENIZER)
    pieces_df = packing.pack_sequences(odd_docs, tokenizer_path, length=100)
    position, reassembled = 0, []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 100) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        position += piece.length
        if piece.start == 0:
            reassembled.append([piece.doc_id, piece.doc_tokens, b""])
        assert len(reassembled[-1][2]) == 4 * piece.start
        reassembled[-1][2] += piece.ids
    expected = [
        (doc_id, len(ids := ids_of(text)), pack_token_ids(ids))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(reassembled, expected)
    assert packing.pack_sequences(no_docs, tokenizer_path).collect() == []


@pytest.mark.parametrize(
    ("rows", "last"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, rows, last):
    docs_df = documents(spark, [(n, None) for n in range(rows)]).coalesce(2)
    pieces_df = packing.pack_sequences(
        docs_df, resolve_vocabulary_path(queries.TOKENIZER), length=8
    )
    first, second = sorted(packing.join_pieces(pieces_df, length=8, pad_id=9).collect())
    assert (first.ids, second.ids) == (pack_token_ids([0] * 8), pack_token_ids(last))
    assert list(map(tuple, first.boundaries)) == [(n, 1, n, 0) for n in range(8)]


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.token_shards])
def test_piece_checksums_match_reference_token_ids(spark, tiny_dir, ids_of, query):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in queries.read_table(spark, tiny_dir).collect()
    }
    token_counts = Counter()
    for piece in query(spark, tiny_dir).orderBy("start").collect():
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            zlib.crc32(pack_token_ids(expected_ids)),
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_decreasing_picks_fullest_row_that_fits(length):
    sizes = np.array(random.Random(length).choices(range(1, length + 1), k=400))
    rows, offsets = best_fit.best_fit_decreasing(sizes, length)
    used_by_row = defaultdict(int)
    for segment in np.argsort(-sizes, kind="stable"):
        candidate_offsets = [
            used for used in used_by_row.values() if used + sizes[segment] <= length
        ]
        assert (
            offsets[segment]
            == used_by_row[rows[segment]]
            == max(candidate_offsets, default=0)
        )
        used_by_row[rows[segment]] += sizes[segment]


def test_shards_preserve_all_edge_case_rows(
    odd_docs, no_docs, configured, ids_of, tmp_path
):
    output_dir = str(tmp_path / "with space")
    tokenizer_path = resolve_vocabulary_path(queries.TOKENIZER)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        index_df = best_fit.write_best_fit_shards(
            odd_docs, tokenizer_path, output_dir, 256, shard_tokens=200
        )
    shards = {
        path.name: dict(np.load(path)) for path in Path(output_dir, "shards").iterdir()
    }
    segments = []
    boundaries = defaultdict(lambda: [0])
    for piece in index_df.orderBy("offset").collect():
        shard = shards[piece.shard]
        span = slice(piece.offset, piece.offset + piece.length)
        assert shard["position_ids"][piece.row, span].tolist() == list(
            range(piece.length)
        )
        assert boundaries[piece.shard, piece.row][-1] == span.start
        boundaries[piece.shard, piece.row].append(span.stop)
        segments.append(
            (
                piece.doc_id,
                piece.start,
                pack_token_ids(shard["input_ids"][piece.row, span]),
            )
        )
    assert len(shards) > 2
    for name, shard in shards.items():
        assert (
            shard["input_ids"].shape[1] == 256 and shard["input_ids"].dtype == np.uint16
        )
        for row, cu_seqlens in enumerate(
            np.split(shard["cu_seqlens"], shard["row_offsets"][1:-1])
        ):
            assert cu_seqlens.tolist() == boundaries[name, row]
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, start, pack_token_ids(ids[start : start + 256]))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 256)
    ]
    assert_same_rows(segments, expected)
    assert best_fit.write_best_fit_shards(
        no_docs, tokenizer_path, str(tmp_path / "none")
    ).isEmpty()
