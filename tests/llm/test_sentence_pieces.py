"""Tests for parity between the converted tokenizer and the SentencePiece library."""

import json
import os
import random
import struct
from functools import cache
from importlib.resources import files
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from relaylens.llm import jobs, piece_model, sentence_pieces
from relaylens.llm.piece_model import BPE, UNIGRAM, PieceModel
from relaylens.llm.sentence_pieces import PieceCodec
from tests.llm.corpora import documents

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "<s> </s><unk>",
    "<0x41>",
    "a▁ ▁b",
    "\x00\t\r\n",
    "😀梦ﬁ",
]
EDGE_CASE_TEXTS += [" " * n_spaces + "the" for n_spaces in range(70)]


def public_model_path():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_message(*fields):
    """Serialize (field number, value) pairs as a protobuf message."""
    parts = []
    for field_number, value in fields:
        if isinstance(value, bytes):
            parts += [
                encode_varint(8 * field_number + 2),
                encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [encode_varint(8 * field_number + 5), struct.pack("<f", value)]
        else:
            parts += [encode_varint(8 * field_number), encode_varint(value)]
    return b"".join(parts)


@cache
def handmade_model(algorithm, byte_fallback, normalising):
    """Build a serialized SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(12)
    subwords = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    subwords = [subword for subword in subwords if len(set(subword)) == len(subword)]
    special_tokens = {
        "<unk>": piece_model.UNKNOWN,
        "<s>": piece_model.CONTROL,
        "[X]": piece_model.USER_DEFINED,
    }
    pieces = [(piece, 0.0, piece_type) for piece, piece_type in special_tokens.items()]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [*"▁<>s", *subwords, *(f"▁{subword}" for subword in subwords)]
    pieces += [
        (piece, -rng.uniform(3, 9), piece_model.NORMAL) for piece in normal_pieces
    ]
    character_map = (
        files("sentencepiece").joinpath("package_data/nmt_nfkc.bin").read_bytes()
        * normalising
    )
    return encode_message(
        *(
            (1, encode_message((1, piece.encode()), (2, score), (3, piece_type)))
            for piece, score, piece_type in pieces
        ),
        (2, encode_message((3, algorithm), (35, byte_fallback))),
        (3, encode_message((2, character_map), (4, normalising))),
    )


@cache
def codec_of(serialized):
    return PieceCodec(serialized)


def find_mismatches(serialized, texts):
    batches = codec_of(serialized)._encode(
        [pa.record_batch({"text": texts})], threads=2, parity_share=1
    )
    parity_flags = [flag for batch in batches for flag in batch["parity"].to_pylist()]
    return [
        text
        for text, has_parity in zip(texts, parity_flags, strict=True)
        if not has_parity
    ]


@settings(deadline=None, max_examples=15)
@given(st.lists(st.text() | st.text(" \n.-=aeht"), min_size=30))
def test_public_model_matches_sentencepiece_on_arbitrary_text(texts):
    assert (
        find_mismatches(public_model_path().read_bytes(), texts + EDGE_CASE_TEXTS) == []
    )


@pytest.mark.parametrize(
    "algorithm, byte_fallback, normalising",
    list(product([UNIGRAM, BPE], [0, 1], [0, 1])),
)
def test_model_variants_match_sentencepiece(
    monkeypatch, algorithm, byte_fallback, normalising
):
    monkeypatch.setattr(sentence_pieces, "_SLICE_BYTES", 5_000)
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED_WORDS", 100)
    rng = random.Random(13)
    fragments = [*"aabbcc   \tａéz😀", "<s>", "[X]", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1000)]
    assert (
        find_mismatches(handmade_model(algorithm, byte_fallback, normalising), texts)
        == []
    )


def test_parity_check_detects_single_mistokenized_word():
    codec = PieceCodec(public_model_path().read_bytes())
    # Inject a fault: remove the merges that let the converted tokenizer produce one piece.
    tokenizer_config = json.loads(codec._tokenizer_json)
    tokenizer_config["model"]["merges"] = [
        pair
        for pair in tokenizer_config["model"]["merges"]
        if "".join(pair) != "▁house"
    ]
    codec._tokenizer_json = json.dumps(tokenizer_config)
    texts = ["a tree", "a tree " * 999 + "house", "", None, "house a", "tree"]
    [result] = codec._encode(
        [pa.record_batch({"text": texts})], threads=2, parity_share=0
    )
    assert result["parity"].to_pylist() == [True, False, True, None, False, True]


@pytest.mark.parametrize(
    "serialized",
    [b"", b"\x0a\xff", handmade_model(3, 0, 0)],
    ids=["empty", "cut", "words"],
)
def test_rejects_invalid_or_unsupported_models(serialized):
    with pytest.raises(ValueError, match="SentencePiece"):
        PieceModel.parse(serialized)


def test_sample_document_token_ids_match_sentencepiece(spark, small_dir):
    reference = SentencePieceProcessor(model_file=str(public_model_path()))
    docs = jobs.read_table(spark, small_dir, "documents")
    rows = jobs.sentencepiece_tokens(spark, small_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and {row.parity for row in rows} == {True}
    assert all(
        row.round_trip and row.token_ids == reference.encode(row.text) for row in rows
    )


def test_encode_decode_round_trips_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " é😀\n"),
        (3, "long " * 300_000),
        (3, "long " * 300_000),
        (4, "x" * 100_000),
    ]
    codec = PieceCodec.load(spark, public_model_path().as_uri())
    encoded = codec.encode(
        documents(spark, rows).withColumns(
            dict.fromkeys(["token_ids", "_result"], lit("own"))
        )
    )
    result = codec.decode(encoded, text_col="back").collect()
    assert len(result) == len(rows) and all(
        row.back == row.text and row["_result"] == "own" for row in result
    )
    assert {(row.doc_id, row.n_tokens, row.round_trip) for row in result} >= {
        (1, None, None),
        (2, 0, True),
    }
    assert codec.decode(codec.encode(documents(spark, []))).count() == 0


@pytest.mark.parametrize("normalising", [0, 1])
def test_decode_matches_sentencepiece_on_arbitrary_token_ids(spark, normalising):
    serialized = handmade_model(UNIGRAM, 1, normalising)
    rng = random.Random(14)
    reference = SentencePieceProcessor(model_proto=serialized)
    candidate_ids = [*range(len(reference)), *[0, 1, reference.piece_to_id("▁")] * 40]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(500)] + [
        [None, -1, 10**6]
    ]
    ids_df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    actual = [row.text for row in codec_of(serialized).decode(ids_df).collect()]
    assert actual == reference.decode([*id_lists[:-1], [0, 0, 0]])
