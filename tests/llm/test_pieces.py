from __future__ import annotations

import os
import random
from pathlib import Path

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_physical_plan
from tests.support import get_data_dir, create_df, collect_sorted_rows
from tunemill.llm.piece_transducer import parse_model
from tunemill.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_model,
)


@pytest.fixture
def proto() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    pieces = list(load_model().pieces)
    concatenated_pieces = ["".join(rng.choices(pieces, k=8)) for _ in range(2000)]
    repetitive_texts = [
        "".join(rng.choices("aab  -=.\n𠜎é", k=30)) for _ in range(1000)
    ]
    whitespace_texts = [f"a{' ' * length}b{' ' * length}" for length in range(50)]
    return [
        *EDGE_CASE_TEXTS,
        *concatenated_pieces,
        *repetitive_texts,
        *whitespace_texts,
        "<s> <unk> <0x41>",
    ]


def assert_matches_sentencepiece(spark, proto: ModelProto, texts: list) -> list[bool]:
    model_bytes = proto.SerializeToString()
    encoded_df = encode_documents(
        make_documents(spark, texts), parse_model(model_bytes)
    )
    actual = collect_sorted_rows(encoded_df, "doc_id", "token_ids", "round_trips")
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(
        [text or "" for text in texts]
    )
    for text, (_, actual_ids, _), expected_ids in zip(
        texts, actual, expected, strict=True
    ):
        assert actual_ids == expected_ids, text
    return [row[2] for row in actual]


def test_bpe_ids_match_sentencepiece(spark, proto):
    sample_texts = pd.read_parquet(f"{get_data_dir('sf0.01')}/documents.parquet").text
    texts = [*sample_texts, *make_edge_case_texts(), "a" * 100_001, "梦想" * 50_000]
    assert all(assert_matches_sentencepiece(spark, proto, texts))


def test_unigram_ids_match_sentencepiece(spark, proto):
    # Reuse the vocabulary with synthetic log-probabilities, in steps of 1/128 so sums are exact.
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in proto.pieces:
        piece.score = -rng.randrange(256, 2048) / 128
    assert_matches_sentencepiece(spark, proto, [*make_edge_case_texts(), " a ▁ b▁ "])


def test_encode_decode_round_trip(spark):
    model = load_model()
    texts = make_edge_case_texts()
    decoded_df = decode_documents(
        encode_documents(make_documents(spark, texts), model).drop("text"), model
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == list(
        enumerate(text or "" for text in texts)
    )


def test_literal_whitespace_marker_does_not_round_trip(spark, proto):
    assert assert_matches_sentencepiece(spark, proto, ["a▁b"]) == [False]


def test_decodes_edge_case_token_ids(spark):
    model = load_model()
    word_id = model.pieces[" the"][0]
    lead_byte_id = model.byte_ids[0xC3]
    id_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1],
        [word_id, lead_byte_id],
    ]
    encoded_df = create_df(
        spark, "doc_id long, token_ids array<int>", list(enumerate(id_sequences))
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            decode_documents(encoded_df, model), "doc_id", "text"
        )
    ]
    assert texts == [None, "", "the", "the ⁇  ⁇ ", "the�"]


def test_encodes_once_without_shuffle_and_handles_empty_input(spark):
    assert (
        collect_sorted_rows(encode_documents(make_documents(spark, []), load_model()))
        == []
    )
    plan = get_physical_plan(
        encode_documents(make_documents(spark, ["a"]), load_model())
    )
    assert plan.count("run(") == 1 and "Exchange" not in plan


def test_rejects_models_with_unsupported_normalisation(proto):
    proto.normalizer_spec.precompiled_charsmap = b"rules"
    with pytest.raises(ValueError):
        parse_model(proto.SerializeToString())
