"""Test unigram encoding against a brute-force reference and check lossless round trips."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm.texts import TextBuffer
from creditloom.llm.unigram import (
    DEFAULT_MODEL_FILE,
    FALLBACK_PENALTY,
    decode_ids,
    encode_documents,
    encoded,
    load_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def model_path():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE


@pytest.fixture(scope="module")
def model():
    return load_pieces()


@pytest.fixture(scope="module")
def piece_ids(model):
    surfaces = model.surfaces.to_arrow().to_pylist()
    special_ids = {model.unknown_id, *model.byte_ids}
    return {
        piece.decode(): n
        for n, piece in enumerate(surfaces)
        if piece and n not in special_ids
    }


def reference_segmentation(text, model, piece_ids):
    best_paths = [(0.0, [])]
    for stop in range(1, len(text) + 1):
        candidates = [
            (
                best_paths[start][0] + model.scores[piece_id],
                [*best_paths[start][1], piece_id],
            )
            for start in range(stop)
            if (piece_id := piece_ids.get(text[start:stop])) is not None
        ]
        fallback_ids = model.byte_ids[list(text[stop - 1].encode())].tolist()
        score, ids = best_paths[-1]
        candidates.append(
            (score + model.scores.min() - FALLBACK_PENALTY, ids + fallback_ids)
        )
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text("the ingr  .=\n\réла▁梦𝒳", max_size=40) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encode_finds_highest_scoring_segmentation(model, piece_ids, texts):
    actual = model.encode(TextBuffer.of(pa.array(texts))).to_pylist()
    assert actual == [reference_segmentation(text, model, piece_ids) for text in texts]


def test_encode_matches_sentencepiece_unigram(model, tmp_path):
    proto = bytearray(model_path().read_bytes())
    offset = 0
    bpe_processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(proto))
    for piece_id, score in enumerate(model.scores):
        prefix = bpe_processor.id_to_piece(piece_id).encode() + b"\x15"
        offset = proto.index(
            prefix + struct.pack("<f", bpe_processor.get_score(piece_id)), offset
        ) + len(prefix)
        struct.pack_into("<f", proto, offset, score)
    # A later protobuf field overrides an earlier one, so these bytes set the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(proto + b"\x12\x02\x18\x01")
    unigram_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    assert list(load_pieces(str(tmp_path / "unigram.model")).scores) == list(
        model.scores
    )

    rng = random.Random(2)
    texts = [generate_text(rng, 5, "etaoinshré.") for _ in range(500)]
    actual = model.encode(TextBuffer.of(pa.array([f" {text}" for text in texts])))
    assert actual.to_pylist() == unigram_processor.encode(texts)


def test_rank_based_scores_are_normalized_and_approximate_bpe_token_count(
    model, small_dir
):
    bpe_processor = sentencepiece.SentencePieceProcessor(model_file=str(model_path()))
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts.append("The government published information")
    actual = model.encode(
        TextBuffer.of(pa.array([f" {text}" for text in texts]))
    ).to_pylist()
    assert np.exp(model.scores[model.scores < 0]).sum() == pytest.approx(1, abs=1e-3)
    assert actual[-1] == bpe_processor.encode(texts[-1]) and len(actual[-1]) == 4
    assert sum(map(len, actual)) == pytest.approx(
        sum(map(len, bpe_processor.encode(texts))), rel=0.03
    )


def test_documents_round_trip_losslessly(spark, model, piece_ids):
    rng = random.Random(1)
    unspaced_text = generate_text(rng, 30_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "a▁b ▁",
        "<s> <0x41>",
        generate_text(rng, 400_000),
        unspaced_text,
    ]
    tokens_df = encode_documents(
        with_conflicting_columns(documents(spark, texts)), model
    )
    rows_by_id = collect_by_id(
        tokens_df.withColumn("text", decode_ids(F.col("token_ids"), model))
    )
    assert [rows_by_id[doc_id].text for doc_id in range(len(texts))] == texts
    for row in rows_by_id.values():
        assert row.round_trip and row.n_tokens == len(row.token_ids or [])
    assert [rows_by_id[doc_id].token_ids for doc_id in (0, 1, 3)] == [
        None,
        [],
        [piece_ids[" x"]],
    ]


def test_encode_and_decode_column_functions_round_trip(spark, model):
    decoded_col = decode_ids(encoded(F.col("text"), model), model)
    pairs = documents(spark, EDGE_CASE_TEXTS).select("text", decoded_col).collect()
    assert dict(pairs) == dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))


def test_decode_handles_special_and_invalid_ids(spark, model, piece_ids):
    the_id = piece_ids[" the"]
    lead_byte_id = int(model.byte_ids[0xC3])
    id_lists = [
        [1, the_id, the_id, 2],
        [the_id, None],
        [the_id, -1],
        [the_id, 10**6],
        [the_id, lead_byte_id],
    ]
    ids_df = spark.createDataFrame([(values,) for values in id_lists], "ids array<int>")
    texts = [
        text for (text,) in ids_df.select(decode_ids(F.col("ids"), model)).collect()
    ]
    assert texts == ["the the", "the ⁇ ", "the ⁇ ", "the ⁇ ", "the�"]


def test_encode_documents_handles_null_ids_duplicates_and_empty_input(spark, model):
    docs_df = documents(spark, [{"doc_id": None, "text": "a"}] * 2)
    assert [row[:2] for row in encode_documents(docs_df, model).collect()] == [
        (None, 1)
    ] * 2
    assert encode_documents(documents(spark, []), model).collect() == []
