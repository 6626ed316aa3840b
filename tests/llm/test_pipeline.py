"""Test that each corpus pipeline stage feeds the next. The added rows are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.llm.jobs import PSEUDONYM_KEY_SETTING, pii_pseudonyms
from creditloom.llm.unigram import decode_ids, load_pieces
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas, collect_values

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture
def own_key(spark):
    spark.conf.set(PSEUDONYM_KEY_SETTING, "made up for the test")
    yield
    spark.conf.unset(PSEUDONYM_KEY_SETTING)


@pytest.mark.parametrize("job", [corpus_pipeline.run, pii_pseudonyms])
def test_fails_without_writing_when_pseudonym_key_is_unset(
    spark, small_dir, tmp_path, job
):
    with pytest.raises(ValueError, match=PSEUDONYM_KEY_SETTING):
        job(spark, small_dir, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, outputs, tmp_path, own_key
):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    base_row = max(rows, key=lambda row: len(set(row["text"].split())))
    english_text = " ".join(row["text"] for row in rows if row["lang"] == "en")
    extra_texts = {
        1001: base_row["text"],
        1002: replace_random_words(random.Random(1), base_row["text"], 5),
        1003: f"{english_text} {CARD_NUMBER} since 1 May 1990",
        None: "The thing is that it was on the other end.",
    }
    rows += [
        base_row,
        *({"doc_id": doc_id, "text": text} for doc_id, text in extra_texts.items()),
    ]
    rows += [
        {"doc_id": 2000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), outputs.folder.path)
    stage_outputs = [
        to_pandas(outputs.read_table(name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(output.columns) == DOCUMENT_SCHEMA.names for output in stage_outputs
    )
    identified, deduped, masked, mixed = (
        output.fillna({"doc_id": -1}) for output in stage_outputs
    )

    assert {2000, 2001, 2002, 2007}.isdisjoint(identified.doc_id)
    assert identified.doc_id.between(0, 199).sum() >= 198 and {1001, 1002} <= set(
        identified.doc_id
    )
    assert deduped.doc_id.is_unique and deduped.text.is_unique
    assert set(deduped.doc_id) & {-1, 1001, 1002, 1003} == {-1, 1003}
    assert sorted(masked.doc_id) == sorted(deduped.doc_id)
    assert (
        deduped.text.str.contains(CARD_NUMBER).any()
        and not masked.text.str.contains(CARD_NUMBER).any()
    )
    changed = masked[~masked.text.isin(deduped.text)]
    assert (
        1003 in set(changed.doc_id)
        and (changed.n_chars == changed.text.str.len()).all()
    )
    assert set(mixed.text) < set(masked.text) and mixed.doc_id.value_counts().max() in (
        2,
        3,
    )
    decoded = tokens_df.select(decode_ids(F.col("token_ids"), load_pieces())).collect()
    assert sorted(text for (text,) in decoded) == sorted(mixed.text)
    copy_keys = tokens_df.fillna(-1).select("doc_id", "copy_no").collect()
    assert sorted(copy_keys) == sorted(
        zip(mixed.doc_id, mixed.groupby("doc_id").cumcount() + 1)
    )

    rerun_df = corpus_pipeline.run(spark, str(tmp_path), outputs.folder.path)
    assert sorted(rerun_df.inputFiles()) == sorted(tokens_df.inputFiles())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_long_unlabelled_duplicates_with_conflicting_columns(
    spark, name, stage
):
    text = generate_text(random.Random(2), 60_000)
    docs = with_conflicting_columns(documents(spark, [{"doc_id": 1, "text": text}] * 2))
    result = stage(spark, docs, "")
    if name == "sentencepiece_tokens":
        result = result.select(
            decode_ids(F.col("token_ids"), load_pieces()).alias("text")
        )
    else:
        assert result.columns == DOCUMENT_SCHEMA.names
    assert collect_values(result, "text") == [text] * (
        1 if name == "minhash_near_dedup" else 2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, name, stage):
    assert stage(spark, documents(spark, []), "").collect() == []
    expected_counts = {
        "minhash_near_dedup": 1,
        "pii_pseudonyms": 2,
        "sentencepiece_tokens": 2,
    }
    null_docs = documents(spark, [{"doc_id": None}] * 2)
    assert len(stage(spark, null_docs, "").collect()) == expected_counts.get(name, 0)
