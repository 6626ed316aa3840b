"""Sparse one-hot encoding, tested on hand-computed examples and high-cardinality columns."""

import math

import pytest
from pyspark.ml.linalg import SparseVector

from creditloom.operators.sparse_one_hot import WideVocabulary

SCHEMA = "row int, title bigint, `the word` string, rate double"
COLUMNS = ["title", "the word", "rate"]


def test_encode_and_decode_match_hand_computed_values(spark, outputs):
    train_rows = [(0, 10, "b", None), (0, -5, "B", math.nan), (0, 2**62, "", None)]
    train_rows += [(0, 10, None, None)]
    fitted = WideVocabulary.fit(spark.createDataFrame(train_rows, SCHEMA), COLUMNS)
    vocabulary = outputs.save("vocabulary", fitted)
    rows = [
        (1, 2**62, "b", 1.0),
        (2, 10, "unseen", None),
        (3, None, "B", None),
        (4, 7, None, None),
    ]
    encoded_df = vocabulary.encode(spark.createDataFrame(rows, SCHEMA))

    assert vocabulary.width == 6 and encoded_df.columns == ["row", "positions"]
    assert sorted(
        vocabulary.decode(encoded_df).select("row", "positions", *COLUMNS).collect()
    ) == [
        (1, [2, 5], 2**62, "b", None),
        (2, [1], 10, "", None),
        (3, [4], -5, "B", None),
        (4, [], -5, "", None),
    ]
    vectors = dict(vocabulary.with_vector(encoded_df).select("row", "vector").collect())
    assert (vectors[1], vectors[4]) == (
        SparseVector(6, {2: 1, 5: 1}),
        SparseVector(6, {}),
    )


@pytest.mark.parametrize("large", [False, True])
def test_skewed_high_cardinality_column_round_trips(spark, request, outputs, large):
    if large:
        request.getfixturevalue("as_if_large")
    title_expr = "IF(id < 100000, 3 * id, 0)"
    df = spark.range(150_000).selectExpr(
        "id", "int(id % 7) AS region", f"{title_expr} AS title"
    )
    vocabulary = outputs.save("vocabulary", WideVocabulary.fit(df, ["region", "title"]))
    decoded_df = vocabulary.decode(
        outputs.write_table("encoded", vocabulary.encode(df))
    )
    is_correct = f"positions = array(id % 7, 7 + title DIV 3) AND region = id % 7 AND title = {title_expr}"
    assert vocabulary.width == 100_007
    assert decoded_df.selectExpr("count(1)", f"count_if({is_correct})").first() == (
        150_000,
        150_000,
    )
