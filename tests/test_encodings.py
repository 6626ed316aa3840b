"""Tests for cleaning, encoding, binning and scaling on small tables with known results."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.operators import one_hot
from creditloom.operators.binning import Bins, compute_exact_edges
from creditloom.operators.categories import (
    CategoryDictionaries,
    compute_group_boundaries,
)
from creditloom.operators.cleaning import clean_loan_columns
from creditloom.operators.frames import (
    align_to_schema,
    pack_features,
    unpack_features,
    with_expressions,
)
from creditloom.operators.one_hot import Vocabulary, decode_one_hot
from creditloom.operators.preparation import Preparation
from creditloom.operators.scaling import Bounds, StandardScalerModel
from creditloom.plans.feature_tables import fit_preparation, prepare_new_loans
from creditloom.sources.schemas import TRAINING_SOURCES, UNLABELLED
from creditloom.sources.tables import TableReader
from tests.odd_tables import make_edge_case_tables, write_rows
from tests.support import assert_same_rows, collect_values


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_missing_values_are_filled_with_cap_unless_keep_missing(spark):
    loans = table(spark, interest=[None, -1.0, 0.0, 0.001, 50.0, 600.0])
    assert collect_values(clean_loan_columns(loans), "interest") == [
        50,
        None,
        None,
        0.001,
        50,
        50,
    ]
    assert collect_values(clean_loan_columns(loans, keep_missing=True), "interest")[
        :4
    ] == [None, None, None, 0.001]


def test_positive_or_missing_amount_sets_early_return_flag(spark):
    loans = table(
        spark, early_return=[0, 0, 0, 3], early_return_amount=[9.0, None, 0.0, 0.0]
    )
    assert collect_values(clean_loan_columns(loans), "early_return") == [1, 1, 0, None]


def test_align_to_schema_adds_drops_and_orders_columns(spark):
    aligned_df = align_to_schema(
        table(spark, b=[1], extra=[2]), {"a": "string", "b": "double"}
    )
    assert aligned_df.dtypes == [("a", "string"), ("b", "double")]
    assert tuple(aligned_df.first()) == (None, 1.0)


def test_pack_and_unpack_features_round_trip(spark):
    wide_df = table(spark, id=[1], **{"use_-1": [0.5], "b": [2.0]}, is_default=[0])
    packed_df = pack_features(wide_df, ["use_-1", "b"])
    assert packed_df.columns == ["id", "features", "is_default"]
    assert_same_rows(unpack_features(packed_df, ["use_-1", "b"]), wide_df)


def test_decode_one_hot_reverses_encoding(spark):
    loans = table(spark, use=[10, -1, 2, 2, None], use_case=[1, 2, 3, 4, 5])
    indicators = Vocabulary.fit(loans, ["use"]).indicators("use")
    assert list(indicators) == ["use_-1", "use_2", "use_10"]
    decoded_df = decode_one_hot(
        with_expressions(loans, indicators).drop("use"), ["use"]
    )
    assert decoded_df.columns == ["use_case", "use"]
    assert collect_values(decoded_df, "use") == [10, -1, 2, 2, -1]


def test_vocabulary_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(one_hot, "MAX_VOCABULARY", 50)
    with pytest.raises(ValueError, match="one-hot values"):
        Vocabulary.fit(spark.range(51), ["id"])


@settings(database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(1, 200))
def test_group_boundaries_match_per_category_reference(size_counts, loans_per_group):
    sorted_counts = sorted(size_counts.items(), reverse=True)
    expected, running_total = [], 0
    for rank, loan_count in enumerate(
        (n for n, count in sorted_counts for _ in range(count)), start=1
    ):
        running_total += loan_count
        if running_total >= loans_per_group:
            expected.append(rank)
            running_total = 0
    assert compute_group_boundaries(sorted_counts, loans_per_group) == expected


def test_group_scores_and_rank_codes_for_known_default_rates(spark):
    regions = [1] * 4 + [3] * 2 + [2] * 2 + [4, 5]
    loans = table(spark, region=regions, is_default=[1, 0, 0, 0, 1, 1, 0, 0, 0, 1])
    fitted = CategoryDictionaries.fit(loans, ["region"], groups=3, frequent_one_in=10)
    input_df = table(spark, region=[1, 2, 3, 4, 5, 99, None])
    assert collect_values(fitted.encode_rank_codes(input_df), "region") == [
        0,
        1,
        2,
        3,
        3,
        -1,
        -1,
    ]
    zeros = [0, 0, 0]
    expected = [[0.75, 0, 0], zeros, [0, 1.5, 0], zeros, [0, 0, 1.5], zeros, zeros]
    assert collect_values(fitted.encode_group_scores(input_df), "region") == expected


def test_bins_deduplicate_edges_and_include_lowest_only_for_training_rows(spark):
    train_df = table(spark, x=[1, 1, 1, 2, 3, 4, 5, 6])
    quartiles = {"x": 4}
    bins = Bins.from_edges(compute_exact_edges(train_df, quartiles))
    assert bins.edges == {"x": [1, 2.5, 4.25, 6]}
    assert collect_values(bins.assign(train_df, True, quartiles), "x_bin") == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    new_df = table(spark, x=[0, 1, 2, 6, 7, None])
    assert collect_values(bins.assign(new_df, False, quartiles), "x_bin") == [
        None,
        None,
        0,
        2,
        None,
        None,
    ]


def test_high_outliers_are_marked_or_capped(spark):
    df = table(spark, x=[0.0, 2.0, 6.0, 10.0, 11.0, None])
    bounds = Bounds(2.0, 10.0)
    assert collect_values(df, bounds.scale("x")) == [0, 0, 0.5, 1, 0.25, None]
    assert collect_values(df, bounds.scale("x", cap_outliers=True)) == [
        0,
        0,
        0.5,
        1,
        1,
        None,
    ]


def test_standard_scaler_with_population_and_sample_stddev(spark):
    df = table(spark, x=[1.0, 3.0, None], constant=[0.1, 0.1, None])
    sample_scaled = StandardScalerModel.fit(df, df.columns).scale(df)
    population_scaled = StandardScalerModel.fit(df, df.columns, population=True).scale(
        df
    )
    assert collect_values(sample_scaled, "x * sqrt(2)") == pytest.approx([-1, 1, None])
    assert collect_values(population_scaled, "array(x, constant)") == [
        [-1, 0],
        [1, 0],
        [None, 0],
    ]


def test_new_loans_are_prepared_using_only_saved_state(
    spark, odd_dir, outputs, tmp_path
):
    fitted = fit_preparation(TableReader(spark, odd_dir))
    loaded = outputs.save("preparation", fitted)
    assert (loaded.layout, loaded.vocabulary) == (fitted.layout, fitted.vocabulary)

    write_rows(
        tmp_path / f"{UNLABELLED}.parquet",
        UNLABELLED,
        make_edge_case_tables()[UNLABELLED][:9],
    )
    prepared_df = prepare_new_loans(spark, str(tmp_path), outputs.folder.path)
    assert_same_rows(
        prepared_df, prepare_new_loans(spark, odd_dir).filter("loan_id < 2009")
    )


def test_strict_preparation_preserves_nulls_and_clamps_to_unit_range(
    spark, small_dir, outputs
):
    reader = TableReader(spark, small_dir)
    train_dfs = map(reader.loans, TRAINING_SOURCES)
    strict = outputs.save(
        "strict", Preparation.fit(*train_dfs, reader.label_codes(), strict=True)
    )
    edge_cases = {
        "interest": "double(NULL)",
        "total_loan": "1e15",
        "earlies_credit_mon": "'Jan-9999'",
    }
    prepared_df = strict.apply(
        with_expressions(reader.loans(UNLABELLED), edge_cases), UNLABELLED
    )
    assert set(map(tuple, prepared_df.select(*edge_cases).collect())) == {(None, 1, 1)}
    assert "use_-1" not in strict.features
