"""Jobs that build feature tables from raw loans for model training and inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.networks import MODEL_TABLES, Network, read_networks
from creditloom.models.scoring import FeatureModel
from creditloom.operators.binning import Bins, compute_exact_edges
from creditloom.operators.categories import DICTIONARY_COLUMNS
from creditloom.operators.derivation import derive_loan_features
from creditloom.operators.frames import (
    pack_features,
    select_columns,
    union_tables,
    unpack_features,
    with_expressions,
)
from creditloom.operators.metrics import default_share
from creditloom.operators.model_inputs import (
    ATTENTION_BLOCKS,
    TREE_BLOCKS,
    CategoryView,
)
from creditloom.operators.one_hot import decode_one_hot, get_non_one_hot_features
from creditloom.operators.preparation import LAYOUT_SCHEMA, Preparation
from creditloom.operators.profiling import count_distinct
from creditloom.operators.scaling import StandardScalerModel
from creditloom.operators.simple_preparation import SimplePreparation, stack_simply
from creditloom.session import checkpointed, run_concurrently, run_for_each_key
from creditloom.sources.schemas import (
    INTERNET,
    LABEL,
    PUBLIC,
    TRAINING_SOURCES,
    UNLABELLED,
)
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader


def fit_preparation(tables: TableReader) -> Preparation:
    """Fit the preparation pipeline on both full training tables."""
    return Preparation.fit(
        tables.loans(PUBLIC), tables.loans(INTERNET), tables.label_codes()
    )


def with_training_lineage(
    tables: TableReader, outputs: Outputs, *settings: object
) -> Outputs:
    """Scope the store to outputs built from the current training tables and the given settings.

    If the data directory has only new loans, there is no lineage to check, so the latest saved
    outputs are used.
    """
    if not any(map(tables.has, TRAINING_SOURCES)):
        return outputs
    return outputs.based_on(tables.files(*TRAINING_SOURCES, "label_codes"), *settings)


def with_preparation_lineage(
    tables: TableReader, outputs: Outputs, *table_names: str
) -> Outputs:
    """Scope the store to outputs built by the published pipeline from these tables' current files."""
    return outputs.after("preparation").based_on(tables.files(*table_names))


def load_or_fit_preparation(tables: TableReader, outputs: Outputs) -> Preparation:
    """Load the published preparation pipeline, fitting it first if it is missing or stale."""
    scoped_outputs = with_training_lineage(tables, outputs)
    return scoped_outputs.state_once(
        "preparation", Preparation, lambda: fit_preparation(tables)
    )


def load_models(
    tables: TableReader, outputs: Outputs, model_name: str
) -> tuple[FeatureModel, Network]:
    """Load the feature model (published pipeline and pretrained imputer) and the named network."""
    preparation, (imputer, network) = run_concurrently(
        tables.spark,
        lambda: load_or_fit_preparation(tables, outputs),
        lambda: read_networks(tables, "imputer", model_name),
    )
    return FeatureModel(preparation, imputer), network


def prepare_source_loans(
    tables: TableReader, preparation: Preparation, source: str
) -> DataFrame:
    """Apply the preparation pipeline to all loans from a source."""
    return preparation.apply(tables.spread_loans(source), source)


def load_or_prepare_loans(
    tables: TableReader, outputs: Outputs, preparation: Preparation, source: str
) -> DataFrame:
    """Load a prepared loan table, materializing it with the published `preparation` if needed."""
    return with_preparation_lineage(tables, outputs, source).table_once(
        f"prepared/{source}", lambda: prepare_source_loans(tables, preparation, source)
    )


def prepare_and_fill_loans(
    tables: TableReader, model: FeatureModel, source: str, features: Sequence[str]
) -> DataFrame:
    """Prepare and impute a full loan table in one pass, returning one column per feature."""
    prepared_df = prepare_source_loans(tables, model.preparation, source)
    return unpack_features(model.fill(prepared_df, features), features)


def prepare_training_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the pipeline, and publish both training sources as scaled feature tables.

    Each table contains only its source's features. The result aligns both to the combined list.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir)
    preparation = with_training_lineage(tables, outputs).save(
        "preparation", fit_preparation(tables)
    )

    def publish_features(source: str) -> DataFrame:
        return preparation.vectorize(
            load_or_prepare_loans(tables, outputs, preparation, source)
        )

    return union_tables(run_for_each_key(spark, TRAINING_SOURCES, publish_features))


def feature_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the index, bounds and sources of each feature in the saved preparation pipeline."""
    outputs = Outputs.at(spark, out_dir)
    load_or_fit_preparation(TableReader(spark, data_dir), outputs)
    return (
        outputs.current("preparation")
        .read_frame("layout", LAYOUT_SCHEMA)
        .drop("max_val")
    )


def prepare_new_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transform unlabelled loans into the training feature layout using only the saved pipeline."""
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir)
    preparation = load_or_fit_preparation(tables, outputs)
    return preparation.vectorize(
        load_or_prepare_loans(tables, outputs, preparation, UNLABELLED)
    )


def prepare_binned_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the pipeline with equal-frequency bins, and publish all three loan tables."""
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir) / "binned"
    public_df = tables.loans(PUBLIC)
    internet_df = tables.loans(INTERNET)
    bins = Bins.from_edges(compute_exact_edges(derive_loan_features(public_df, PUBLIC)))
    fitted_preparation = Preparation.fit(
        public_df, internet_df, tables.label_codes(), bins=bins
    )
    preparation = outputs.save("preparation", fitted_preparation)

    def publish_features(source: str) -> DataFrame:
        return preparation.vectorize(
            load_or_prepare_loans(tables, outputs, preparation, source)
        )

    return union_tables(
        run_for_each_key(spark, [*TRAINING_SOURCES, UNLABELLED], publish_features)
    )


def impute_training_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the saved imputer to both prepared tables and align them to the scorer's features."""
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir)
    model, scorer = load_models(tables, outputs, "scorer")

    def publish_features(source: str) -> DataFrame:
        prepared_df = load_or_prepare_loans(tables, outputs, model.preparation, source)
        imputed_df = unpack_features(
            model.fill(prepared_df, scorer.features), scorer.features
        )
        scoped_outputs = with_preparation_lineage(
            tables, outputs, source, *MODEL_TABLES
        )
        return pack_features(
            scoped_outputs.write_table(f"filled/{source}", imputed_df), scorer.features
        )

    return union_tables(run_for_each_key(spark, TRAINING_SOURCES, publish_features))


def tree_model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build tree model inputs from imputed training rows, decoding one-hot blocks to category codes."""
    tables = TableReader(spark, data_dir)
    model, scorer = load_models(tables, Outputs.at(spark, out_dir), "scorer")
    imputed_df = union_tables(
        {
            s: prepare_and_fill_loans(tables, model, s, scorer.features)
            for s in TRAINING_SOURCES
        }
    )
    other_features = get_non_one_hot_features(scorer.features, TREE_BLOCKS)
    inputs_df = pack_features(
        decode_one_hot(imputed_df, TREE_BLOCKS), other_features, into="others"
    )
    return select_columns(inputs_df, "source", "loan_id", *TREE_BLOCKS, "others", LABEL)


def attention_model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build attention model inputs: category codes and standardised continuous features.

    The public and unlabelled tables are each standardised with their own mean and standard
    deviation. Category cardinalities are published as a report.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir)
    model, scorer = load_models(tables, outputs, "scorer")
    view = CategoryView(scorer.features, ATTENTION_BLOCKS)
    zero_based_group_exprs = {column: f"{column} - 1" for column in DICTIONARY_COLUMNS}

    def build_inputs(source: str) -> DataFrame:
        codes_df = view.to_codes(
            prepare_and_fill_loans(tables, model, source, scorer.features)
        )
        encoded_df = checkpointed(with_expressions(codes_df, zero_based_group_exprs))
        if source == PUBLIC:
            outputs.report(
                "attention_categories",
                count_distinct(select_columns(encoded_df, *view.sizes)),
            )
        scaled_df = StandardScalerModel.fit(
            encoded_df, view.continuous, population=True
        ).scale(encoded_df)
        return pack_features(scaled_df, view.continuous, into="continuous")

    inputs_df = union_tables(
        run_for_each_key(spark, [PUBLIC, UNLABELLED], build_inputs)
    )
    return select_columns(inputs_df, "source", "loan_id", *view.sizes, "continuous")


def prepare_prototype_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union both training sources as uncleaned, median-imputed numbers and label signatures."""
    tables = TableReader(spark, data_dir)
    loans_df = stack_simply(
        {source: tables.loans(source) for source in TRAINING_SOURCES}
    )
    prepared_df = SimplePreparation.fit(loans_df).apply(loans_df)
    Outputs.at(spark, out_dir).report(
        "prototype_default_share", default_share(prepared_df)
    )
    return prepared_df
