"""Jobs that incrementally update the merged loans' nearest neighbours and class-balanced table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.networks import MODEL_TABLES, input_vector, read_inputs
from creditloom.operators.frames import select_columns
from creditloom.operators.neighbour_graph import NeighbourGraph
from creditloom.operators.oversampling import class_points, oversample
from creditloom.plans.balancing import publish_balanced
from creditloom.plans.feature_tables import with_preparation_lineage, load_models
from creditloom.plans.ingestion import refresh_merged_loans
from creditloom.plans.splitting import SEED
from creditloom.session import run_concurrently
from creditloom.sources.buckets import BucketedTable
from creditloom.sources.schemas import LABEL, PUBLIC, TABLE_TYPES
from creditloom.sources.storage import Outputs
from creditloom.sources.tables import TableReader

_FILLED_SCHEMA = (
    f"loan_id bigint, features array<double>, {LABEL} {TABLE_TYPES[PUBLIC][LABEL]}"
)


def refresh_minority_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the exact five nearest neighbours among the merged loans that defaulted.

    Distances use the screening model's inputs. The first run in `out_dir`, or the first after those
    inputs change, searches all defaulted loans. Later runs merge new deliveries and search only for
    loans that are new, have a changed vector or lost a neighbour. A label correction adds the loan
    to the graph or removes it.
    """
    outputs = Outputs.at(spark, out_dir)
    model_inputs = read_inputs(TableReader(spark, data_dir), "screen")

    def get_defaulted_vectors(loans_df: DataFrame) -> DataFrame:
        vector_expr = f"{input_vector(model_inputs)} AS vector"
        return loans_df.filter(f"{LABEL} = 1").selectExpr("loan_id AS id", vector_expr)

    folder = outputs.folder / "neighbours" / outputs.based_on(model_inputs).basis
    graph = NeighbourGraph(
        folder, refresh_merged_loans(outputs, data_dir), get_defaulted_vectors
    )
    graph.refresh()
    return graph.read().withColumnRenamed("id", "loan_id")


def rebalance_merged_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class of the merged public loans using exact nearest neighbours.

    Imputed loans and minority-class neighbours are cached in `out_dir` until the preprocessing or
    the networks change, so later runs preprocess, impute and search only for newly delivered loans.
    Synthetic loans are regenerated on every run, and the result is saved as `balanced/merged`.
    """
    tables = TableReader(spark, data_dir)
    outputs = Outputs.at(spark, out_dir)
    loans_table, (model, scorer) = run_concurrently(
        spark,
        lambda: refresh_merged_loans(outputs, data_dir),
        lambda: load_models(tables, outputs, "scorer"),
    )
    folder = (
        outputs.folder
        / "rebalanced"
        / with_preparation_lineage(tables, outputs, *MODEL_TABLES).basis
    )
    imputed_table = BucketedTable.derived(
        folder / "filled", ["loan_id"], _FILLED_SCHEMA
    )

    def impute_changes(after: int, up_to: int) -> DataFrame:
        changed_df = select_columns(
            loans_table.changes(after, up_to), *TABLE_TYPES[PUBLIC]
        )
        updates_df = model.fill(
            model.preparation.apply(changed_df, PUBLIC), scorer.features
        )
        # A deleted loan leaves a tombstone with a null label, so it belongs to neither class.
        updates_df = updates_df.unionByName(
            loans_table.removed(after, up_to), allowMissingColumns=True
        )
        return updates_df.selectExpr(
            "loan_id", "features", LABEL, f"{up_to} AS commit_no"
        )

    def refresh_neighbours(label: int) -> DataFrame:
        graph_folder = folder / f"neighbours_of_{label}"
        graph = NeighbourGraph(
            graph_folder, imputed_table, lambda df: class_points(df, label)
        )
        graph.refresh()
        return graph.read()

    imputed_table.follow(loans_table, impute_changes)
    balanced = oversample(imputed_table.read(), SEED, neighbours_of=refresh_neighbours)
    return publish_balanced(outputs, "merged", balanced, scorer.features)
