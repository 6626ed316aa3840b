"""Jobs that incrementally track the corrections that deliveries make to the merged loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.categories import (
    DICTIONARY_COLUMNS,
    CategoryDictionaries,
    count_categories,
)
from creditloom.operators.frames import select_columns
from creditloom.operators.group_totals import GroupTotals
from creditloom.operators.upsert import corrected_cells
from creditloom.plans.ingestion import FIRST_COMMIT, refresh_merged_loans
from creditloom.sources.schemas import PUBLIC, TABLE_TYPES
from creditloom.sources.storage import Outputs

_CATEGORY_TYPES = {"column_name": "string", "category": "bigint"}
_COUNT_COLUMNS = ("loans", "defaults")


def recount_corrected_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the category dictionaries in sync with inserts and updates to the merged loans.

    A loan whose postal code or label is corrected is subtracted from its previous counts. The
    dictionaries match a full refit on the merged table and are saved as `recounted/dictionaries`.
    Returns the loan count, default count, share and default score of every category.
    """
    root_store = Outputs.at(spark, out_dir)
    loans = refresh_merged_loans(root_store, data_dir)
    store = root_store / "recounted"
    counts_folder = store.folder / "counts"
    totals = GroupTotals(
        counts_folder, loans, count_categories, _CATEGORY_TYPES, _COUNT_COLUMNS
    )
    totals.refresh()
    dictionaries = store.based_on(totals.table.snapshot().followed).state_once(
        "dictionaries",
        CategoryDictionaries,
        lambda: CategoryDictionaries.from_counts(totals.read(), DICTIONARY_COLUMNS),
    )
    return select_columns(
        dictionaries.entries, *_CATEGORY_TYPES, *_COUNT_COLUMNS, "share", "score"
    )


def audit_corrected_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: int = FIRST_COMMIT,
) -> DataFrame:
    """Return the old and new values of every cell that deliveries filled, emptied or changed.

    Compares the merged loans with the snapshot at commit `since`, which defaults to the table
    before any delivery. Loans inserted since then and cells reverted to their original value are
    excluded. The result is saved as `corrected_cells`.
    """
    store = Outputs.at(spark, out_dir)
    loans = refresh_merged_loans(store, data_dir)
    latest_commit = loans.commits.latest().number
    if not 1 <= since <= latest_commit:
        raise ValueError(f"Expected a commit from 1 to {latest_commit}, not {since}")
    before = loans.replaced(since, latest_commit)
    after = loans.changes(since, latest_commit)
    diffs = corrected_cells(before, after, list(TABLE_TYPES[PUBLIC]))
    return store.write_table("corrected_cells", diffs)
