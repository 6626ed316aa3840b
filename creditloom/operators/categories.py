"""Frequency and target (default-rate) encoding for columns too high-cardinality to one-hot encode.

The dictionaries grow with the data, so they remain a distributed table from fit to transform.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.sqltext import array_of, case_by_value, literal, quoted
from creditloom.functions.text import UNKNOWN_CODE
from creditloom.operators.frames import (
    aggregate,
    aggregate_columns,
    align_to_schema,
    collect_bounded,
    select_columns,
    with_expressions,
)
from creditloom.operators.lookup import lookup_join
from creditloom.operators.ranking import with_rank
from creditloom.session import checkpointed
from creditloom.sources.schemas import LABEL, to_ddl
from creditloom.sources.storage import Folder

DICTIONARY_COLUMNS = ("post_code", "region", "title")
NUM_FREQUENCY_GROUPS = 8
FREQUENT_SHARE_DENOMINATOR = 20

ENTRY_TYPES = {
    "column_name": "string",
    "category": "bigint",
    "loans": "bigint",
    "defaults": "bigint",
    "share": "double",
    "score": "double",
    "share_rank": "bigint",
    "group_no": "int",
    "group_count": "int",
    "rank_code": "int",
}
_SUMMARY_SCHEMA = (
    "column_name string, categories bigint, null_loans bigint, group_count int"
)
_ENTRY_BYTES = 48

# d distinct category sizes require at least d(d+1)/2 rows, so this limit takes over 10^12 loans to hit.
_MAX_CATEGORY_SIZES = 5_000_000


def count_categories(
    loans: DataFrame, columns: Sequence[str] = DICTIONARY_COLUMNS
) -> DataFrame:
    """Count `loans` and `defaults` per column and `category`, including the null category."""
    counts = aggregate_columns(
        loans,
        columns,
        ["value"],
        "bigint",
        loans="count(1)",
        defaults=f"count_if({LABEL} = 1)",
    )
    return counts.withColumnRenamed("value", "category")


def with_share_and_score(counts: DataFrame, total_loans: int) -> DataFrame:
    """Add each non-null category's share of all loans and its default score.

    The score is the default rate plus 0.5. The offset clearly separates categories with at least
    one default from those with none and from unseen categories, both of which score 0.
    """
    return with_expressions(
        counts.filter("category IS NOT NULL"),
        {
            "share": f"loans / {literal(total_loans)}",
            "score": "IF(defaults > 0, defaults / loans + 0.5D, 0D)",
        },
    )


def compute_group_boundaries(
    sizes: Sequence[tuple[int, int]], min_group_loans: int
) -> list[int]:
    """Return the last rank of each group, adding categories until it has `min_group_loans` loans.

    `sizes` holds (loan count, number of categories with that count) pairs, largest first.
    Equal-sized categories are assigned in bulk to avoid iterating over the long tail.
    """
    boundaries, rank, group_size = [], 0, 0
    for loan_count, remaining in sizes:
        while remaining:
            assigned = min(
                remaining, (min_group_loans - group_size + loan_count - 1) // loan_count
            )
            rank = rank + assigned
            group_size = group_size + assigned * loan_count
            remaining = remaining - assigned
            if group_size >= min_group_loans:
                boundaries.append(rank)
                group_size = 0
    return boundaries


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics of a column's dictionary, used to build query plans without scanning it."""

    column_name: str
    categories: int
    null_loans: int
    group_count: int


@dataclass(frozen=True)
class CategoryDictionaries:
    """Counts, share, default score, frequency rank and frequency group of every category."""

    entries: DataFrame
    columns: dict[str, ColumnSummary]

    @classmethod
    def fit(
        cls,
        loans: DataFrame,
        columns: Sequence[str] = DICTIONARY_COLUMNS,
        **options: int,
    ) -> CategoryDictionaries:
        """Fit all columns in one scan of labeled loans. See `from_counts` for the options."""
        return cls.from_counts(count_categories(loans, columns), columns, **options)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        columns: Sequence[str],
        groups: int = NUM_FREQUENCY_GROUPS,
        frequent_one_in: int = FREQUENT_SHARE_DENOMINATOR,
    ) -> CategoryDictionaries:
        """Build the dictionaries from the result of `count_categories`.

        Categories are assigned in descending size order to groups holding at least 1/`groups` of
        all loans, with a final group for the remainder. Categories with more than
        1/`frequent_one_in` of all loans get their own rank code; all others share the next code.
        """
        counts = checkpointed(counts)
        flagged_df = with_expressions(counts, {"is_null": "category IS NULL"})
        histogram_df = aggregate(
            flagged_df, ["column_name", "is_null", "loans"], categories="count(1)"
        )
        histogram = collect_bounded(
            histogram_df, _MAX_CATEGORY_SIZES, "different category sizes"
        )
        total_loans = sum(row.loans * row.categories for row in histogram) // len(
            columns
        )

        summaries, code_exprs = {}, {}
        for column in columns:
            sizes, null_loans = _category_sizes(histogram, column)
            boundaries = compute_group_boundaries(
                sizes, math.ceil(total_loans / groups)
            )
            num_frequent = sum(
                count for size, count in sizes if size * frequent_one_in > total_loans
            )
            num_categories = sum(count for _, count in sizes)
            summaries[column] = ColumnSummary(
                column, num_categories, null_loans, len(boundaries) + 1
            )
            code_exprs[column] = _codes_by_rank(boundaries, num_frequent)

        ranked_df = with_rank(
            with_share_and_score(counts, total_loans),
            by=["column_name"],
            order=[F.desc("loans"), "category"],
            name="share_rank",
            rows=sum(summary.categories for summary in summaries.values()),
        )
        encoded_df = with_expressions(
            ranked_df, {"codes": case_by_value("column_name", code_exprs)}
        )
        return cls(
            align_to_schema(encoded_df.selectExpr("*", "codes.*"), ENTRY_TYPES),
            summaries,
        )

    def merged_with(self, loans: DataFrame, **options: int) -> CategoryDictionaries:
        """Return dictionaries updated incrementally with a batch, without rescanning earlier loans."""
        null_rows = ", ".join(
            f"({literal(column)}, NULL, {summary.null_loans}, 0)"
            for column, summary in self.columns.items()
        )
        batch_counts = count_categories(loans, list(self.columns))
        existing_counts = select_columns(self.entries, *batch_counts.columns)
        counts = aggregate(
            batch_counts.union(existing_counts).union(
                loans.sparkSession.sql(f"VALUES {null_rows}")
            ),
            ["column_name", "category"],
            loans="sum(loans)",
            defaults="sum(defaults)",
        )
        return self.from_counts(counts, list(self.columns), **options)

    def attach(self, loans: DataFrame, *fields: str) -> DataFrame:
        """Join each column's dictionary to add `<column>_<field>`, which is null for unseen categories."""
        # Join the largest dictionary first, so hot-key detection scans only its own join key column.
        for summary in sorted(
            self.columns.values(), key=lambda summary: -summary.categories
        ):
            column = summary.column_name
            lookup_df = self.entries.filter(
                f"column_name = {literal(column)}"
            ).selectExpr(
                f"category AS {quoted(column)}",
                *(f"{field} AS {quoted(f'{column}_{field}')}" for field in fields),
            )
            loans = lookup_join(
                loans, lookup_df, column, summary.categories * _ENTRY_BYTES
            )
        return loans

    def group_features(self, column: str) -> dict[str, str]:
        """Return SQL per group: the score for its rows, else 0. Requires `group_no` and `score` attached."""
        group_no = quoted(f"{column}_group_no")
        score = quoted(f"{column}_score")
        return {
            f"{column}_{group}": f"IF({group_no} = {group}, {score}, 0D)"
            for group in range(1, self.columns[column].group_count + 1)
        }

    def encode_group_scores(self, loans: DataFrame) -> DataFrame:
        """Replace each dictionary column with an array of its group features."""
        array_exprs = {
            name: array_of(self.group_features(name).values()) for name in self.columns
        }
        encoded_df = with_expressions(
            self.attach(loans, "group_no", "score"), array_exprs
        )
        return select_columns(encoded_df, *loans.columns)

    def encode_rank_codes(self, loans: DataFrame) -> DataFrame:
        """Replace each dictionary column with its rank code, or -1 for null or unseen categories."""
        code_exprs = {
            name: f"coalesce({quoted(f'{name}_rank_code')}, {UNKNOWN_CODE})"
            for name in self.columns
        }
        return select_columns(
            with_expressions(self.attach(loans, "rank_code"), code_exprs),
            *loans.columns,
        )

    def save(self, folder: Folder) -> None:
        """Write the dictionary entries and column summaries."""
        folder.write_frame("dictionaries", self.entries)
        summaries = map(astuple, self.columns.values())
        folder.write_rows("dictionary_columns", summaries, _SUMMARY_SCHEMA)

    @classmethod
    def load(cls, folder: Folder) -> CategoryDictionaries:
        """Load dictionaries written by `save`. The entries are not collected to the driver."""
        summaries = [
            ColumnSummary(**row) for row in folder.read_rows("dictionary_columns")
        ]
        entries = folder.read_frame("dictionaries", to_ddl(ENTRY_TYPES))
        return cls(entries, {summary.column_name: summary for summary in summaries})


def _category_sizes(
    histogram: Sequence[Row], column: str
) -> tuple[list[tuple[int, int]], int]:
    """Return a column's (loans, categories) pairs, largest first, and its null-category loan count."""
    rows = [row for row in histogram if row.column_name == column]
    sizes = sorted(
        ((row.loans, row.categories) for row in rows if not row.is_null), reverse=True
    )
    return sizes, sum(row.loans for row in rows if row.is_null)


def _codes_by_rank(boundaries: Sequence[int], num_frequent: int) -> str:
    group_no = " + ".join(["1", *(f"int(share_rank > {rank})" for rank in boundaries)])
    return (
        f"struct({group_no} AS group_no, {len(boundaries) + 1} AS group_count, "
        f"least(share_rank - 1, {num_frequent}) AS rank_code)"
    )
