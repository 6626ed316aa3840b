"""One-hot encoding for vocabularies too wide for a column per value.

The vocabulary is a table of any size that is numbered by sorted ranges and joined to the rows; it
never reaches the driver. A row's vector is the list of the `positions` at which it is 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.sqltext import array_of, quoted
from creditloom.operators.frames import (
    aggregate,
    nans_as_nulls,
    select_columns,
    with_expressions,
)
from creditloom.operators.lookup import ID_BYTES, lookup_join
from creditloom.operators.ranking import with_rank
from creditloom.session import checkpointed
from creditloom.sources.storage import Folder

_BLOCK_SCHEMA = "column string, kind string, first bigint, entries bigint, size bigint"


@dataclass(frozen=True)
class VocabularyBlock:
    """The positions of one column's values: `entries` of them from `first`, in `size` bytes."""

    column: str
    kind: str
    first: int
    entries: int
    size: int

    @property
    def place(self) -> str:
        """The working column that holds a row's position in this block."""
        return f"_position_of_{self.column}"


@dataclass(frozen=True)
class WideVocabulary:
    """The distinct values of some columns, numbered from 0 by column and then by ascending value.

    An entry has a `column_no`, a `position`, and its value as the only field of `value` that is
    set, so that each column keeps its own type and order.
    """

    entries: DataFrame
    blocks: list[VocabularyBlock]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> WideVocabulary:
        """Number all values but null and NaN. Equal ones are merged before the shuffle."""
        rows = nans_as_nulls(select_columns(rows, *columns))
        names = list(enumerate(map(quoted, columns)))
        present = array_of(f"IF({name} IS NOT NULL, {n}, NULL)" for n, name in names)
        fields = ", ".join(
            f"IF(column_no = {n}, cells.{name}, NULL) {name}" for n, name in names
        )
        cells = rows.selectExpr(
            "struct(*) AS cells", f"explode({present}) AS column_no"
        )
        values = cells.filter("column_no >= 0").selectExpr(
            "column_no", f"struct({fields}) AS value"
        )
        values = checkpointed(values.distinct())

        size = f"sum({ID_BYTES} + octet_length(string(value)))"
        measured = aggregate(
            values, ["column_no"], entries="count(1)", size=size
        ).collect()
        found = {number: sizes for number, *sizes in measured}
        blocks = []
        width = 0
        for number, (column, kind) in enumerate(rows.dtypes):
            blocks.append(
                VocabularyBlock(column, kind, width, *found.get(number, (0, 0)))
            )
            width += blocks[-1].entries
        firsts = array_of(f"{block.first}L" for block in blocks)
        ranked = with_rank(values, ["column_no"], ["value"], "rank", rows=width)
        position = f"{firsts}[column_no] + rank - 1 AS position"
        return cls(ranked.selectExpr("column_no", position, "value"), blocks)

    @property
    def columns(self) -> list[str]:
        """The encoded columns, in the order of their positions."""
        return [block.column for block in self.blocks]

    @property
    def width(self) -> int:
        """The length of the one-hot vectors."""
        return sum(block.entries for block in self.blocks)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the columns by their ascending `positions`; a null or unseen value adds none."""
        joined = rows
        places = [block.place for block in self.blocks]
        for number, block in enumerate(self.blocks):
            joined = lookup_join(
                joined, self._entries_of(number), block.column, block.size, rows
            )
        positions = {"positions": f"array_compact({array_of(map(quoted, places))})"}
        return with_expressions(joined, positions).drop(*places, *self.columns)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add the columns that `positions` stands for.

        Like the first maximum of a block of zeros, a column without a position gets its smallest
        value, or null if it has none.
        """
        places = {}
        for block in self.blocks:
            inside = f"p -> p >= {block.first} AND p < {block.first + block.entries}"
            places[block.place] = (
                f"nvl(array_min(filter(positions, {inside})), {block.first}L)"
            )
        joined = placed = with_expressions(rows.drop(*self.columns), places)
        for number, block in enumerate(self.blocks):
            joined = lookup_join(
                joined, self._entries_of(number), block.place, block.size, placed
            )
        return joined.drop(*places)

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the `positions` as the sparse `vector` that MLlib's estimators read."""
        fields = f"""'type', 0, 'size', {self.width}, 'indices', positions,
            'values', array_repeat(1D, size(positions))"""
        # SQL cannot cast to a vector, but it can read one from JSON without leaving the JVM.
        text = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
        return rows.withColumn(
            "vector",
            F.from_json(text, StructType().add("vector", VectorUDT()))["vector"],
        )

    def save(self, folder: Folder) -> None:
        """Write the table of `entries`, and a row per column as `blocks`."""
        folder.write_frame("entries", self.entries)
        folder.write_rows("blocks", map(astuple, self.blocks), _BLOCK_SCHEMA)

    @classmethod
    def load(cls, folder: Folder) -> WideVocabulary:
        """Read what `save` wrote."""
        blocks = [VocabularyBlock(**row) for row in folder.read_rows("blocks")]
        fields = ", ".join(f"{quoted(block.column)}: {block.kind}" for block in blocks)
        schema = f"column_no int, position bigint, value struct<{fields}>"
        return cls(folder.read_frame("entries", schema), blocks)

    def _entries_of(self, number: int) -> DataFrame:
        block = self.blocks[number]
        entries = self.entries.filter(f"column_no = {number}")
        value = f"value.{quoted(block.column)}"
        place = f"position AS {quoted(block.place)}"
        return entries.selectExpr(value, place)
