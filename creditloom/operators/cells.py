"""A distributed k-d tree that partitions vectors into compact cells of bounded size.

A cell is identified by its path and is split once, by a task that reads a bounded sample of its
points. With a fan-out of 256, a million points need one level and a trillion need four. While the
splits are small enough to broadcast, points are assigned to cells without a shuffle. Otherwise rows
descend one level at a time, cogrouped with their current cell's splits or child bounding boxes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from creditloom.operators.frames import aggregate, with_expressions
from creditloom.operators.lookup import fits_broadcast, lookup_join
from creditloom.operators.matrices import to_lists, to_matrix
from creditloom.operators.sampling import bernoulli_sample_condition
from creditloom.session import checkpointed

CELL_ROWS = 4_096
CELLS_PER_LEVEL = 256
SAMPLE_PER_CELL = 64
LANE_ROWS = 16_384
PARTY_CELLS = 8

_STEP_DIGITS = 6
_LANE_ENTRY_BYTES = 128
_SPLIT_BYTES_PER_CELL = 256

# A split's left subtree starts at the next node and its right subtree `skip` nodes ahead.
# Leaf nodes hold the ID of a `child` cell.
_SPLIT_SCHEMA = (
    "cell string, node bigint, axis bigint, cut double, skip bigint, child string"
)
_SPLIT_SORT_KEYS = [("cell", "ascending"), ("node", "ascending")]


@dataclass(frozen=True)
class CellTree:
    """A multi-level k-d tree over `rows` points, assuming few duplicate vectors.

    Split axes are randomised if `seed` is set; otherwise the best axis is used.
    """

    rows: int
    seed: int | None = None

    @property
    def depth(self) -> int:
        """The number of levels below the root; 0 if all points fit in one cell."""
        depth = 0
        while CELL_ROWS * CELLS_PER_LEVEL**depth < self.rows:
            depth += 1
        return depth

    def _cell_rows(self, level: int) -> int:
        return CELL_ROWS * CELLS_PER_LEVEL ** (self.depth - level)

    def locate(self, points: DataFrame) -> DataFrame:
        """Assign a leaf `cell` to materialised points with `id` and `vector` columns."""
        assigned_df = with_expressions(points, {"cell": "''"})
        collected_splits = []
        seed = self.seed
        for level in range(self.depth):
            split_bytes = (
                self.rows // self._cell_rows(level + 1) * _SPLIT_BYTES_PER_CELL
            )
            can_broadcast = level == 0 or fits_broadcast(split_bytes)
            if not can_broadcast:
                assigned_df = checkpointed(
                    _route_through_levels(assigned_df, collected_splits)
                )
                collected_splits = []
            rate = SAMPLE_PER_CELL / self._cell_rows(level + 1)
            sample = _route_through_levels(
                assigned_df.filter(
                    bernoulli_sample_condition(["id"], rate, seed=level)
                ),
                collected_splits,
            )
            splits_df = sample.groupBy("cell").applyInArrow(
                lambda group: _build_subtree(group, seed), _SPLIT_SCHEMA
            )
            if can_broadcast:
                collected_splits = [
                    *collected_splits,
                    splits_df.toArrow().sort_by(_SPLIT_SORT_KEYS),
                ]
            else:
                assigned_df = self.meet(
                    assigned_df,
                    splits_df,
                    level,
                    _route_lane_to_children,
                    assigned_df.schema.toDDL(),
                )
        return _route_through_levels(assigned_df, collected_splits)

    def in_reach(self, visitors: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return a row per query point and leaf `cell` within radius `reach` of its `vector`.

        `boxes` holds the bounding box of each leaf `cell` as the arrays `low` and `high`.
        """
        axis_bounds_df = boxes.selectExpr(
            "cell", "posexplode(arrays_zip(low, high)) AS (axis, side)"
        )
        query_cells_df = with_expressions(visitors, {"cell": "''"})
        schema = f"{query_cells_df.schema.toDDL()}, children array<string>"
        for level in range(self.depth):
            parent, child = (
                f"left(cell, {_STEP_DIGITS * (level + step)})" for step in (0, 1)
            )
            child_bounds_df = aggregate(
                with_expressions(axis_bounds_df, {"cell": parent, "child": child}),
                ["cell", "child", "axis"],
                low="min(side.low)",
                high="max(side.high)",
            )
            matched_df = checkpointed(
                self.meet(
                    query_cells_df,
                    child_bounds_df,
                    level,
                    _add_children_in_radius,
                    schema,
                )
            )
            query_cells_df = with_expressions(
                matched_df, {"cell": "explode(children)"}
            ).drop("children")
        return query_cells_df

    def meet(
        self,
        rows: DataFrame,
        metadata_df: DataFrame,
        level: int,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to bounded groups of each cell's `rows` and all of that cell's metadata.

        Skewed cells are salted into buckets (`lane`), and the metadata is replicated to each one.
        """
        if level == 0:
            # The root is the only cell, and its metadata is as small as any other cell's.
            root_metadata = metadata_df.toArrow()

            def process_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from func(pa.table(batch), root_metadata).to_batches()

            return rows.mapInArrow(process_batches, schema)

        def process_bucket(bucket: pa.Table, metadata: pa.Table) -> pa.Table:
            return (
                func(bucket.drop_columns("lane"), metadata)
                if len(bucket)
                else pa.table({})
            )

        bucket_counts_df = aggregate(
            rows, ["cell"], lane=f"ceil(count(1) / {LANE_ROWS})"
        )
        lookup_bytes = (self.rows // self._cell_rows(level) + 1) * _LANE_ENTRY_BYTES

        def group_by_salted_key(df: DataFrame, salt_expr: str) -> GroupedData:
            salted_df = with_expressions(
                lookup_join(df, bucket_counts_df, "cell", lookup_bytes),
                {"lane": salt_expr},
            )
            # Both sides may share lineage; re-alias the columns to avoid ambiguous references.
            return salted_df.toDF(*salted_df.columns).groupBy("cell", "lane")

        hashed_salt = "pmod(xxhash64(id, cell), lane)"
        all_salts = "explode(sequence(0L, lane - 1))"
        cogrouped = group_by_salted_key(rows, hashed_salt).cogroup(
            group_by_salted_key(metadata_df, all_salts)
        )
        return cogrouped.applyInArrow(process_bucket, schema)


def _build_subtree(sample: pa.Table, seed: int | None) -> pa.Table:
    """Split a cell's sample until every leaf is small, and return the nodes depth first."""
    parent = sample["cell"][0].as_py()
    rng = None if seed is None else np.random.default_rng([seed, *parent.encode()])
    nodes = []
    leaf_count = 0
    stack = [(to_matrix(sample.sort_by("id")["vector"]), None)]
    while stack:
        vectors, right_child_of = stack.pop()
        node = {
            "cell": parent,
            "node": len(nodes),
            "axis": 0,
            "cut": 0.0,
            "skip": 0,
            "child": "",
        }
        nodes.append(node)
        if right_child_of:
            right_child_of["skip"] = node["node"] - right_child_of["node"]
        if len(vectors) > SAMPLE_PER_CELL:
            axis, threshold = _choose_split(vectors, rng)
            above = vectors[:, axis] > threshold
            if 0 < above.sum() < len(vectors):
                node.update(axis=int(axis), cut=float(threshold))
                stack += [(vectors[above], node), (vectors[~above], None)]
                continue
        node["child"] = f"{parent}{leaf_count:0{_STEP_DIGITS}d}"
        leaf_count += 1
    return pa.Table.from_pylist(nodes)


def _route_through_levels(points: DataFrame, level_splits: list[pa.Table]) -> DataFrame:
    """Route points through the splits of each given level without a shuffle."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from reduce(
                _route_to_children, level_splits, pa.table(batch)
            ).to_batches()

    return (
        points.mapInArrow(route_batches, points.schema.toDDL())
        if level_splits
        else points
    )


def _route_lane_to_children(points: pa.Table, cuts: pa.Table) -> pa.Table:
    return _route_to_children(points, cuts.sort_by(_SPLIT_SORT_KEYS))


def _route_to_children(points: pa.Table, cuts: pa.Table) -> pa.Table:
    """Route points to child cells using sorted splits. A cell with no splits has a single child."""
    vectors = to_matrix(points["vector"])
    roots = pc.index_in(points["cell"], cuts["cell"])
    axes, thresholds, skips = (
        cuts[name].to_numpy() for name in ("axis", "cut", "skip")
    )
    nodes = roots.fill_null(-1).to_numpy().astype(np.int64)
    rows = np.flatnonzero(nodes >= 0)
    while (rows := rows[skips[nodes[rows]] > 0]).size:
        current = nodes[rows]
        nodes[rows] += np.where(
            vectors[rows, axes[current]] > thresholds[current], skips[current], 1
        )
    default_children = pc.binary_join_element_wise(
        points["cell"], "0" * _STEP_DIGITS, ""
    )
    cells = pc.coalesce(
        cuts["child"].take(pa.array(nodes, mask=nodes < 0)), default_children
    )
    return points.set_column(points.column_names.index("cell"), "cell", cells)


def _choose_split(
    vectors: np.ndarray, rng: np.random.Generator | None
) -> tuple[int, float]:
    """Return a split axis and its mean. With `rng`, sample the axis, favouring high variance.

    Values are winsorised first so that several points fall on each side. A point alone in its
    cell would have no local neighbour to bound its search radius.
    """
    tail_size = max(SAMPLE_PER_CELL // 8, 1)
    sorted_values = np.sort(vectors, axis=0)
    clipped = vectors.clip(sorted_values[tail_size - 1], sorted_values[-tail_size])
    means = clipped.mean(axis=0)
    variances = clipped.var(axis=0)
    if rng is None or not variances.any():
        axis = _best_split_axis(clipped - means)
    else:
        weights = np.square(variances / variances.max())
        axis = rng.choice(len(weights), p=weights / weights.sum())
    return axis, means[axis]


def _best_split_axis(centred: np.ndarray) -> int:
    """Return the axis whose split best separates the two halves across all dimensions.

    A split on one indicator of a one-hot block thus gets credit for the others it also separates.
    """
    above = (centred > 0).astype(np.float64)
    separation = np.square(above.T @ centred).sum(axis=1)
    balance = above.var(axis=0)
    return np.divide(
        separation, balance, out=np.zeros_like(balance), where=balance > 0
    ).argmax()


def remaining_squared_radius(
    vectors: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each squared radius minus the squared distance to a box; negative if out of range."""
    offsets = vectors - vectors.clip(low, high)
    return np.square(radii) * (1 + 1e-9) - np.einsum("ij,ij->i", offsets, offsets)


def cell_group_key(cell: str) -> str:
    """Return SQL for a grouping key shared by up to `PARTY_CELLS` neighbouring cells."""
    parent = f"left({cell}, length({cell}) - {_STEP_DIGITS})"
    return (
        f"concat({parent}, '/', int(right({cell}, {_STEP_DIGITS})) DIV {PARTY_CELLS})"
    )


def _add_children_in_radius(visitors: pa.Table, sides: pa.Table) -> pa.Table:
    """Add the child cells within each query point's search radius as `children`.

    Cells with adjacent IDs are spatially close, so whole ranges can be pruned at once.
    """
    sides = sides.sort_by([("child", "ascending"), ("axis", "ascending")])
    vectors = to_matrix(visitors["vector"])
    radii = visitors["reach"].to_numpy()
    lows, highs = (
        sides[name].to_numpy().reshape(-1, vectors.shape[1]) for name in ("low", "high")
    )
    in_radius = np.zeros((len(vectors), len(lows)), bool)
    stack = [(0, len(lows), np.arange(len(vectors)))]
    while stack:
        start, stop, query_idx = stack.pop()
        box = lows[start:stop].min(axis=0), highs[start:stop].max(axis=0)
        query_idx = query_idx[
            remaining_squared_radius(vectors[query_idx], radii[query_idx], *box) >= 0
        ]
        if stop - start == 1:
            in_radius[query_idx, start] = True
        elif query_idx.size:
            middle = (start + stop) // 2
            stack += [(start, middle, query_idx), (middle, stop, query_idx)]
    child_ids = sides["child"].unique().take(in_radius.nonzero()[1])
    return visitors.append_column(
        "children", to_lists(child_ids, in_radius.sum(axis=1))
    )
