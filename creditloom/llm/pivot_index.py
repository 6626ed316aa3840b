"""Exact top-k search by inner product in a pivot-distance index (iDistance, Jagadish et al. 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. This splits each pivot's
cluster into annuli, which are laid out contiguously in pages of bounded size. By the triangle
inequality, the distance from a query to a vector is at least the difference of their distances to
the pivot. Since `2 q.x = |q|^2 + |x|^2 - |q - x|^2`, this gives each annulus an upper score bound.

A query first searches the page for its own key. It then probes only the pages with an annulus whose
bound reaches its k-th score, scanning annuli in descending bound order until the rest can be
pruned. How well the vectors cluster affects pruning efficiency, but never the result.

Identical queries are deduplicated, and each page scores only the first few duplicates of a vector,
so the cost of a group of duplicates is linear in its size rather than quadratic.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    changes,
    columns_to_numpy,
    to_list_array,
    mix,
    lengths_to_offsets,
    records,
)
from creditloom.llm.groups import join_summary, stored, summarise
from creditloom.operators.frames import aggregate, with_expressions
from creditloom.operators.lookup import ID_BYTES, lookup_join
from creditloom.session import checkpointed
from creditloom.sources.storage import Folder

CLUSTER_ROWS = 2048
ANNULI_PER_PIVOT = 4

# Limits on the pivots and their training sample. The pivots and annuli are sent to every task.
MAX_PIVOTS = 2048
SAMPLE_PER_PIVOT = 32
SAMPLE_COMPONENTS = 4 << 20
PIVOT_ROUNDS = 5

# A task holds one page, and at most as many queries as the page has vectors.
PAGE_ROWS = 16_384
PAGE_COMPONENTS = 2 << 20
PRODUCTS_PER_STEP = 1 << 20

# Safety margin on score bounds, relative to the squared norms. Far larger than any rounding error.
BOUND_TOLERANCE = 1e-5

NO_SCORE = np.iinfo(np.int64).min
_MATCH_SCHEMA = "query_no bigint, vec_id bigint, score bigint"
_RUNS_SCHEMA = "runs array<struct<first: bigint, last: bigint>>"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantise_embeddings(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` of `floor(steps * x)` for each `x` in `embedding`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. So are
    rows whose scaled norm exceeds 2 ** 31, because their inner products would overflow 64 bits.
    """
    scaled = f"transform(embedding, x -> {steps} * double(x))"
    has_valid_norm = f"aggregate({scaled}, 0D, (total, x) -> total + x * x) <= {2**62}D"
    return vectors.filter(f"vec_id IS NOT NULL AND {has_valid_norm}").selectExpr(
        "bigint(vec_id) AS vec_id", f"transform({scaled}, x -> floor(x)) AS vector"
    )


@dataclass(frozen=True)
class Pivots:
    """Pivot coordinates (`points`) and the radii that separate adjacent annuli (`edges`)."""

    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_pivots: int) -> Pivots:
        """Fit pivots to the sample using farthest-first initialisation and k-means iterations."""
        points = sample[:1].repeat(num_pivots, axis=0)
        min_sq_distances = np.full(len(sample), np.inf)
        sq_norms = np.square(sample).sum(axis=1)
        for point, next_point in zip(points, points[1:]):
            min_sq_distances = np.minimum(
                min_sq_distances, sq_norms - 2 * (sample @ point) + point @ point
            )
            next_point[:] = sample[min_sq_distances.argmax()]
        for _ in range(PIVOT_ROUNDS):
            nearest, _ = _find_nearest(sample, points)
            sums = points.copy()
            counts = np.bincount(nearest, minlength=num_pivots) + 1
            np.add.at(sums, nearest, sample)
            points = sums / counts[:, None]
        quantiles = np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT
        return cls(points, np.quantile(_find_nearest(sample, points)[1], quantiles))

    def keys(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus key (ordered by pivot, then radius) and pivot distance."""
        nearest, distance = _find_nearest(matrix, self.points)
        return (
            nearest * (len(self.edges) + 1) + np.searchsorted(self.edges, distance),
            distance,
        )


@dataclass(frozen=True)
class Annuli:
    """The non-empty annuli, sorted by `keys`, with their radii and maximum vector norm (`longest`).

    Annulus `i` occupies the slots from `slots[i]` up to `slots[i + 1]`, and a page has `page_rows`
    slots. Slots are assigned by id hash, so even duplicate vectors spread over the annulus's pages.
    """

    pivots: Pivots
    keys: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    slots: np.ndarray
    page_rows: int

    def page_of(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the page for each annulus key and id, whether or not the vector is indexed."""
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        hashes = (mix(ids.view(np.uint64)) >> 1).view(np.int64)
        return (
            self.slots[indices] + hashes % np.diff(self.slots)[indices]
        ) // self.page_rows

    def bounds(
        self, queries: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        pivot_ids = self.keys[indices] // (len(self.pivots.edges) + 1)
        unique_pivot_ids, inverse = np.unique(pivot_ids, return_inverse=True)
        distances = _pairwise_distances(queries, self.pivots.points[unique_pivot_ids])[
            :, inverse
        ]
        inner = self.inner[indices]
        outer = self.outer[indices]
        max_norms = self.longest[indices]
        gaps = np.maximum(np.maximum(distances - outer, inner - distances), 0)
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        upper_bounds = np.minimum(
            (query_norms**2 + max_norms**2 - gaps**2) / 2, query_norms * max_norms
        )
        return upper_bounds + BOUND_TOLERANCE * (query_norms + max_norms + outer) ** 2

    def pages_in_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> pa.Array:
        """Return each query's page ranges with an annulus that may reach its score threshold.

        A range has a `first` and a `last` page. There is at most one range per annulus, regardless
        of how many pages the annuli span.
        """
        query_idx, annulus_idx = (self.bounds(queries) >= thresholds[:, None]).nonzero()
        first = self.slots[annulus_idx] // self.page_rows
        last = (self.slots[annulus_idx + 1] - 1) // self.page_rows
        is_start = changes(query_idx)
        is_start[1:] |= first[1:] > last[:-1] + 1
        ranges = records(first=first[is_start], last=last[np.roll(is_start, -1)])
        return to_list_array(
            ranges,
            lengths_to_offsets(
                np.bincount(query_idx[is_start], minlength=len(queries))
            ),
        )

    def joined(self, other: Annuli) -> Annuli:
        """Merge these annuli with `other`, which must use the same pivots."""
        order = np.argsort(np.append(self.keys, other.keys))
        starts = np.flatnonzero(changes(np.append(self.keys, other.keys)[order]))

        def reduce_by_key(
            ufunc: np.ufunc, values: np.ndarray, other_values: np.ndarray
        ) -> np.ndarray:
            return ufunc.reduceat(np.append(values, other_values)[order], starts)

        return Annuli(
            self.pivots,
            reduce_by_key(np.minimum, self.keys, other.keys),
            reduce_by_key(np.minimum, self.inner, other.inner),
            reduce_by_key(np.maximum, self.outer, other.outer),
            reduce_by_key(np.maximum, self.longest, other.longest),
            lengths_to_offsets(
                reduce_by_key(np.add, np.diff(self.slots), np.diff(other.slots))
            ),
            int(min(self.page_rows, other.page_rows)),
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors, materialised as `rows` with `annulus`, `distance` and `page`."""

    rows: DataFrame
    annuli: Annuli | None

    @classmethod
    def build(cls, vectors: DataFrame) -> PivotIndex:
        """Index the output of `quantise_embeddings`. Shorter vectors are treated as zero-padded."""
        return cls(vectors.select("vec_id", "vector").limit(0), None).extended(vectors)

    def extended(self, vectors: DataFrame) -> PivotIndex:
        """Return the index with `quantise_embeddings` rows appended, without scanning existing rows.

        The existing pivots are reused. Searches stay exact, but prune less if the new vectors are
        far from all pivots. This is not an upsert: an existing id keeps its old row as well.
        """
        vectors = checkpointed(vectors.select("vec_id", "vector"))
        total, width = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        if not total:
            return self
        pivots = (
            self.annuli.pivots if self.annuli else _fit_pivots(vectors, total, width)
        )

        @F.arrow_udf("annulus bigint, distance double, length double")
        def compute_key(batch: pa.Array) -> pa.Array:
            chunks = []
            for _, matrix in _iter_matrix_batches(batch):
                (annulus, distance), norm = pivots.keys(matrix), np.linalg.norm(
                    matrix, axis=1
                )
                chunks.append(records(annulus=annulus, distance=distance, length=norm))
            return pa.concat_arrays(chunks)

        keyed_df = vectors.withColumn("key", compute_key("vector")).select(
            "vec_id", "vector", "key.*"
        )
        keyed_df = checkpointed(keyed_df)
        extent_aggs = {
            "inner": "min(distance)",
            "outer": "max(distance)",
            "longest": "max(length)",
        }
        stats = aggregate(
            keyed_df, ["annulus"], **extent_aggs, members="count(*)"
        ).toArrow()
        *fields, counts = columns_to_numpy(
            stats.sort_by("annulus"), *stats.column_names
        )
        page_rows = min(PAGE_ROWS, math.ceil(PAGE_COMPONENTS / width))
        annuli = Annuli(pivots, *fields, lengths_to_offsets(counts), page_rows)
        rows = keyed_df.drop("length")
        if self.annuli:
            annuli, rows = self.annuli.joined(annuli), self.rows.drop(
                "page"
            ).unionByName(rows)

        @F.arrow_udf("bigint")
        def assign_page(keys: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(annuli.page_of(keys.to_numpy(), ids.to_numpy()))

        return PivotIndex(
            rows.withColumn("page", assign_page("annulus", "vec_id")), annuli
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top k inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

        `queries` is an output of `quantise_embeddings`, of any size. Rows with the query's own id
        are excluded and ties are broken by the smaller id. If there are fewer than k candidates,
        all are returned. Duplicate rows count separately, both as candidates and as queries. An
        empty vector scores 0, other columns are ignored, and the result is empty if either side is.
        """
        if self.annuli is None:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)

        # Fetch one extra result so the self-match can be dropped afterwards. Only ids with multiple
        # rows need to be excluded during the search itself.
        duplicate_ids_df = aggregate(self.rows, ["vec_id"], repeats="count(*)").filter(
            "repeats > 1"
        )
        flagged_df = queries.select("vec_id", "vector").join(
            duplicate_ids_df, "vec_id", "left"
        )
        dedup_key = (
            "struct(vector, IF(repeats > 1, vec_id, NULL) AS query_id) AS question"
        )
        keyed_df = stored(flagged_df.selectExpr("vec_id AS query_id", dedup_key))
        distinct_df = summarise(keyed_df, ["question"])
        distinct_df = checkpointed(
            distinct_df.withColumn("query_no", F.monotonically_increasing_id())
        )

        matches_df = self._best(distinct_df.select("query_no", "question.*"), k + 1)
        sorted_matches = (
            "sort_array(collect_list(struct(~score AS place, vec_id, score)))"
        )
        results_df = distinct_df.join(
            aggregate(matches_df, ["query_no"], best=sorted_matches), "query_no"
        )
        non_self_matches = f"slice(filter(best, it -> it.vec_id != query_id), 1, {k})"
        return (
            join_summary(keyed_df, results_df, ["question"])
            .selectExpr("query_id", f"posexplode({non_self_matches}) AS (place, it)")
            .selectExpr("query_id", "place + 1 AS rank", "it.vec_id", "it.score")
        )

    def save(self, folder: Folder) -> None:
        """Write `rows` and `annuli` so that later searches need not rebuild the index."""
        folder.write_frame("rows", self.rows)
        if self.annuli:
            fields, buffer = asdict(self.annuli), io.BytesIO()
            np.savez(buffer, **fields.pop("pivots"), **fields)
            folder.write_bytes("annuli.npz", buffer.getvalue())

    @classmethod
    def load(cls, folder: Folder) -> PivotIndex:
        """Load an index written by `save`, without collecting its rows to the driver."""
        if not folder.has("annuli.npz"):
            return cls(folder.read_frame("rows"), None)
        fields = dict(np.load(io.BytesIO(folder.read_bytes("annuli.npz"))))
        pivots = Pivots(fields.pop("points"), fields.pop("edges"))
        return cls(folder.read_frame("rows"), Annuli(pivots, **fields))

    def _best(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return the top k rows per materialised `query_no`, excluding its `query_id` if set."""
        annuli = self.annuli

        @F.arrow_udf("bigint")
        def assign_initial_page(batch: pa.Array, hashes: pa.Array) -> pa.Array:
            keys = [
                annuli.pivots.keys(matrix)[0]
                for _, matrix in _iter_matrix_batches(batch)
            ]
            return pa.array(annuli.page_of(np.concatenate(keys), hashes.to_numpy()))

        def add_page_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, matrix in _iter_matrix_batches(
                    batch["vector"], len(annuli.keys)
                ):
                    ranges = annuli.pages_in_reach(
                        matrix, batch["floor"][rows].to_numpy()
                    )
                    yield batch[rows].append_column("runs", ranges)

        queries_df = checkpointed(
            queries_df.withColumn(
                "page", assign_initial_page("vector", F.xxhash64("vector"))
            )
        )
        initial_matches_df = checkpointed(
            self._visit(queries_df.withColumn("floor", F.lit(int(NO_SCORE))), k)
        )
        thresholds_df = aggregate(
            initial_matches_df,
            ["query_no"],
            floor=f"IF(count(*) = {k}, min(score), NULL)",
        )
        bounded_df = queries_df.join(thresholds_df, "query_no", "left")
        bounded_df = bounded_df.withColumn(
            "floor", F.coalesce("floor", F.lit(int(NO_SCORE)))
        )
        routed_df = checkpointed(
            bounded_df.mapInArrow(
                add_page_ranges, f"{bounded_df.schema.toDDL()}, {_RUNS_SCHEMA}"
            )
        )
        extra_pages = {"page": "explode(array_remove(sequence(first, last), page))"}
        probes_df = with_expressions(
            routed_df.selectExpr(*bounded_df.columns, "inline(runs)"), extra_pages
        )
        extra_matches_df = self._visit(probes_df.select(bounded_df.columns), k)
        rank = "row_number() OVER (PARTITION BY query_no ORDER BY score DESC, vec_id) AS rank"
        return (
            initial_matches_df.union(extra_matches_df)
            .selectExpr("*", rank)
            .filter(f"rank <= {k}")
        )

    def _visit(self, probes_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top k in its `page`. Hot pages are salted by `lane` to limit skew."""
        annuli = self.annuli
        salt_counts_df = aggregate(
            probes_df, ["page"], lanes=f"ceil(count(*) / {annuli.page_rows})"
        )
        salt_counts_bytes = (annuli.slots[-1] // annuli.page_rows + 1) * ID_BYTES

        def group_by_salted_page(df: DataFrame, salt_expr: str) -> GroupedData:
            probed_df = lookup_join(
                df, salt_counts_df, "page", salt_counts_bytes
            ).filter("lanes > 0")
            salted_df = with_expressions(probed_df, {"lane": salt_expr})
            return salted_df.toDF(*salted_df.columns).groupBy("page", "lane")

        grouped_probes = group_by_salted_page(
            probes_df, "pmod(xxhash64(query_no), lanes)"
        )
        cogrouped = grouped_probes.cogroup(
            group_by_salted_page(self.rows, "explode(sequence(0L, lanes - 1))")
        )
        return cogrouped.applyInArrow(
            lambda probes, page: search_page(annuli, probes, page, k), _MATCH_SCHEMA
        )


def search_page(annuli: Annuli, probes: pa.Table, page: pa.Table, k: int) -> pa.Table:
    """Return each query's top k matches in a page, omitting scores below its `floor`."""
    if not len(probes) or not len(page):
        return pa.table({})
    page = _limit_duplicate_vectors(page, k + 1).sort_by(
        [("annulus", "ascending"), ("vec_id", "ascending")]
    )
    keys, ids = columns_to_numpy(page, "annulus", "vec_id")
    vectors = _to_matrix(page["vector"])
    starts = np.flatnonzero(changes(keys))
    members = list(zip(np.split(ids, starts[1:]), np.split(vectors, starts[1:])))
    annulus_idx = np.searchsorted(annuli.keys, keys[starts])
    matches = []
    for rows, queries in _iter_matrix_batches(probes["vector"], len(annulus_idx)):
        query_nos, thresholds = columns_to_numpy(probes[rows], "query_no", "floor")
        top_k = _TopK(queries, probes["query_id"][rows], thresholds, k)
        _search_annuli(top_k, annuli.bounds(queries, annulus_idx), members)
        is_match = (top_k.scores > NO_SCORE) & (top_k.scores >= thresholds[:, None])
        matches.append(
            (
                query_nos[is_match.nonzero()[0]],
                top_k.ids[is_match],
                top_k.scores[is_match],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_no", "vec_id", "score"]
    )


def _limit_duplicate_vectors(page: pa.Table, max_ids: int) -> pa.Table:
    """Keep the rows with the `max_ids` smallest ids in each group of identical vectors."""
    ids = page["vec_id"].to_numpy()
    vectors = _to_matrix(page["vector"])
    hashes = vectors.view(np.uint64) @ mix(
        np.arange(1, vectors.shape[1] + 1, dtype=np.uint64)
    )
    order = np.lexsort((ids, hashes))
    is_group_start = np.append(True, np.diff(vectors[order], axis=0).any(axis=1))
    id_rank = np.cumsum(is_group_start | changes(ids[order]))
    return page.take(
        order[id_rank - np.maximum.accumulate(id_rank * is_group_start) < max_ids]
    )


class _TopK:
    """Running top-k `ids` and `scores` per query, and the implied pruning thresholds (`floors`)."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: pa.ChunkedArray,
        thresholds: np.ndarray,
        k: int,
    ):
        self.queries = queries
        self.floors = thresholds.copy()
        self.k = k
        self.own_ids = query_ids.fill_null(0).to_numpy()
        self.has_id = query_ids.is_valid().to_numpy()
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), NO_SCORE)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top k of the queries at `rows` with `vectors`, sorted by ascending id."""
        products = exact_products(self.queries[rows], vectors)
        products[(self.own_ids[rows, None] == ids) & self.has_id[rows, None]] = NO_SCORE
        meets_threshold = products.max(axis=1) >= self.floors[rows]
        rows = rows[meets_threshold]
        products = products[meets_threshold]
        new_ids = [self.ids[rows]]
        new_scores = [self.scores[rows]]
        for _ in range(min(self.k, len(ids))):
            top_idx = products.argmax(axis=1, keepdims=True)
            new_ids.append(ids[top_idx])
            new_scores.append(np.take_along_axis(products, top_idx, 1))
            np.put_along_axis(products, top_idx, NO_SCORE, 1)
        new_ids = np.hstack(new_ids)
        new_scores = np.hstack(new_scores)
        order = np.lexsort((new_ids, ~new_scores))[:, : self.k]
        self.ids[rows] = np.take_along_axis(new_ids, order, 1)
        self.scores[rows] = np.take_along_axis(new_scores, order, 1)
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])


def _search_annuli(
    best: _TopK, bounds: np.ndarray, members: list[tuple[np.ndarray, np.ndarray]]
) -> None:
    """Scan each query's annuli in descending bound order, widening the search 4x per round."""
    ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
    rank_start, rank_stop = 0, 1
    while (
        pending := (rank_start <= ranks)
        & (ranks < rank_stop)
        & (bounds >= best.floors[:, None])
    ).any():
        for annulus in np.flatnonzero(pending.any(axis=0)):
            ids, vectors = members[annulus]
            rows = np.flatnonzero(
                pending[:, annulus] & (bounds[:, annulus] >= best.floors)
            )
            batch_size = math.ceil(PRODUCTS_PER_STEP / len(ids))
            for start in range(0, len(rows), batch_size):
                best.offer(rows[start : start + batch_size], ids, vectors)
        rank_start, rank_stop = rank_stop, 4 * rank_stop


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise integer inner products in the fastest dtype that keeps all sums exact."""
    width = min(left.shape[1], right.shape[1])
    max_product = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    dtype = (
        np.float32
        if max_product < 2**23
        else np.float64 if max_product < 2**52 else np.int64
    )
    return (left[:, :width].astype(dtype) @ right[:, :width].astype(dtype).T).astype(
        np.int64
    )


def _fit_pivots(vectors: DataFrame, total: int, width: int) -> Pivots:
    pivot_budget = math.ceil(SAMPLE_COMPONENTS / (width * SAMPLE_PER_PIVOT))
    num_pivots = min(math.ceil(total / CLUSTER_ROWS), MAX_PIVOTS, pivot_budget)
    sample_size = num_pivots * SAMPLE_PER_PIVOT
    row_hash = "xxhash64(monotonically_increasing_id())"
    sample_df = with_expressions(vectors, {"ticket": row_hash})
    sample_df = (
        sample_df.filter(f"pmod(ticket, {total}) < {2 * sample_size}")
        .orderBy("ticket")
        .limit(sample_size)
    )
    return Pivots.fit(
        _to_matrix(sample_df.toArrow()["vector"]).astype(np.float64), num_pivots
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    widths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(widths), widths.max()), np.int64)
    matrix[np.arange(widths.max()) < widths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _iter_matrix_batches(
    vectors: pa.Array, outputs_per_row: int = 1
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, matrix) batches, sized to bound the memory of each matrix and its output."""
    width = pc.max(pc.list_value_length(vectors)).as_py()
    batch_size = math.ceil(PRODUCTS_PER_STEP / max(width, outputs_per_row))
    for start in range(0, len(vectors), batch_size):
        yield slice(start, start + batch_size), _to_matrix(
            vectors[start : start + batch_size]
        )


def _pairwise_distances(matrix: np.ndarray, points: np.ndarray) -> np.ndarray:
    matrix, width = matrix.astype(np.float64), min(matrix.shape[1], points.shape[1])
    sq_norm_sums = np.square(matrix).sum(axis=1, keepdims=True) + np.square(points).sum(
        axis=1
    )
    return np.sqrt(
        np.maximum(sq_norm_sums - 2 * matrix[:, :width] @ points[:, :width].T, 0)
    )


def _find_nearest(
    matrix: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest point and the distance to it."""
    batch_size = math.ceil(PRODUCTS_PER_STEP / len(points))
    results = []
    for start in range(0, len(matrix), batch_size):
        distances = _pairwise_distances(matrix[start : start + batch_size], points)
        results.append((distances.argmin(axis=1), distances.min(axis=1)))
    return tuple(map(np.concatenate, zip(*results)))
