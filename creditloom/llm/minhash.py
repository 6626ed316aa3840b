"""Near-duplicate detection with circulant MinHash (Li and Li, 2021) and exact Jaccard checks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import columns_to_numpy, lengths_to_offsets, records
from creditloom.llm.components import connected_components, union_find
from creditloom.llm.groups import join_summary, stored, summarise
from creditloom.llm.shingles import (
    Shingles,
    compute_parity_bitmaps,
    bucket_by_rare_shingles,
)
from creditloom.llm.texts import TextBuffer, map_texts
from creditloom.llm.tiles import map_tiles, get_tile_indices, assign_tiles
from creditloom.operators.frames import aggregate, select_columns
from creditloom.operators.matrices import to_packed

UNIVERSE_BITS = 20
SHINGLES_PER_STEP = 1024

# Approximate size of a tile block, and the overhead added to each document's size, both in words.
BLOCK_WORDS = 500_000
DOCUMENT_WORDS = 1_000

# Per-document overhead in single-probe groups, where smaller blocks add little cost and
# parallelise better.
FOLLOWER_WORDS = 4_000

# Above this many probes, it is cheaper to split a group by rare shingles. No links are lost.
CROWD_PROBES = 2_000

SIGNATURE_SCHEMA = (
    "n_words bigint, n_shingles bigint, digest binary, signature binary, parity binary"
)
LINK_SCHEMA = "id bigint, other bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    With the default bands, a pair at exactly 80% similarity shares no band with probability 5e-6,
    and a pair at 90% with probability 7e-14. A lower `percent` needs fewer `rows` per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest linked id) and `kept` for each row.

    Documents are linked if the Jaccard similarity of their full word shingle sets, after ASCII
    lowercasing, meets the threshold. Hashes only generate candidates; each is verified on the
    words. Texts with identical words are deduplicated first. Each shingle set is then compared with
    its most frequent bucket leader, which clusters a group of near duplicates in linear time.
    Buckets that still span several components are resolved tile by tile, after oversized ones are
    split by their rarest shingles. Candidates are pruned only by exact bounds, and the full list of
    pairs is never materialised.

    A text shorter than a shingle counts as one shingle. Rows with a null or wordless text, or a
    null id, are never linked and always kept. Each id must identify a single text, and duplicate
    rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.selectExpr("cast(doc_id AS bigint) AS id", "text")
    signature_fn = partial(
        _compute_signatures,
        CirculantHasher.draw(similarity.coordinates, seed),
        similarity,
    )
    signatures = texts.select(
        "id", map_texts(F.col("text"), signature_fn, SIGNATURE_SCHEMA).alias("signed")
    )
    signatures = stored(signatures.select("id", "signed.*"))
    unique_docs = stored(
        summarise(
            signatures.filter("id IS NOT NULL AND n_shingles > 0"),
            ["digest"],
            id="min(id)",
            n_words="any_value(n_words)",
            n_shingles="any_value(n_shingles)",
            signature="any_value(signature)",
            parity="any_value(parity)",
        )
    )
    components = _find_duplicate_components(unique_docs, texts, similarity)
    digest_components = unique_docs.join(components, "id", "left").selectExpr(
        "digest", "lanes", "coalesce(component, id) AS component"
    )
    return join_summary(signatures, digest_components, ["digest"], "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "IF(component < id, component, id) AS component_id",
        "(component < id) IS NOT TRUE AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all columns and repeated rows deduplicated."""
    duplicate_ids = (
        near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )
    return select_columns(deduplicated, *docs.columns)


@dataclass(frozen=True)
class CirculantHasher:
    """Circulant MinHash: `first` permutes the shingles, and each shift of `second` ranks them."""

    first: np.ndarray
    second: np.ndarray
    coordinates: int

    @classmethod
    def draw(cls, coordinates: int, seed: int) -> CirculantHasher:
        rng = np.random.default_rng(seed)
        first, second = (
            rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        return cls(
            first, np.concatenate([second, second[: coordinates - 1]]), coordinates
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum shingle rank for each set and circular shift."""
        # A shingle's ranks under all shifts are contiguous, so one read fetches them all.
        shifts = sliding_window_view(self.second, self.coordinates)
        minhashes = np.full(
            (len(shingle_sets), self.coordinates), 1 << UNIVERSE_BITS, np.int32
        )
        for signature, shingles in zip(minhashes, shingle_sets):
            positions = self.first[shingles >> (64 - UNIVERSE_BITS)]
            for start in range(0, len(positions), SHINGLES_PER_STEP):
                ranks = shifts[positions[start : start + SHINGLES_PER_STEP]]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return minhashes


def _compute_signatures(
    hasher: CirculantHasher, similarity: SimilarityConfig, texts: TextBuffer
) -> pa.Array:
    shingles = Shingles.of(texts, similarity.shingle_words)
    hashes = shingles.hashes()
    # The low byte of each MinHash value is enough: distinct values collide only 1 time in 256.
    signatures = hasher.signatures(np.split(hashes, shingles.offsets[1:-1])).astype(
        np.uint8
    )
    return records(
        n_words=shingles.words.counts,
        n_shingles=shingles.sizes,
        digest=pa.array(shingles.digests()),
        signature=to_packed(signatures),
        parity=to_packed(compute_parity_bitmaps(hashes, shingles.sizes)),
    )


def _find_duplicate_components(
    unique_docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_size = similarity.rows
    bands = unique_docs.selectExpr(
        "id",
        "lane",
        "signature",
        f"explode(sequence(0, {similarity.bands - 1})) AS band",
    ).selectExpr(
        "id",
        "lane",
        f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket",
    )
    buckets = summarise(bands, ["bucket"], leader="min(id)", members="count(*)")
    collisions = stored(
        join_summary(bands, buckets.filter("members > 1").drop("members"), ["bucket"])
    )
    texts = stored(
        texts.join(collisions, "id", "left_semi").dropDuplicates(["id"])
    ).drop("lane")

    def build_tiles(members: DataFrame, overhead: int) -> DataFrame:
        members = stored(
            members.join(
                unique_docs.select("id", "n_words", "n_shingles", "parity"), "id"
            )
        )
        return assign_tiles(members, f"n_words + {overhead}", BLOCK_WORDS)

    def find_links(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles.join(texts, "id"),
            partial(_verify_candidates, similarity),
            LINK_SCHEMA,
        )

    leader_tiles = build_tiles(_group_by_bucket_leader(collisions), FOLLOWER_WORDS)
    components = connected_components(find_links(leader_tiles))
    tiles = build_tiles(
        _split_oversized_groups(collisions, components, texts, similarity),
        DOCUMENT_WORDS,
    )
    candidates = map_tiles(tiles, partial(_find_candidates, similarity), tiles.schema)
    new_links = stored(find_links(candidates)).drop("lane")
    return (
        connected_components(new_links.union(components))
        if new_links.count()
        else components
    )


def _group_by_bucket_leader(collisions: DataFrame) -> DataFrame:
    """Group documents by their most frequent bucket leader, which is the group's only probe."""
    assignments = aggregate(
        collisions.filter("id != leader"), ["id"], group="mode(leader, true)"
    )
    members = assignments.selectExpr(
        "group", "explode(array(id, group)) AS id"
    ).distinct()
    return members.selectExpr("group", "id", "id AS component", "id = group AS probe")


def _find_unresolved_groups(collisions: DataFrame, components: DataFrame) -> DataFrame:
    """Group the buckets that span several components by their largest component.

    Members of the other components are marked as probes.
    """
    labelled = stored(
        collisions.join(components, "id", "left").selectExpr(
            "bucket", "id", "coalesce(component, id) AS component"
        )
    )
    component_sizes = aggregate(labelled, ["bucket", "component"], members="count(*)")
    unresolved = aggregate(
        component_sizes,
        ["bucket"],
        group="min_by(component, (-members, component))",
        parts="count(*)",
    ).filter("parts > 1")
    members = join_summary(
        labelled, unresolved.join(summarise(labelled, ["bucket"]), "bucket"), ["bucket"]
    )
    return members.selectExpr(
        "group", "id", "component", "component != group AS probe"
    ).distinct()


def _split_oversized_groups(
    collisions: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the groups from `_find_unresolved_groups`, splitting oversized ones by rare shingles."""
    members = stored(_find_unresolved_groups(collisions, components))
    groups = summarise(
        members, ["group"], is_crowded=f"count_if(probe) > {CROWD_PROBES}"
    )
    if groups.filter("is_crowded").isEmpty():
        return members.drop("lane")
    flagged = join_summary(members, groups, ["group"])
    texts_to_regroup = texts.join(flagged.filter("is_crowded"), "id", "left_semi")
    rare_buckets = bucket_by_rare_shingles(
        texts_to_regroup, similarity.shingle_words, similarity.percent
    )
    regrouped = _find_unresolved_groups(rare_buckets, components)
    return (
        select_columns(flagged.filter("NOT is_crowded"), *regrouped.columns)
        .union(regrouped)
        .distinct()
    )


def _candidates(
    similarity: SimilarityConfig, tile: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile row with its columns in other components that pass size and parity filters."""
    rows, columns, same_block = get_tile_indices(tile)
    sizes, components = columns_to_numpy(tile, "n_shingles", "component")
    bitmaps = TextBuffer.of(tile["parity"]).data.view(np.uint64).reshape(len(tile), -1)
    max_diff_ratio = (100 - similarity.percent) / (100 + similarity.percent) + 1e-12
    for i, row in enumerate(rows):
        candidates = columns[i + 1 :] if same_block else columns
        min_size = np.minimum(sizes[candidates], sizes[row])
        max_size = np.maximum(sizes[candidates], sizes[row])
        in_other_component = components[candidates] != components[row]
        candidates = candidates[
            in_other_component & (100 * min_size >= similarity.percent * max_size)
        ]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int32
        )
        if len(
            candidates := candidates[
                hamming <= max_diff_ratio * (sizes[candidates] + sizes[row])
            ]
        ):
            yield row, candidates


def _find_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Filter a tile to the members of candidate pairs, so that only their texts are fetched."""
    has_candidate = np.zeros(len(tile), bool)
    for row, candidates in _candidates(similarity, tile):
        has_candidate[row] = has_candidate[candidates] = True
    return tile.filter(has_candidate)


def _verify_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify candidates by exact Jaccard similarity, and return at most one link per member."""
    shingles = Shingles.of(TextBuffer.of(tile["text"]), similarity.shingle_words)
    sizes = shingles.sizes
    codes = np.split(shingles.codes, shingles.offsets[1:-1])
    last_row_by_code = np.full(len(shingles.codes), -1, np.int32)
    roots = np.arange(len(tile))
    for row, candidates in _candidates(similarity, tile):
        candidates = candidates[
            (roots[candidates] != roots[row]) & (sizes[candidates] > 0)
        ]
        if not len(candidates):
            continue
        last_row_by_code[codes[row]] = row
        is_shared = (
            last_row_by_code.take(np.concatenate([codes[i] for i in candidates])) == row
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        roots = union_find(roots, np.full(len(matches), row), matches)
    ids = tile["id"].to_numpy()
    return pa.table({"id": ids, "other": ids[roots]}).filter(ids != ids[roots])
