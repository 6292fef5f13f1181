"""Find connected components of similar texts using hash buckets, bit sketches and exact comparison.

Two items are linked if they share a bucket, their sketches are close in Hamming distance and their
texts pass exact verification. Only the components are needed, so most pairs are never compared.

1. The members of each bucket are compared along a spanning tree, which is linear even when a third
   of all items share the bucket. This resolves nearly every bucket.
2. If a bucket still spans multiple components, its largest component is compared with the others,
   and the others with each other. This runs in tiles of bounded size, checks sketches first and
   skips pairs that are already connected. Tiles emit only links that merge components, never all
   matching pairs.

Near-duplicates collide in many buckets. Buckets whose largest components have the same minimum
member ID share tiles, so an item is shuffled to a tile once for all of those buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    coalesce_matrices,
    counts_to_row_indices,
    split_by_size,
    ranges,
    find_run_offsets,
    lists_to_matrix,
)
from fleetlake.llm.components import connected_components
from fleetlake.llm.exchange import pair_equal_keys
from fleetlake.llm.frames import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    store,
    stored,
    rebatch_by_key,
)
from fleetlake.operators.frames import splittable_join, union_by_name

# Approximate maximum text size of a chunk. A tile compares two chunks from each of its buckets.
_CHUNK_BYTES = 1 << 21
_TILE_BYTES = 1 << 26
_PAIRS_PER_BATCH = 1 << 18
_KEYS_PER_BATCH = 8
_TILE_ASSIGNMENT_SCHEMA = "tile long, side int, id long, buckets array<long>"
LINK_SCHEMA = "first long, second long"


class SimilarityMeasure(Protocol):
    """Defines how one kind of item is bucketed and compared."""

    n_buckets: int
    max_distance: int

    def buckets(self, items: pa.RecordBatch) -> np.ndarray:
        """Return a row of ``n_buckets`` int64 keys for each item."""

    def prepare(self, texts: pa.Array) -> Sequence[Any]:
        """Preprocess each text for :meth:`confirm`."""

    def may_link(
        self, texts: Sequence[Any], first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Prefilter pairs of prepared texts in bulk, rejecting only pairs :meth:`confirm` would."""

    def confirm(self, first: Any, second: Any) -> bool:
        """Return whether two prepared texts are similar."""


def find_similar_groups(
    items: DataFrame,
    add_texts: Callable[[DataFrame], DataFrame],
    likeness: SimilarityMeasure,
    chunk_items: int = 256,
) -> DataFrame:
    """Map each ``id`` connected to a smaller ID to the minimum connected ID, as ``component``.

    ``items`` is a materialized table with a unique ``id``, a ``sketch`` of 64-bit words and any
    columns needed for bucketing. ``add_texts`` adds the ``text`` column to a subset of those rows.
    """

    def iter_key_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            ids = np.repeat(batch["id"].to_numpy(), likeness.n_buckets)
            yield np.stack([likeness.buckets(batch).ravel(), ids])

    trees = pair_equal_keys(
        items.sortWithinPartitions("id"),
        iter_key_records,
        2 * likeness.n_buckets * items.count(),
        lambda later, earlier: (*later, earlier[1]),
        f"bucket long, {LINK_SCHEMA}",
    )
    trees = store(trees.filter("first != second"))
    members = trees.select("bucket", F.explode(F.array("first", "second")).alias("id"))
    candidates = store(
        add_texts(items.join(members.select("id").distinct(), "id", "left_semi"))
    )
    return groups_of_trees(trees, candidates, likeness, chunk_items)


def groups_of_trees(
    trees: DataFrame,
    items: DataFrame,
    likeness: SimilarityMeasure,
    chunk_items: int,
    turn_bytes: int | None = None,
) -> DataFrame:
    """Compute the result of :func:`find_similar_groups` from a spanning tree per ``bucket``.

    ``items`` must be materialized and include ``text``. If ``turn_bytes`` is set, replicated texts
    and sketches are shuffled in rounds of about that many bytes.
    """
    avg_sizes = items.agg(F.avg(F.octet_length("text")), F.avg(16 * F.size("sketch")))
    text_bytes, sketch_bytes = (size or 0 for size in avg_sizes.first())

    def apply_in_rounds(
        df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if turn_bytes is None:
            return transform(df)
        with stored(df) as stored_df:
            n_rounds = (
                1 + int(stored_df.count() * (text_bytes + sketch_bytes)) // turn_bytes
            )
            round_index = F.pmod(F.xxhash64(key), n_rounds)
            return union_by_name(
                store(transform(stored_df.filter(round_index == i)))
                for i in range(n_rounds)
            )

    pairs = trees.select("first", "second").distinct()
    components = connected_components(
        apply_in_rounds(pairs, "first", partial(_verify_tree_edges, items, likeness))
    )
    labelled = items.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    chunk_bytes = min(_CHUNK_BYTES, _TILE_BYTES // (2 * likeness.n_buckets))
    chunk_share = F.greatest(
        F.octet_length("text") / chunk_bytes, F.lit(1 / chunk_items)
    )
    sketches = store(
        labelled.withColumn("share", F.least(chunk_share, F.lit(1.0))).drop("text")
    )
    endpoints = trees.select(
        "bucket", F.explode(F.array("first", "second")).alias("id")
    )
    item_buckets = (
        endpoints.groupBy("id")
        .agg(F.collect_set("bucket").alias("buckets"))
        .join(sketches, "id")
    )
    members = item_buckets.select(
        "id", "component", "share", F.explode("buckets").alias("bucket")
    )

    def find_remaining_links(assignments: DataFrame) -> DataFrame:
        # A sketch-only prefilter is worthwhile only if it avoids shuffling much larger texts.
        if text_bytes > 4 * sketch_bytes:
            assignments = _map_tiles(
                assignments,
                sketches,
                partial(_filter_tile_assignments, likeness),
                _TILE_ASSIGNMENT_SCHEMA,
            )
        return _map_tiles(
            assignments, labelled, partial(_link_close_pairs, likeness), LINK_SCHEMA
        )

    return merge_components(
        components,
        apply_in_rounds(_assign_tiles(store(members)), "tile", find_remaining_links),
    )


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the ``components`` connected by ``links`` and return the updated labels."""
    merged = connected_components(links)
    joined = splittable_join(
        components, merged.toDF("component", "into"), ["component"], "left"
    )
    return joined.select(
        "id", F.coalesce("into", "component").alias("component")
    ).union(merged)


def link_pairs(
    likeness: SimilarityMeasure,
    texts: Sequence[Any],
    components: Sequence[int],
    first_rows: np.ndarray,
    second_rows: np.ndarray,
    parents: dict[int, int],
) -> None:
    """Prefilter row pairs, then merge the components of those whose prepared texts are similar."""
    is_candidate = likeness.may_link(texts, first_rows, second_rows)
    merge_pairs(
        likeness,
        texts,
        components,
        first_rows[is_candidate],
        second_rows[is_candidate],
        parents,
    )


def merge_pairs(
    likeness: SimilarityMeasure,
    texts: Sequence[Any],
    components: Sequence[int],
    first_rows: np.ndarray,
    second_rows: np.ndarray,
    parents: dict[int, int],
) -> None:
    """Merge like :func:`link_pairs`, but skip the prefilter, which is wasted on likely matches."""
    for first, second in zip(first_rows.tolist(), second_rows.tolist()):
        min_root, max_root = sorted(
            _find_root(parents, components[row]) for row in (first, second)
        )
        if min_root != max_root and likeness.confirm(texts[first], texts[second]):
            parents[max_root] = min_root


def find_group_roots(components: Sequence[int], parents: dict[int, int]) -> np.ndarray:
    """Return the current union-find root of each component."""
    return np.array(
        [_find_root(parents, component) for component in components], dtype=np.int64
    )


def _verify_tree_edges(
    items: DataFrame, likeness: SimilarityMeasure, edges: DataFrame
) -> DataFrame:
    def join_endpoint_values(pairs: DataFrame, column: str) -> DataFrame:
        for end in ("first", "second"):
            values = items.select(
                F.col("id").alias(end), F.col(column).alias(f"{end}_{column}")
            )
            pairs = splittable_join(pairs, values, [end], "inner")
        return pairs

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, column="first_text"):
            texts = (
                likeness.prepare(batch[name]) for name in ("first_text", "second_text")
            )
            matches = batch.filter(pa.array(map(likeness.confirm, *texts), pa.bool_()))
            yield matches["first"], matches["second"]

    sketch_xor = F.zip_with(
        "first_sketch", "second_sketch", lambda a, b: a.bitwiseXOR(b)
    )
    hamming_distance = F.aggregate(
        sketch_xor, F.lit(0), lambda acc, bits: acc + F.bit_count(bits)
    )
    with_sketches = join_endpoint_values(edges, "sketch")
    close_pairs = with_sketches.filter(
        hamming_distance <= likeness.max_distance
    ).select("first", "second")
    return map_batches(
        join_endpoint_values(close_pairs, "text"), verify_pairs, LINK_SCHEMA
    )


def _map_tiles(
    assignments: DataFrame, items: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Join ``items`` to their ``assignments``, partition by tile and apply ``func``."""
    assigned_items = splittable_join(assignments, items, ["id"], "inner")
    sorted_items = assigned_items.repartition("tile").sortWithinPartitions(
        "tile", "side", "id"
    )
    return map_batches(sorted_items, func, schema)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members of unresolved buckets to tiles, listing the ``buckets`` of each assignment.

    Chunks are numbered from 0. If a bucket's largest component is big enough, it gets dedicated
    chunks, which have negative numbers and are never compared with each other. A tile has sides 1
    and 2, or only side 0 when a chunk is compared with itself.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"),
        F.sum(F.col("share").cast("decimal(12, 9)")).alias("share"),
        F.min("id").alias("least"),
    )
    unresolved_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            F.sum("n").alias("n"),
            F.sum("share").alias("whole"),
            F.max(F.struct("share", "component", "least")).alias("largest"),
        )
        .filter("n > 2 AND whole > largest.share")
    )
    is_split = F.expr("whole > 1 AND largest.share > 0.5")
    # Round up to a power of two so a member gets the same chunk in buckets of similar size.
    rounded_chunks = F.pow(2, F.ceil(F.log2(F.ceil("largest.share"))))
    n_dedicated_chunks = F.when(is_split, rounded_chunks).otherwise(0).cast("long")
    dedicated_share = F.when(is_split, F.col("largest.share")).otherwise(0)
    n_mixed_chunks = F.ceil(F.col("whole") - dedicated_share).cast("long")
    is_dedicated = is_split & (F.col("component") == F.col("largest.component"))

    def hash_to_chunk(n_chunks: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n_chunks)

    chunk = F.when(is_dedicated, -1 - hash_to_chunk(n_dedicated_chunks)).otherwise(
        hash_to_chunk(n_mixed_chunks)
    )
    partner_chunks = F.sequence(
        F.when(is_dedicated, 0).otherwise(-n_dedicated_chunks), n_mixed_chunks - 1
    )
    chunk_pairs = splittable_join(
        members, unresolved_buckets, ["bucket"], "inner"
    ).select(
        "bucket",
        "id",
        "largest.least",
        chunk.alias("chunk"),
        F.explode(partner_chunks).alias("partner"),
    )
    tile = F.xxhash64(
        "least", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    side = F.expr(
        "CASE WHEN chunk = partner THEN 0 WHEN chunk < partner THEN 1 ELSE 2 END"
    )
    assignments = chunk_pairs.groupBy(tile.alias("tile"), side.alias("side"), "id")
    return assignments.agg(F.collect_list("bucket").alias("buckets"))


def _iter_candidate_pairs(
    assignments: pa.RecordBatch, keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row pairs from different components that share a bucket within a tile.

    Paired rows are on opposite sides, or both on side 0. Each batch has two rows of row indices
    and a third with the lowest index in ``keys`` of any bucket that produced the pair.
    """
    rows = counts_to_row_indices(assignments["buckets"].value_lengths().to_numpy())
    tiles, sides, components = (
        assignments[name].to_numpy()[rows] for name in ("tile", "side", "component")
    )
    memberships = np.stack(
        [tiles, assignments["buckets"].flatten().to_numpy(), sides, components, rows]
    )
    tiles, buckets, sides, components, rows = memberships[
        :, np.lexsort(memberships[::-1])
    ]
    bucket_offsets = find_run_offsets(tiles, buckets)
    segment_offsets = find_run_offsets(
        tiles, buckets, np.where(sides == 0, components, sides)
    )
    bucket_ends, candidate_starts = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (bucket_offsets, segment_offsets)
    )
    bucket_starts = bucket_offsets[:-1]
    counts = bucket_ends - candidate_starts
    key_indices = (keys[rows[bucket_starts]] == buckets[bucket_starts, None]).argmax(
        axis=1
    )
    key_indices = np.repeat(key_indices, np.diff(bucket_offsets))

    shape = len(assignments), *keys.shape
    row_order = np.argsort(rows)
    for indices in split_by_size(row_order, counts[row_order], _PAIRS_PER_BATCH):
        first = np.repeat(indices, counts[indices])
        second = ranges(candidate_starts[indices], counts[indices])
        pair_codes = np.ravel_multi_index(
            (rows[first], rows[second], key_indices[first]), shape
        )
        pair_codes = np.sort(pair_codes[components[first] != components[second]])
        yield np.stack(
            np.unravel_index(
                pair_codes[find_run_offsets(pair_codes // shape[-1])[:-1]], shape
            )
        )


def _iter_close_pairs(
    assignments: pa.RecordBatch, likeness: SimilarityMeasure
) -> Iterator[np.ndarray]:
    """Filter :func:`_iter_candidate_pairs` by sketch Hamming distance, closest first in each batch.

    A pair that shares multiple buckets is emitted only for the first of them.
    """
    sketch_words = np.ascontiguousarray(
        lists_to_matrix(assignments["sketch"]).view(np.uint64).T
    )
    keys = np.asfortranarray(likeness.buckets(assignments))
    for first, second, key_indices in _iter_candidate_pairs(assignments, keys):
        distances = np.zeros(len(first), dtype=np.int32)
        for word in sketch_words:
            distances += np.bitwise_count(word[first] ^ word[second])
        is_candidate = distances <= likeness.max_distance
        for start in range(0, keys.shape[1], _KEYS_PER_BATCH):
            active = np.flatnonzero(is_candidate & (key_indices > start))
            first_rows = first[active]
            second_rows = second[active]
            active_key_indices = key_indices[active]
            for key_index, column in enumerate(
                keys.T[start : start + _KEYS_PER_BATCH], start
            ):
                is_candidate[
                    active[
                        (column[first_rows] == column[second_rows])
                        & (active_key_indices > key_index)
                    ]
                ] = False
        close_indices = np.flatnonzero(is_candidate)
        close_indices = close_indices[
            np.argsort(distances[close_indices], kind="stable")
        ]
        yield np.stack([first[close_indices], second[close_indices]])


def _filter_tile_assignments(
    likeness: SimilarityMeasure, batches: Batches
) -> Iterator[Columns]:
    batch_size = 2048
    slices = (
        b.slice(offset, batch_size)
        for b in batches
        for offset in range(0, len(b), batch_size)
    )
    for assignments in rebatch_by_key(slices, "tile"):
        has_close_pair = np.zeros(len(assignments), dtype=bool)
        for pairs in _iter_close_pairs(assignments, likeness):
            has_close_pair[pairs] = True
        yield assignments.select(["tile", "side", "id", "buckets"]).filter(
            has_close_pair
        ).columns


def _link_close_pairs(
    likeness: SimilarityMeasure, batches: Batches
) -> Iterator[Columns]:
    for assignments in rebatch_by_key(split_batches(batches), "tile"):
        texts = likeness.prepare(assignments["text"])
        components = assignments["component"].to_pylist()
        parents: dict[int, int] = {}
        for pairs in coalesce_matrices(
            _iter_close_pairs(assignments, likeness), _PAIRS_PER_BATCH
        ):
            link_pairs(likeness, texts, components, *pairs, parents)
        yield list(parents), list(parents.values())


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.get(node)) is not None:
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
