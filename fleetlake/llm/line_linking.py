"""Find connected components of similar short texts, such as lines, that are smaller than their keys.

Shuffling all bucket keys or all candidate texts at once would use many times the corpus size on
disk. Both shuffles therefore run in rounds, and each round releases its shuffle files before the
next starts. The number of rounds does not affect the result.

Hot buckets are resolved first, using the spanning trees and tiles of :mod:`fleetlake.llm.linking`.
The other buckets are sorted by length and split into *runs* wherever the length gap rules out a
link. Runs with the same minimum line ID overlap most, so they are grouped into a *tile*. Each text
is shuffled once per tile, regardless of how many candidates it has there, and the tile's task
compares the pairs within each run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import compress
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.arrays import split_by_size, ranges, find_run_offsets
from fleetlake.llm.exchange import pair_equal_keys
from fleetlake.llm.frames import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    store,
    stored,
    total,
    rebatch_by_key,
)
from fleetlake.llm.linking import (
    LINK_SCHEMA,
    SimilarityMeasure,
    find_group_roots,
    groups_of_trees,
    merge_components,
    link_pairs,
    merge_pairs,
)
from fleetlake.operators.frames import create_empty_df, splittable_join, union_by_name

# Prefix of the numbered columns that each hold one word of a sketch.
SKETCH_COLUMN_PREFIX = "sketch_"

_MAX_KEY_ROUNDS = 14
_MIN_KEYS_PER_TURN = 6_000_000
_MIN_BYTES_PER_TURN = 1 << 26
_COMPARED_BYTES = 1 << 22
_CHUNK_LETTERS = 1 << 18
_PAIRS_PER_BATCH = 1 << 19
_CROWDS_PER_CHUNK = 8
_KEYS_PER_MAP_TASK = 4_000_000
_KEYS_PER_REDUCE_TASK = 2_000_000
# Most near-duplicates, but few chance collisions, share an affix this long or this many runs.
_AFFIX_LENGTH = 12
_MANY_RUNS = 4
_GREEDY_MERGE_PASSES = 5


class LineSimilarity(SimilarityMeasure, Protocol):
    """A similarity measure where a text has at least ``min_percent`` of any match's length."""

    min_percent: int

    def buckets(
        self, items: pa.RecordBatch, key_indices: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return a row of int64 keys per item: all ``n_buckets``, or those at ``key_indices``."""

    def unread_columns(self, key_indices: Sequence[int]) -> list[str]:
        """Return the signature columns not needed to compute the keys at ``key_indices``."""


def similar_lines(
    lines: DataFrame, signatures: DataFrame, likeness: LineSimilarity, crowd: int = 256
) -> DataFrame:
    """Map each ``id`` connected to a smaller ID to the minimum connected ID, as ``component``.

    ``lines`` is a materialized table with a unique ``id``, its preprocessed ``text`` and that
    text's ``length``. ``signatures`` has ``id``, ``length``, ``sketch`` and any columns needed for
    bucketing. If the sketch is split into :data:`SKETCH_COLUMN_PREFIX` columns, each round reads
    only the words it needs. Buckets with more than ``crowd`` lines are treated as hot.
    """
    n_lines = lines.count()
    round_bytes = max(total(lines, "length"), _MIN_BYTES_PER_TURN)
    with ExitStack() as stack:
        with stored(signatures) as stored_signatures:
            trees = union_by_name(
                stack.enter_context(
                    stored(
                        _build_spanning_trees(
                            stored_signatures, n_lines, likeness, key_indices
                        )
                    )
                )
                for key_indices in _plan_key_rounds(n_lines, likeness.n_buckets)
            )
            edge_counts = trees.groupBy("bucket").count()
            hot_buckets = store(
                edge_counts.filter(F.col("count") >= crowd).select("bucket")
            )
            hot_trees = splittable_join(trees, hot_buckets, ["bucket"], "left_semi")
            hot_trees = hot_trees.selectExpr("bucket", "first", "second")
            ids = hot_trees.select(F.explode(F.array("first", "second")).alias("id"))
            ids = stack.enter_context(stored(ids.distinct()))
            sketches = _with_sketch_array(
                stored_signatures.join(ids, "id", "left_semi")
            )
            sketches = stack.enter_context(stored(sketches))

        components = create_empty_df(lines.sparkSession, "id long, component long")
        if not hot_buckets.isEmpty():
            with stored(sketches.join(lines.select("id", "text"), "id")) as candidates:
                chunk_lines = _CROWDS_PER_CHUNK * crowd
                components = store(
                    groups_of_trees(
                        hot_trees, candidates, likeness, chunk_lines, round_bytes
                    )
                )
        small_trees = splittable_join(trees, hot_buckets, ["bucket"], "left_anti")
        runs = store(
            _assign_tiles(
                _find_unresolved_runs(small_trees, components, likeness.min_percent)
            )
        )

    links = [create_empty_df(lines.sparkSession, LINK_SCHEMA)]
    for min_length, max_length, round_runs in _iter_text_rounds(runs, round_bytes):
        texts = lines.filter(F.col("length").between(min_length, max_length)).select(
            "id", "text"
        )
        links.append(store(_find_tile_links(round_runs, texts, components, likeness)))
    return merge_components(components, union_by_name(links))


def _plan_key_rounds(n_lines: int, n_buckets: int) -> list[np.ndarray]:
    """Return the indices of the bucket keys to shuffle in each round."""
    n_rounds = min(1 + n_lines * n_buckets // _MIN_KEYS_PER_TURN, _MAX_KEY_ROUNDS)
    return np.array_split(np.arange(n_buckets), n_rounds)


def _with_sketch_array(signed: DataFrame) -> DataFrame:
    sketch_cols = [
        name for name in signed.columns if name.startswith(SKETCH_COLUMN_PREFIX)
    ]
    return (
        signed.withColumn("sketch", F.array(*sketch_cols)).drop(*sketch_cols)
        if sketch_cols
        else signed
    )


def _build_spanning_trees(
    signed: DataFrame, n_lines: int, likeness: LineSimilarity, key_indices: np.ndarray
) -> DataFrame:
    """Build a spanning tree per bucket for the keys at ``key_indices``, including line lengths."""

    def iter_key_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            payload = (
                np.repeat(batch[name].to_numpy(), len(key_indices))
                for name in ("id", "length")
            )
            yield np.stack([likeness.buckets(batch, key_indices).ravel(), *payload])

    # One round covers too little of the corpus to justify the session's default task count.
    spark = signed.sparkSession
    n_keys = len(key_indices) * n_lines
    projected = signed.drop(*likeness.unread_columns(key_indices))
    return pair_equal_keys(
        projected.coalesce(_task_count(spark, n_keys, _KEYS_PER_MAP_TASK)),
        iter_key_records,
        3 * n_keys,
        lambda later, earlier: (*later, *earlier[1:]),
        "bucket long, first long, first_length long, second long, second_length long",
        _task_count(spark, n_keys, _KEYS_PER_REDUCE_TASK),
    ).filter("first != second")


def _task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the smallest multiple of the core count that keeps each task under ``per_task``."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * (1 + amount // (n_cores * per_task))


def _find_unresolved_runs(
    trees: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct runs that span multiple components, with ``members`` sorted by length.

    ``length`` is the length of the member with the minimum ID.
    """

    def split_into_runs(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket"):
            rows = np.stack([column.to_numpy() for column in batch.columns])
            rows = rows[:, np.lexsort(rows[::-1])]
            buckets, lengths, ids, component_ids = rows[:, find_run_offsets(*rows)[:-1]]
            gap_counts = np.cumsum(100 * np.roll(lengths, 1) < min_percent * lengths)
            offsets = find_run_offsets(buckets, gap_counts)
            starts, last_indices = offsets[:-1], offsets[1:] - 1
            is_min_id = ids == np.repeat(
                np.minimum.reduceat(ids, starts), np.diff(offsets)
            )
            low, high = (
                ufunc.reduceat(component_ids, starts)
                for ufunc in (np.minimum, np.maximum)
            )
            members = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            runs = lengths[is_min_id], lengths[starts], lengths[last_indices], members
            yield [column.take(np.flatnonzero(low < high)) for column in runs]

    endpoints = (
        F.struct(F.col(f"{end}_length").alias("length"), F.col(end).alias("id"))
        for end in ("first", "second")
    )
    bucket_members = splittable_join(
        trees.select("bucket", F.inline(F.array(*endpoints))),
        components,
        ["id"],
        "left",
    )
    bucket_members = bucket_members.select(
        "bucket", "length", "id", F.coalesce("component", "id").alias("component")
    )
    schema = "length long, shortest long, longest long, members array<long>"
    sorted_members = bucket_members.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(sorted_members, split_into_runs, schema).distinct()


def _assign_tiles(runs: DataFrame) -> DataFrame:
    """Assign each run a ``tile``, expanding oversized runs into one row per pair of chunks."""
    chunk_size = F.greatest(F.floor(_CHUNK_LETTERS / F.col("longest")), F.lit(1)).cast(
        "int"
    )
    last_chunk = F.greatest(F.ceil(F.size("members") / chunk_size) - 1, F.lit(1)).cast(
        "int"
    )
    chunks = (
        F.slice("members", F.col(chunk) * chunk_size + 1, chunk_size)
        for chunk in ("lower", "upper")
    )
    return (
        runs.withColumn("upper", F.explode(F.sequence(F.lit(1), last_chunk)))
        .withColumn("lower", F.explode(F.sequence(F.lit(0), F.col("upper") - 1)))
        .withColumn("tile", F.xxhash64(F.array_min("members"), "lower", "upper"))
        .select(
            "tile", "length", "shortest", "longest", F.concat(*chunks).alias("members")
        )
    )


def _iter_text_rounds(
    runs: DataFrame, round_bytes: int
) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield whole tiles in rounds of about ``round_bytes`` of text, each with its length range.

    Grouping tiles by length lets each round read only the lines in that range.
    """
    band = F.floor(8 * F.log2("length"))
    estimated_size = F.ceil(F.avg("longest")) * F.approx_count_distinct(
        F.xxhash64("tile", "id")
    )
    assignments = runs.withColumn("id", F.explode("members"))
    band_stats = assignments.groupBy(band.alias("band")).agg(
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        estimated_size.alias("size"),
    )
    band_groups: list[list[Row]] = []
    for row in sorted(band_stats.collect()):
        if (
            not band_groups
            or sum(stats.size for stats in band_groups[-1]) + row.size > round_bytes
        ):
            band_groups.append([])
        band_groups[-1].append(row)
    for band_group in band_groups:
        band_ids, min_lengths, max_lengths, sizes = zip(*band_group)
        band_runs = runs.filter(band.between(band_ids[0], band_ids[-1]))
        n_rounds = 1 + sum(sizes) // round_bytes
        for round_index in range(n_rounds):
            yield min(min_lengths), max(max_lengths), band_runs.filter(
                F.pmod("tile", n_rounds) == round_index
            )


def _find_tile_links(
    runs: DataFrame, texts: DataFrame, components: DataFrame, likeness: LineSimilarity
) -> DataFrame:
    """Find links between ``components`` by comparing ``texts`` that share a run.

    Components are joined before texts to avoid an extra shuffle of the text column.
    """
    runs = runs.select("tile", "length", "members")
    assignments = runs.select(
        "tile", "length", F.explode("members").alias("id")
    ).distinct()
    labelled = splittable_join(assignments, components, ["id"], "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    assigned_lines = splittable_join(labelled, texts, ["id"], "inner")
    tiles = assigned_lines.unionByName(runs, allowMissingColumns=True).repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("length", "tile")
    return map_batches(sorted_tiles, partial(_verify_candidates, likeness), LINK_SCHEMA)


def _verify_candidates(likeness: LineSimilarity, batches: Batches) -> Iterator[Columns]:
    """Verify candidate pairs within tiles and yield links. Each input row is a line or a run."""
    parents: dict[int, int] = {}
    for batch in _coalesce_tiles(batches):
        lines, runs = batch.filter(batch["id"].is_valid()), batch["members"].drop_null()
        ids, row_indices = np.unique(lines["id"].to_numpy(), return_index=True)
        lines = lines.select(["text", "component"]).take(row_indices)
        texts, components = (
            column.to_numpy(zero_copy_only=False).tolist() for column in lines.columns
        )
        lengths = pc.utf8_length(lines["text"]).to_numpy().astype(np.int64)
        affixes = _affix_codes(lines["text"])
        for pairs, n_runs in _iter_candidate_pairs(
            runs, ids, lengths, likeness.min_percent
        ):
            is_likely_match = (n_runs >= _MANY_RUNS) | (
                affixes[pairs[0]] == affixes[pairs[1]]
            ).any(axis=1)
            roots = _merge_greedily(
                likeness, texts, components, pairs[:, is_likely_match], parents
            )
            unresolved_pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            is_unresolved = (
                np.bincount(unresolved_pairs.ravel(), minlength=len(texts)) > 0
            )
            unresolved_columns = (
                list(compress(values, is_unresolved.tolist()))
                for values in (texts, components)
            )
            link_pairs(
                likeness,
                *unresolved_columns,
                *(np.cumsum(is_unresolved) - 1)[unresolved_pairs],
                parents,
            )
    yield list(parents), list(parents.values())


def _coalesce_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Combine whole tiles into large batches to amortize the cost of vectorized prefiltering."""
    buffer: list[pa.RecordBatch] = []
    for batch in rebatch_by_key(split_batches(batches, _COMPARED_BYTES), "tile"):
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= 2 * _COMPARED_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _affix_codes(texts: pa.Array) -> np.ndarray:
    """Dictionary-encode the prefix and suffix of each text, returning two codes per text."""
    affixes = (
        pc.utf8_slice_codeunits(texts, *span)
        for span in ((0, _AFFIX_LENGTH), (-_AFFIX_LENGTH,))
    )
    return np.stack(
        [affix.dictionary_encode().indices.to_numpy() for affix in affixes], axis=1
    )


def _merge_greedily(
    likeness: LineSimilarity,
    texts: list[str],
    components: list[int],
    pairs: np.ndarray,
    parents: dict[int, int],
) -> np.ndarray:
    """Merge components greedily and return each line's union-find root.

    In each pass, a component tests its first unresolved pair and continues only if that pair ends
    up connected. This connects near-duplicates with about one comparison each, which also resolves
    all their other pairs.
    """
    roots = find_group_roots(components, parents)
    for _ in range(_GREEDY_MERGE_PASSES):
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        _, first_indices, inverse = np.unique(
            roots[pairs[0]], return_index=True, return_inverse=True
        )
        tested_pairs = pairs[:, first_indices]
        merge_pairs(likeness, texts, components, *tested_pairs, parents)
        is_affected = np.isin(roots, roots[tested_pairs])
        roots[is_affected] = find_group_roots(roots[is_affected].tolist(), parents)
        pairs = pairs[:, np.equal(*roots[tested_pairs])[inverse]]
    return roots


def _iter_candidate_pairs(
    runs: pa.ListArray, ids: np.ndarray, lengths: np.ndarray, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that share a run and pass the length filter, as two rows of indices into ``ids``.

    Each batch includes the number of runs each pair shares and is sorted by that count, descending.
    """
    members = np.searchsorted(ids, runs.flatten().to_numpy())
    n_shorter = ranges(0, runs.value_lengths().to_numpy())
    line_order = np.argsort(members)
    for indices in split_by_size(line_order, n_shorter[line_order], _PAIRS_PER_BATCH):
        counts = n_shorter[indices]
        first = np.repeat(members[indices], counts)
        second = members[ranges(indices - counts, counts)]
        has_similar_length = 100 * lengths[second] >= min_percent * lengths[first]
        pair_codes, n_runs = np.unique(
            (first * len(ids) + second)[has_similar_length], return_counts=True
        )
        order = np.argsort(-n_runs, kind="stable")
        yield np.stack(np.divmod(pair_codes[order], len(ids))), n_runs[order]
