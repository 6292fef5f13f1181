"""Detect near-duplicate embeddings using an inverted file with product quantisation (IVF-PQ).

Each distinct vector is assigned to the inverted list of its nearest coarse centroid, with a compact
code for its residual, and probes enough of the nearest lists to reach the target recall. Within a
list, cosine similarities are estimated from the codes using lookup tables. An estimate's error is
bounded by the quantisation error stored with its code, so the filter never drops a true pair. The
remaining candidates are re-ranked by exact cosine similarity in double precision.

Lists are searched in tiles of bounded size, which spreads a skewed list over many tasks. Each tile
emits a link count per vector and a spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import matrix_to_lists, lists_to_matrix, unit
from fleetlake.llm.components import connected_components, local_components
from fleetlake.llm.frames import (
    Batches,
    Columns,
    join_results,
    iter_groups,
    map_batches,
    store,
)
from fleetlake.llm.quantiser import (
    CALIBRATION_PAIRS,
    SUBSPACE_DIMENSIONS,
    Quantiser,
    fit_quantiser,
    calibrate_probe_count,
)
from fleetlake.operators.frames import splittable_join

# Allows for rounding error in the single-precision estimates.
_TOLERANCE = 1e-4
_SAMPLE_ROWS_PER_LIST = 8


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    sample_values: int = 1 << 22,
    tile_vectors: int = 1024,
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum
    ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own id). Pairs
    below the threshold are never linked. Recall is about ``recall`` at the threshold and higher for
    more similar pairs. The quantiser is fitted on a sample of at most ``sample_values`` scalars,
    which bounds the broadcast size, and the probe count is calibrated on held-out rows; every row
    is indexed.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are rows without an id, whose ``component_id`` is null, or vectors of different lengths.
    Identical vectors are deduplicated before the search, and each duplicate row counts as a link.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding")
    join_key = {
        "id": F.when(vec_id.isNotNull() & _is_valid_vector(vector), F.xxhash64(vector))
    }
    rows = embeddings.select(
        join_key["id"].alias("id"), vec_id.alias("vec_id"), vector.alias("vector")
    )
    aggregates = F.first("vector").alias("vector"), F.min("vec_id").alias("least")
    distinct = store(
        rows.dropna(subset="id").groupBy("id").agg(*aggregates, F.count("*").alias("n"))
    )
    tile_links = store(
        _search_neighbours(distinct, min_cosine, recall, sample_values, tile_vectors)
    )

    degrees = tile_links.groupBy("id").agg(F.sum("n_links").alias("to_others"))
    linked = (
        distinct.drop("vector")
        .join(degrees, "id", "left")
        .join(connected_components(tile_links.select("id", "root")), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    component_ids = linked.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    labelled = splittable_join(linked, component_ids, ["component"], "inner").select(
        "id",
        (F.zeroifnull("to_others") + F.col("n") - 1).alias("n_links"),
        "component_id",
    )
    component_id = F.coalesce("component_id", vec_id)
    return join_results(embeddings, store(labelled), join_key).withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(vec_id),
        }
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _search_neighbours(
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_values: int,
    tile_vectors: int,
) -> DataFrame:
    """Return the link count and local component root of each linked vector in each tile."""
    n_vectors, max_dimensions = vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not n_vectors:
        return vectors.select(
            "id", F.col("n").alias("n_links"), F.col("id").alias("root")
        )
    width = math.ceil(max_dimensions / SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS
    n_available = n_vectors - min(CALIBRATION_PAIRS, n_vectors // 2)
    n_train = max(1, min(sample_values // width, n_available))
    sample = _normalise_vectors(
        _sample_vectors(vectors, n_vectors, n_train + CALIBRATION_PAIRS), width
    )
    train = sample[:n_train]
    held_out = sample[n_train:]
    n_lists = max(1, min(math.isqrt(n_vectors), len(train) // _SAMPLE_ROWS_PER_LIST))
    quantiser = fit_quantiser(train, n_lists, min_cosine)
    n_probes = calibrate_probe_count(quantiser, held_out, min_cosine, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(quantiser))

    indexed = map_batches(
        vectors,
        partial(_index, shared, n_probes),
        f"id long, n long, vector {vectors.schema['vector'].dataType.simpleString()}, "
        "lists array<int>, codes array<byte>, lost float",
    )
    tiled = (
        _assign_tiles(store(indexed), tile_vectors)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    search = partial(_search_tiles, shared, min_cosine)
    return map_batches(tiled, search, "id long, n_links long, root long")


def _sample_vectors(vectors: DataFrame, n_vectors: int, size: int) -> pa.Array:
    """Collect the ``size`` vectors with the smallest hashes, prefiltering to limit task output."""
    fraction = min(1.0, (1.2 * size + 100) / n_vectors)
    candidates = vectors.filter(F.col("id") / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy("id").limit(size).toArrow()["vector"].combine_chunks()


def _normalise_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return double-precision unit vectors, zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), width))
    padded[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return unit(padded / np.abs(padded).max(axis=1, keepdims=True))


def _index(shared: Broadcast, n_probes: int, batches: Batches) -> Iterator[Columns]:
    quantiser = Quantiser(*shared.value)
    for batch in batches:
        unit_vectors = _normalise_vectors(batch["vector"], quantiser.centres.shape[1])
        list_ids = quantiser.nearest_lists(unit_vectors, n_probes)
        codes, quantisation_errors = quantiser.encode(unit_vectors, list_ids[:, 0])
        encoded = (
            matrix_to_lists(list_ids),
            matrix_to_lists(codes.view(np.int8)),
            quantisation_errors,
        )
        yield batch["id"], batch["n"], batch["vector"], *encoded


def _assign_tiles(indexed: DataFrame, tile_vectors: int) -> DataFrame:
    """Split each list's members and queries into chunks, with a tile per member/query chunk pair."""
    members = indexed.withColumns({"list": F.col("lists")[0], "is_member": F.lit(True)})
    queries = indexed.withColumn("list", F.explode("lists")).withColumn(
        "is_member", F.lit(False)
    )
    combined = members.unionByName(queries)
    is_member = F.col("is_member")
    chunk_counts = combined.groupBy("list").agg(
        F.ceil(F.count_if(is_member) / tile_vectors).alias("of_members"),
        F.ceil(F.count_if(~is_member) / tile_vectors).alias("of_queries"),
    )

    def select_by_role(member_column: str, query_column: str) -> Column:
        return F.when(is_member, F.col(member_column)).otherwise(F.col(query_column))

    partner_chunks = F.sequence(
        F.lit(0), select_by_role("of_queries", "of_members") - 1
    )
    tile = F.xxhash64(
        "list", select_by_role("chunk", "partner"), select_by_role("partner", "chunk")
    )
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    return (
        combined.join(F.broadcast(chunk_counts.filter("of_members > 0")), "list")
        .withColumn("chunk", F.pmod("id", select_by_role("of_members", "of_queries")))
        .withColumn("partner", F.explode(partner_chunks))
        .select(tile.alias("tile"), *combined.columns)
    )


def _search_tiles(
    shared: Broadcast, min_cosine: float, batches: Batches
) -> Iterator[Columns]:
    quantiser = Quantiser(*shared.value)
    for tile in iter_groups(batches, "tile"):
        members = tile.filter(tile["is_member"])
        queries = tile.filter(pc.invert(tile["is_member"]))
        if len(members) and len(queries):
            yield _summarise_links(
                members,
                queries,
                *_find_similar_pairs(quantiser, members, queries, min_cosine),
            )


def _find_similar_pairs(
    quantiser: Quantiser,
    members: pa.RecordBatch,
    queries: pa.RecordBatch,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and query indices of similar pairs.

    A pair found in both directions is kept only where the query has the smaller id.
    """
    width = quantiser.centres.shape[1]
    query_vectors = _normalise_vectors(queries["vector"], width)
    codes = lists_to_matrix(members["codes"]).view(np.uint8)
    estimates = quantiser.estimate(codes, members["list"][0].as_py(), query_vectors)
    is_candidate = (
        estimates >= min_cosine - _TOLERANCE - members["lost"].to_numpy()[:, None]
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    cosines = (
        _normalise_vectors(members["vector"].take(rows), width)
        @ query_vectors[columns].T
    )
    member_idx, query_idx = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    member_idx = rows[member_idx]
    query_idx = columns[query_idx]

    query_list_ids = lists_to_matrix(queries["lists"])[query_idx, 0]
    is_mutual = np.zeros(len(member_idx), dtype=bool)
    for probed_list_ids in lists_to_matrix(members["lists"]).T:
        is_mutual |= probed_list_ids[member_idx] == query_list_ids
    member_ids = members["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    keep_mask = ~is_mutual | (query_ids[query_idx] < member_ids[member_idx])
    lengths = [side["vector"].value_lengths().to_numpy() for side in (members, queries)]
    keep_mask &= lengths[0][member_idx] == lengths[1][query_idx]
    return member_idx[keep_mask], query_idx[keep_mask]


def _summarise_links(
    members: pa.RecordBatch,
    queries: pa.RecordBatch,
    member_idx: np.ndarray,
    query_idx: np.ndarray,
) -> Columns:
    nodes = pa.concat_batches(
        [members.select(["id", "n"]), queries.select(["id", "n"])]
    )
    ids = nodes["id"].to_numpy()
    row_counts = nodes["n"].to_numpy()
    query_idx = query_idx + len(members)
    n_links = np.bincount(member_idx, row_counts[query_idx], len(ids))
    n_links += np.bincount(query_idx, row_counts[member_idx], len(ids))
    linked = np.flatnonzero(n_links)
    roots = local_components(len(ids), member_idx, query_idx)
    return ids[linked], n_links[linked].astype(np.int64), ids[roots[linked]]
