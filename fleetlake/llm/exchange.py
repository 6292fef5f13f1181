"""Find duplicate keys among records too numerous to shuffle efficiently as individual Spark rows.

A record is a 64-bit key plus a few integers that identify its owner. Tasks pack their records into
one compressed block per partition, Spark shuffles the blocks, and each partition sorts its records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.arrays import (
    coalesce_matrices,
    mix64,
    find_duplicate_indices,
    find_run_offsets,
)
from fleetlake.llm.frames import Batches, Columns, map_batches, partition_count

PACKED_BLOCK_SCHEMA = "part int, width int, n_records int, content binary"

# Number of integers a task keeps in memory when packing and when sorting records, respectively.
_CELLS_PER_BATCH = 2_000_000
_CELLS_PER_PARTITION = 6_000_000
# Records are sorted by partition in chunks that fit in the CPU cache.
_SORTED_RECORDS = 1 << 14
_MIN_PIECE_RECORDS = 128


def pair_equal_keys(
    rows: DataFrame,
    make_records: Callable[[Batches], Iterable[np.ndarray]],
    n_cells: int,
    emit_pairs: Callable[[np.ndarray, np.ndarray], Columns],
    ddl: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Pair each record with another that has the same key and an equal or smaller owner, if any.

    ``make_records`` yields int64 matrices with one column per record: the key (a hash) followed by
    the owner. ``n_cells`` estimates their total size. ``emit_pairs`` receives the later and earlier
    records of the pairs as two such matrices and returns columns matching ``ddl``. Records are
    shuffled into ``n_partitions`` partitions, which defaults to :func:`partition_count_for_cells`.

    Every owner except a key's smallest is paired with a smaller one, so a linear number of pairs
    connects all owners of a key. Hot keys are salted: within a batch, only a key's smallest record
    goes to its hash partition, and the rest go to a salted partition with a copy of that record.

    ``rows`` must be sorted within partitions or read directly from files, so that a retried task
    produces the same blocks.
    """
    n_partitions = n_partitions or partition_count_for_cells(rows.sparkSession, n_cells)

    def pack_batches(batches: Batches) -> Iterator[Columns]:
        for records in coalesce_matrices(make_records(batches), _CELLS_PER_BATCH):
            yield pack_records(*_route_records(records, n_partitions))

    def pair_duplicates(records: np.ndarray) -> Columns:
        duplicate_idx, canonical_idx = _find_duplicates(records)
        return emit_pairs(records[:, duplicate_idx], records[:, canonical_idx])

    return shuffle_and_map_records(
        map_batches(rows, pack_batches, PACKED_BLOCK_SCHEMA),
        n_partitions,
        pair_duplicates,
        ddl,
    )


def partition_count_for_cells(spark: SparkSession, n_cells: int) -> int:
    """Return the number of shuffle partitions for records totalling ``n_cells`` integers."""
    return partition_count(spark, n_cells, _CELLS_PER_PARTITION)


def pack_records(records: np.ndarray, partition_ids: np.ndarray) -> Columns:
    """Pack records into one block per target partition, as :data:`PACKED_BLOCK_SCHEMA` columns."""
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    slices = defaultdict(list)
    records = np.ascontiguousarray(records)
    sizes = np.bincount(partition_ids)
    chunk_size = max(_SORTED_RECORDS, _MIN_PIECE_RECORDS * len(sizes))
    for offset in range(0, len(partition_ids), chunk_size):
        order = offset + np.argsort(
            partition_ids[offset : offset + chunk_size], kind="stable"
        )
        sorted_records = records.take(order, axis=1)
        targets = partition_ids[order]
        for start, end in pairwise(find_run_offsets(targets).tolist()):
            slices[targets.item(start)].append(sorted_records[:, start:end])
    non_empty = np.flatnonzero(sizes)
    payloads = [
        _serialise_records(np.concatenate(slices[partition], axis=1))
        for partition in non_empty.tolist()
    ]
    return non_empty, [len(records)] * len(payloads), sizes[non_empty], payloads


def shuffle_and_map_records(
    blocks: DataFrame,
    n_partitions: int,
    func: Callable[[np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    """Shuffle the blocks and map each partition's records to the schema ``ddl`` with ``func``."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        if partition_blocks := [
            block for batch in batches for block in batch.to_pylist()
        ]:
            yield func(_deserialise_records(partition_blocks))

    return map_batches(
        blocks.repartitionById(n_partitions, "part"), process_partition, ddl
    )


def _find_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each duplicate record and of its key's canonical (smallest) record."""
    indices = find_duplicate_indices(records[0])
    indices = indices[np.lexsort(records[::-1].take(indices, axis=1))]
    offsets = find_run_offsets(records[0][indices])
    canonical_idx = np.repeat(indices[offsets[:-1]], np.diff(offsets))
    return indices[indices != canonical_idx], canonical_idx[indices != canonical_idx]


def _route_records(
    records: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and their partition ids, salting duplicate keys.

    A copy of each duplicated key's canonical record is appended and routed with its duplicates.
    """
    duplicate_idx, canonical_idx = _find_duplicates(records)
    extended = np.concatenate([records, records[:, np.unique(canonical_idx)]], axis=1)
    salt = int(mix64(records[:, 0].astype(np.uint64)).sum() % n_partitions)
    partition_ids = extended[0] % n_partitions
    for salted_idx in (duplicate_idx, slice(records.shape[1], None)):
        partition_ids[salted_idx] = (partition_ids[salted_idx] + salt) % n_partitions
    return extended, partition_ids


def _serialise_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress the records, which shrinks owner ids to a byte or two."""
    planes = records.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)


def _deserialise_records(blocks: list[dict]) -> np.ndarray:
    width = blocks[0]["width"]
    records = np.empty(
        (width, sum(block["n_records"] for block in blocks), 8), dtype=np.uint8
    )
    start = 0
    while blocks:
        block = blocks.pop()
        end = start + block["n_records"]
        content = pa.decompress(
            block["content"], 8 * width * block["n_records"], "zstd"
        )
        planes = np.frombuffer(content, dtype=np.uint8).reshape(width, 8, -1)
        for byte in range(8):
            records[:, start:end, byte] = planes[:, byte]
        start = end
    return records.view(np.int64)[:, :, 0]
