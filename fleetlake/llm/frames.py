"""DataFrame utilities shared by the operators: Arrow batching, materialisation and row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.arrays import find_run_offsets
from fleetlake.sources.scratch import materialize, materialized

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Composite document key. The version is a hash of the text and distinguishes rows that share an id.
DOCUMENT_KEY = ["doc_id", "version"]

# Bytes of text per batch, sized so that the intermediate arrays fit in the CPU cache.
CACHE_BYTES = 1 << 18

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory and clean up their shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` like :func:`store`, and delete the files when the context exits."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            stored_rows = stack.enter_context(materialized(rows))
        yield stored_rows


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def partition_count(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Return the session's shuffle partition count, or more if a partition would exceed ``max_size``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total_size // max_size)
    )


def total(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column`` over all rows, or 0 if there are none."""
    return rows.agg(F.sum(column)).first()[0] or 0


def top_k_prefilter(rows: DataFrame, column: str, k: int) -> Column:
    """Build a filter that keeps the top ``k`` rows by a positive ``column``, and few others.

    Without it, every task would send its local top ``k`` rows to the task that merges them.
    """
    bucket = F.floor(4 * F.log2(column))
    cumulative_count = 0
    for min_bucket, count in sorted(
        rows.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count >= k:
            return bucket >= min_bucket
    return F.lit(True)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return the expressions that compute :data:`DOCUMENT_KEY` from a table of documents."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "version": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the key and text of documents with a non-null id."""
    key_columns = (expr.alias(name) for name, expr in document_key().items())
    return documents.select(*key_columns, text_or_empty().alias("text")).where(
        "doc_id IS NOT NULL"
    )


def join_results(
    rows: DataFrame, results: DataFrame, join_key: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results`` on ``join_key``; unmatched rows get nulls.

    Columns of ``rows`` with the same names are replaced.
    """
    result_columns = [name for name in results.columns if name not in join_key]
    input_columns = _with_positional_names(rows).columns
    keyed = rows.select("*", *join_key.values()).toDF(*input_columns, *join_key)
    joined = keyed.join(results, list(join_key), "left").select(
        *input_columns, *result_columns
    )
    return _drop_replaced_columns(joined, rows.columns, result_columns)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield column arrays matching the schema ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def with_batch_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    ddl: str,
    batch_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add the columns defined by ``ddl`` without a shuffle, replacing any with the same names.

    ``func`` receives one Arrow array per input. The first input must be text, and each batch
    contains about ``batch_bytes`` of it.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_columns(*arrays: pa.Array) -> pa.Array:
        input_batch = pa.record_batch({str(i): array for i, array in enumerate(arrays)})
        results = [pa.RecordBatch.from_pylist([], schema=arrow_schema)]
        for batch in split_batches([input_batch], batch_bytes, "0"):
            results.append(
                pa.RecordBatch.from_arrays(
                    list(func(*batch.columns)), schema=arrow_schema
                )
            )
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer cannot copy it into every filter on its result.
    batch_udf = F.arrow_udf(compute_columns, schema).asNondeterministic()
    computed = _with_positional_names(rows.select("*", batch_udf(*inputs)))
    *input_columns, struct_column = computed.columns
    return _drop_replaced_columns(
        computed.select(*input_columns, f"{struct_column}.*"),
        rows.columns,
        schema.names,
    )


def split_batches(
    batches: Batches, batch_bytes: int = CACHE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has about ``batch_bytes`` in ``column``."""
    row_overhead = 256
    for batch in batches:
        sizes = (
            pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy() + row_overhead
        )
        for start, end in pairwise(
            find_run_offsets((np.cumsum(sizes) - sizes) // batch_bytes)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by ``key``."""
    for batch in rebatch_by_key(batches, key):
        for start, end in pairwise(find_run_offsets(batch[key].to_numpy())):
            yield batch.slice(start, end - start)


def _with_positional_names(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))


def _drop_replaced_columns(
    rows: DataFrame, old_names: Sequence[str], new_names: Sequence[str]
) -> DataFrame:
    """Name the columns ``old_names`` then ``new_names``, dropping old ones that are replaced."""
    output_columns = [
        (i, name) for i, name in enumerate(old_names) if name.lower() not in new_names
    ]
    output_columns += enumerate(new_names, start=len(old_names))
    return _with_positional_names(rows).select(
        *(F.col(f"_{i}").alias(name) for i, name in output_columns)
    )
