"""Helpers for joining spans back to their documents and removing them from the content."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import counts_to_offsets, merge_spans
from fleetlake.llm.frames import DOCUMENT_KEY, join_results, document_key

# Spans are zero-based, half-open intervals.
SPAN_SCHEMA = "doc_id long, version long, start long, end long"
SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's unmerged spans as ``removed_spans``, or null if it has none."""
    removed_spans = F.collect_set(F.struct("start", "end")).alias("removed_spans")
    return join_results(
        documents, spans.groupBy(*DOCUMENT_KEY).agg(removed_spans), document_key()
    )


def iter_merged_spans(span_lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the spans in each list and yield the resulting start and end offsets."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    for lo, hi in pairwise(
        counts_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    ):
        spans = starts[lo:hi], ends[lo:hi]
        yield merge_spans(*spans) if hi - lo > 1 else spans


def remove_byte_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given byte ranges from ``content``. Ranges must be sorted and non-overlapping."""
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(content)])
    return b"".join(content[start:end] for start, end in retained_ranges)
