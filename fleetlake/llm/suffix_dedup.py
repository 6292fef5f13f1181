"""Remove duplicate byte sequences using a distributed sparse suffix array.

1. Each window of the minimum length is represented by its minimizer: the suffix starting in the
   window whose prefix has the smallest hash. Equal windows select the same minimizer, and adjacent
   windows usually share one, so about one suffix in 150 covers all windows without missing any.
   Suffixes with a unique prefix cannot match and are dropped.
2. Suffixes are range-partitioned by their bytes using sampled splitters. Ties are broken by
   position, so the duplicates of one passage can spread over as many buckets as needed.
3. Each bucket uses multikey quicksort to sort its suffixes and their left contexts (the preceding
   bytes, reversed). The two longest common prefix (LCP) arrays identify equal windows exactly.
4. A window can have a duplicate in another bucket only if its part of the suffix is shared with the
   first or last suffix of its own bucket. These windows are compared across bucket boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    counts_to_row_indices,
    ranges,
    find_run_offsets,
    generate_salts,
    window_hashes,
)
from fleetlake.llm.exchange import pair_equal_keys
from fleetlake.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    Columns,
    with_batch_columns,
    select_keyed_texts,
    map_batches,
    partition_count,
    split_batches,
    store,
    total,
    text_or_empty,
)
from fleetlake.llm.spans import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    remove_byte_ranges,
    iter_merged_spans,
    with_spans,
)
from fleetlake.llm.string_sort import sort_strings
from fleetlake.llm.words import to_utf8_buffer

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 24


def remove_repeated_bytes(
    documents: DataFrame, *, min_bytes: int = 400, bucket_suffixes: int = 40_000
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_bytes`` bytes that occurs elsewhere.

    All occurrences are removed, including the first, within or across documents and whether or not
    they overlap. Matches are computed on the original input and never span a document boundary.
    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans, as UTF-8 byte offsets) and
    ``kept_bytes``, which is binary because a span may end inside a character.

    A null text has no bytes. Nothing is removed from rows with a null id, and duplicate rows count
    as separate occurrences. Each task sorts about ``bucket_suffixes`` suffixes at once; this
    setting does not affect the result.
    """
    if not 0 < min_bytes < 1 << (_POSITION_BITS - 1):
        raise ValueError("min_bytes must be positive and below 8 MiB")
    texts = select_keyed_texts(documents)
    suffixes = store(
        _extract_suffixes(texts, _find_candidate_suffixes(texts, min_bytes))
    )
    n_buckets = partition_count(
        documents.sparkSession, suffixes.count(), bucket_suffixes
    )
    bucket_results = store(
        map_batches(
            suffixes.repartitionByRange(
                n_buckets, "suffix", "doc_id", F.col("offsets")[0]
            ),
            partial(_compare_in_bucket, min_bytes),
            f"doc_id long, version long, spans {SPAN_ARRAY_TYPE}, "
            "edge_starts array<long>, digests binary",
        )
    )
    spans = bucket_results.select(*DOCUMENT_KEY, F.inline("spans"))
    spans = store(
        spans.unionByName(_compare_across_boundaries(bucket_results, min_bytes))
    )
    return with_batch_columns(
        with_spans(documents, spans),
        [text_or_empty().cast("binary"), F.col("removed_spans")],
        _remove_spans,
        f"n_bytes long, n_removed long, removed_spans {SPAN_ARRAY_TYPE}, kept_bytes binary",
    )


def _find_candidate_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the offset and covered byte range of each suffix with a non-unique prefix hash."""

    def build_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            key = [batch[name].to_numpy() for name in DOCUMENT_KEY]
            for hashes, rows, *positions in _choose_suffixes(
                *to_utf8_buffer(batch["text"]), min_bytes
            ):
                yield np.stack(
                    [
                        hashes.view(np.int64),
                        *(column[rows] for column in key),
                        *positions,
                    ]
                )

    return pair_equal_keys(
        texts.sortWithinPartitions(*DOCUMENT_KEY),
        build_records,
        18 * total(texts, F.octet_length("text")) // min_bytes,
        lambda later, earlier: np.concatenate([later[1:], earlier[1:]], axis=1),
        "doc_id long, version long, offset int, start int, end int",
    )


def _choose_suffixes(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the prefix hash, row index, offset and covered byte range of each minimizer suffix."""
    prefix_bytes = max(1, min_bytes // 4)
    n_candidates = min_bytes - prefix_bytes + 1
    byte_salts = generate_salts(256)
    text_starts = offsets[:-1]
    window_ends = offsets[1:] - min_bytes + 1
    for batch_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        batch_end = batch_start + _WINDOWS_PER_BATCH
        hashes = window_hashes(
            byte_salts.take(data[batch_start : batch_end + min_bytes - 1]), prefix_bytes
        )
        minimizers = (hashes << _POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, n_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        clipped_starts = text_starts.clip(batch_start, batch_end)
        counts = np.maximum(
            window_ends.clip(batch_start, batch_end) - clipped_starts, 0
        )
        windows = ranges(clipped_starts - batch_start, counts)
        rows = counts_to_row_indices(counts)
        bounds = find_run_offsets(minimizers[windows], rows)
        starts = windows[bounds[:-1]]
        ends = windows[bounds[1:] - 1]
        rows = rows[bounds[:-1]]
        positions = minimizers[starts].view(np.int64) & ((1 << _POSITION_BITS) - 1)
        shift = batch_start - text_starts[rows]
        yield hashes[
            positions
        ], rows, positions + shift, starts + shift, ends + shift + min_bytes


def _extract_suffixes(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each suffix and its reversed left context, truncated to the range its windows cover.

    Within a document, identical (suffix, context) pairs share one row to keep periodic text small.
    """

    def slice_texts(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            contents = batch["text"].cast(pa.large_binary()).to_pylist()
            rows = counts_to_row_indices(
                batch["places"].value_lengths().to_numpy()
            ).tolist()
            positions = (
                field.to_numpy().tolist()
                for field in batch["places"].flatten().flatten()
            )
            groups = defaultdict(list)
            for row, offset, start, end in zip(rows, *positions):
                content = contents[row]
                groups[row, content[offset:end], content[start:offset][::-1]].append(
                    offset
                )
            rows, suffixes, contexts = map(list, zip(*groups))
            key = (batch[name].take(rows) for name in DOCUMENT_KEY)
            yield *key, list(groups.values()), suffixes, contexts

    positions_agg = F.collect_set(F.struct("offset", "start", "end")).alias("places")
    return map_batches(
        texts.join(candidates.groupBy(*DOCUMENT_KEY).agg(positions_agg), DOCUMENT_KEY),
        slice_texts,
        "doc_id long, version long, offsets array<int>, suffix binary, before binary",
    )


def _compare_in_bucket(min_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Yield each suffix's duplicate spans within the bucket and digests of its boundary windows."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    suffixes, contexts, offsets = (
        bucket[c].to_pylist() for c in ("suffix", "before", "offsets")
    )
    n_occurrences = bucket["offsets"].value_lengths().to_numpy()
    min_lookback = np.full(len(bucket), min_bytes)
    max_lookback = np.full(len(bucket), -1)
    edge_starts = defaultdict(list)
    digests = defaultdict(bytearray)

    for lookback, rows, group_ids, at_boundary in _group_equal_windows(
        suffixes, contexts, min_bytes
    ):
        bounds = find_run_offsets(group_ids)
        sizes = np.diff(bounds)
        duplicate_rows = rows[np.repeat(sizes > 1, sizes) | (n_occurrences[rows] > 1)]
        min_lookback[duplicate_rows] = np.minimum(
            min_lookback[duplicate_rows], lookback
        )
        max_lookback[duplicate_rows] = lookback
        for row in rows[bounds[:-1][at_boundary[bounds[:-1]]]].tolist():
            window = (
                contexts[row][:lookback][::-1] + suffixes[row][: min_bytes - lookback]
            )
            edge_starts[row].append(offsets[row][0] - lookback)
            digests[row] += blake2b(window, digest_size=16).digest()

    # All windows of a suffix contain its first byte, so the duplicate windows form a single span.
    spans = {
        row: [
            (pos - max_lookback[row], pos - min_lookback[row] + min_bytes)
            for pos in offsets[row]
        ]
        for row in np.flatnonzero(max_lookback >= 0).tolist()
    }
    rows = sorted(spans.keys() | digests.keys())
    yield (
        *(bucket[name].take(rows) for name in DOCUMENT_KEY),
        [spans.get(row, []) for row in rows],
        [edge_starts[row] for row in rows],
        [bytes(digests[row]) for row in rows],
    )


def _group_equal_windows(
    suffixes: list[bytes], contexts: list[bytes], min_bytes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Group equal windows that start ``lookback`` bytes before their suffix, for each lookback.

    Yields ``lookback``, the rows that have such a window (sorted by group), their group ids, and a
    mask of the rows whose group may continue in an adjacent bucket.
    """
    order, suffix_lcp = sort_strings(suffixes)
    context_order, context_lcp = sort_strings(contexts)
    context_rank = np.argsort(context_order)[order]
    suffix_lengths = np.array([len(suffix) for suffix in suffixes])[order]
    context_lengths = np.array([len(context) for context in contexts])[order]
    for lookback in range(context_lengths.max() + 1):
        ranks = np.flatnonzero(
            (context_lengths >= lookback) & (suffix_lengths >= min_bytes - lookback)
        )
        suffix_groups = np.cumsum(suffix_lcp < min_bytes - lookback)
        context_groups = np.cumsum(context_lcp < lookback)
        group_ids = (
            suffix_groups[ranks] * (len(order) + 1)
            + context_groups[context_rank[ranks]]
        )
        group_order = np.argsort(group_ids, kind="stable")
        ranks = ranks[group_order]
        at_boundary = (suffix_groups[ranks] == suffix_groups[0]) | (
            suffix_groups[ranks] == suffix_groups[-1]
        )
        yield lookback, order[ranks], group_ids[group_order], at_boundary


def _compare_across_boundaries(bucket_results: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of boundary windows whose 128-bit digest also occurs in another bucket."""

    def build_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, column="digests"):
            digest_halves = (
                to_utf8_buffer(batch["digests"])[0].view(np.int64).reshape(-1, 2).T
            )
            rows = counts_to_row_indices(
                batch["edge_starts"].value_lengths().to_numpy()
            )
            key = (batch[name].to_numpy()[rows] for name in DOCUMENT_KEY)
            yield np.stack(
                [*digest_halves, *key, batch["edge_starts"].flatten().to_numpy()]
            )

    def build_spans(later: np.ndarray, earlier: np.ndarray) -> Columns:
        is_match = later[1] == earlier[1]
        windows = np.concatenate([later[2:, is_match], earlier[2:, is_match]], axis=1)
        doc_ids, versions, starts = windows[:, np.lexsort(windows[::-1])]
        bounds = find_run_offsets(doc_ids, versions, starts // min_bytes)
        first, last = bounds[:-1], bounds[1:] - 1
        return doc_ids[first], versions[first], starts[first], starts[last] + min_bytes

    boundary_windows = bucket_results.filter(F.size("edge_starts") > 0).drop("spans")
    n_cells = 5 * total(boundary_windows, F.size("edge_starts"))
    boundary_windows = boundary_windows.sortWithinPartitions(
        *DOCUMENT_KEY, "edge_starts"
    )
    return pair_equal_keys(
        boundary_windows, build_records, n_cells, build_spans, SPAN_SCHEMA
    )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> Columns:
    rows = []
    for content, (starts, ends) in zip(contents.to_pylist(), iter_merged_spans(spans)):
        kept_bytes = remove_byte_ranges(content, starts, ends)
        merged_spans = list(zip(starts.tolist(), ends.tolist()))
        rows.append(
            (len(content), len(content) - len(kept_bytes), merged_spans, kept_bytes)
        )
    return [list(column) for column in zip(*rows)]
