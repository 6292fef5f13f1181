"""Deduplicate word sequences by streaming documents through suffix automata.

The corpus is matched against itself. Streaming every document through the automaton of every shard
would take quadratic time, so a first pass selects the passages to match against each shard.

1. Candidate generation. Window fingerprints pair each document chunk with earlier chunks that may
   share text with it. Each pair is a route, and the earlier chunks form the reference set.
2. Sharding. The reference set is packed into shards of bounded size, each with one suffix
   automaton. The most queried chunks are broadcast, up to a fixed number of words, and their
   passages are matched map-side. The other shards are shuffled together with their passages, with
   each chunk replicated in proportion to its query load.
3. Matching. Matching statistics on the actual words give the maximal spans that occur earlier.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    merge_spans,
    mix64,
    counts_to_row_indices,
    ranges,
    find_run_offsets,
    window_hashes,
)
from fleetlake.llm.automaton import NO_MATCH, SuffixAutomaton, build_automaton
from fleetlake.llm.exchange import (
    PACKED_BLOCK_SCHEMA,
    pack_records,
    pair_equal_keys,
    partition_count_for_cells,
    shuffle_and_map_records,
)
from fleetlake.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    Columns,
    with_batch_columns,
    top_k_prefilter,
    iter_groups,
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
from fleetlake.llm.words import split_words, to_utf8_buffer
from fleetlake.operators.frames import splittable_join

# Documents are routed in chunks of this many windows so a long document cannot overflow a shard.
_WINDOWS_PER_CHUNK = 4096
_SOURCE_KEY = ["source_id", "source_piece"]
_BYTES_PER_WORD = 5


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 20,
    shard_words: int = 50_000,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document,
    so the first occurrence is kept. Words are compared without normalisation, and always against
    the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans, as word
    offsets) and ``kept_text``, which preserves the whitespace of the remaining text.

    A null text has no words and an empty ``kept_text``. Nothing is removed from rows with a null
    id, and rows with the same id and text do not count as earlier occurrences of each other. At
    most ``broadcast_words`` words are broadcast, at about 30 bytes each. Neither ``shard_words``
    nor ``broadcast_words`` affects the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(documents)
    routes = store(_find_candidate_ranges(texts, min_words))
    assignments = _assign_shards(routes, min_words, shard_words, broadcast_words)
    excerpts = store(_extract_excerpts(texts, assignments))
    broadcast_spans = _match_broadcast(excerpts.filter("shard < 0"), min_words)
    shuffled_spans = _match_shuffled(excerpts.filter("shard >= 0"), min_words)
    return with_batch_columns(
        with_spans(documents, store(broadcast_spans.unionByName(shuffled_spans))),
        [text_or_empty(), F.col("removed_spans")],
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {SPAN_ARRAY_TYPE}, kept_text string",
    )


def _find_candidate_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Pair each chunk with earlier chunks it may duplicate, with the word range on each side."""

    def hash_windows(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            counts = np.maximum(words.counts - min_words + 1, 0)
            keys = window_hashes(words.hashes(), min_words)[
                ranges(words.bounds[:-1], counts)
            ]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            yield np.stack([keys.view(np.int64), doc_ids, ranges(0, counts)])

    def build_routes(later: np.ndarray, earlier: np.ndarray) -> Columns:
        pairs = np.concatenate([later[1:], earlier[1:]])[
            :, (later != earlier).any(axis=0)
        ]
        doc_ids, starts, source_ids, source_starts = pairs
        route_key = (
            doc_ids,
            starts // _WINDOWS_PER_CHUNK,
            source_ids,
            source_starts // _WINDOWS_PER_CHUNK,
        )
        ends = starts + min_words, source_starts + min_words
        routes = _merge_candidate_ranges(
            np.stack([*route_key, starts, source_starts, *ends])
        )
        chunk_hashes = mix64(
            mix64(routes[0].view(np.uint64)) + routes[1].view(np.uint64)
        )
        return pack_records(routes, (chunk_hashes % n_partitions).view(np.int64))

    # A route's windows are spread across all partitions, so keep records packed until merged.
    n_cells = 3 * total(texts, F.octet_length("text")) // _BYTES_PER_WORD
    n_partitions = partition_count_for_cells(texts.sparkSession, n_cells)
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY)
    return shuffle_and_map_records(
        pair_equal_keys(
            sorted_texts, hash_windows, n_cells, build_routes, PACKED_BLOCK_SCHEMA
        ),
        n_partitions,
        _merge_candidate_ranges,
        "doc_id long, piece int, source_id long, source_piece int, "
        "start int, source_start int, end int, source_end int",
    )


def _merge_candidate_ranges(routes: np.ndarray) -> np.ndarray:
    """Merge the records of each chunk pair, taking the minimum starts and maximum ends."""
    keys, starts, ends = np.split(
        routes.take(np.lexsort(routes[3::-1]), axis=1), [4, 6]
    )
    offsets = find_run_offsets(*keys)[:-1]
    merged = np.minimum.reduceat(starts, offsets, axis=1), np.maximum.reduceat(
        ends, offsets, axis=1
    )
    return np.ascontiguousarray(np.concatenate([keys[:, offsets], *merged]))


def _assign_shards(
    routes: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Assign reference and query word ranges to shards. Broadcast shards have negative ids."""
    size = F.col("source_end") - F.col("source_start")
    sources = routes.groupBy(*_SOURCE_KEY).agg(
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
        F.sum(F.col("end") - F.col("start")).alias("demand"),
    )

    by_demand = [F.desc("demand"), *_SOURCE_KEY]
    max_chunks = broadcast_words // min_words
    hot_chunks = (
        sources.filter(top_k_prefilter(sources, "demand", max_chunks))
        .orderBy(*by_demand)
        .limit(max_chunks)
        .withColumn("filled", F.sum(size).over(Window.orderBy(*by_demand)))
        .filter(F.col("filled") <= broadcast_words)
        .select(
            *_SOURCE_KEY,
            (-F.ceil(F.col("filled") / shard_words)).alias("broadcast_shard"),
        )
    )
    n_replicas = F.when(
        F.isnull("broadcast_shard"), F.ceil(F.col("demand") / shard_words)
    ).otherwise(1)
    sources = sources.join(F.broadcast(hot_chunks), _SOURCE_KEY, "left")
    sources = store(sources.withColumn("copies", n_replicas))

    load = total(
        sources, F.greatest(size * F.col("copies"), F.floor(F.col("demand") / 4))
    )
    n_shards = partition_count(routes.sparkSession, load, shard_words)
    shard = F.coalesce(
        "broadcast_shard", F.pmod(F.xxhash64(*_SOURCE_KEY, "copy"), F.lit(n_shards))
    )
    reference_ranges = sources.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).select(
        F.col("source_id").alias("doc_id"),
        F.col("source_start").alias("start"),
        F.col("source_end").alias("end"),
        shard.alias("shard"),
        F.lit(True).alias("is_reference"),
    )
    query_ranges = (
        splittable_join(
            routes, sources.drop("source_start", "source_end"), _SOURCE_KEY, "inner"
        )
        .withColumn("copy", F.pmod(F.xxhash64("doc_id", "piece"), "copies"))
        .select(
            "doc_id",
            "start",
            "end",
            shard.alias("shard"),
            F.lit(False).alias("is_reference"),
        )
    )
    return reference_ranges.unionByName(query_ranges)


def _extract_excerpts(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Extract the text of each assigned range, reading each document only once."""

    def slice_texts(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            rows = counts_to_row_indices(batch["ranges"].value_lengths().to_numpy())
            shards, is_reference, starts, ends = batch["ranges"].flatten().flatten()
            first = words.bounds[rows] + starts.to_numpy()
            last = (
                np.minimum(words.bounds[rows] + ends.to_numpy(), words.bounds[rows + 1])
                - 1
            )
            excerpts = [
                words.data[words.starts[i] : words.ends[j]].tobytes() if i <= j else b""
                for i, j in zip(first, last)
            ]
            key = (batch[name].take(rows) for name in DOCUMENT_KEY)
            yield shards, is_reference, *key, starts, excerpts

    ranges_agg = F.collect_set(F.struct("shard", "is_reference", "start", "end")).alias(
        "ranges"
    )
    return map_batches(
        texts.join(
            assignments.groupBy("doc_id").agg(ranges_agg), "doc_id"
        ).dropDuplicates(DOCUMENT_KEY),
        slice_texts,
        "shard long, is_reference boolean, doc_id long, version long, start int, words binary",
    )


class _Shard(NamedTuple):
    """A shard's suffix automaton, with the document id and position of each indexed word."""

    automaton: SuffixAutomaton
    doc_ids: np.ndarray
    places: np.ndarray

    def repeated_spans(self, passages: pa.RecordBatch, min_words: int) -> Columns:
        """Return the maximal spans of each passage with an earlier occurrence in this shard."""
        matches = []
        names = [*DOCUMENT_KEY, "start", "words"]
        for doc_id, version, start, words in zip(
            *(passages[name].to_pylist() for name in names)
        ):
            hits = np.array(
                self.automaton.first_occurrences(words.split(), min_words), dtype=int
            )
            positions = start + np.flatnonzero(hits != NO_MATCH)
            hits = hits[hits != NO_MATCH]
            source_ids = self.doc_ids[hits]
            is_earlier = (source_ids < doc_id) | (
                (source_ids == doc_id) & (self.places[hits] < positions)
            )
            ends = positions[is_earlier] + 1
            spans = zip(*merge_spans(ends - min_words, ends))
            matches += [(doc_id, version, *span) for span in spans]
        return np.array(matches, dtype=np.int64).reshape(-1, 4).T


def _build_shard(reference: pa.RecordBatch) -> _Shard:
    """Index the excerpts in corpus order, ending each with a sentinel that matches no word."""
    reference = reference.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    excerpts = [[*words.split(), None] for words in reference["words"].to_pylist()]
    counts = np.array([len(excerpt) for excerpt in excerpts], dtype=int)
    return _Shard(
        build_automaton(word for excerpt in excerpts for word in excerpt),
        np.repeat(reference["doc_id"].to_numpy(), counts),
        ranges(reference["start"].to_numpy(), counts).astype(np.int32),
    )


def _match_broadcast(excerpts: DataFrame, min_words: int) -> DataFrame:
    def build_shards(batches: Batches) -> Iterator[Columns]:
        for reference in iter_groups(batches, "shard"):
            automaton, *locations = _build_shard(reference)
            yield reference["shard"][:1], [pickle.dumps((tuple(automaton), *locations))]

    reference = (
        excerpts.filter("is_reference")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    pickled_shards = map_batches(
        reference, build_shards, "shard long, content binary"
    ).collect()
    automata = excerpts.sparkSession.sparkContext.broadcast(dict(pickled_shards))

    def match_passages(batches: Batches) -> Iterator[Columns]:
        cached_id = shard = None
        for batch in batches:
            for passages in iter_groups([batch], "shard"):
                if (shard_id := passages["shard"][0].as_py()) != cached_id:
                    tables, *locations = pickle.loads(automata.value[shard_id])
                    cached_id = shard_id
                    shard = _Shard(SuffixAutomaton(*tables), *locations)
                yield shard.repeated_spans(passages, min_words)

    passages = excerpts.filter("NOT is_reference").sortWithinPartitions("shard")
    return map_batches(passages, match_passages, SPAN_SCHEMA)


def _match_shuffled(excerpts: DataFrame, min_words: int) -> DataFrame:
    def build_and_match(batches: Batches) -> Iterator[Columns]:
        for rows in iter_groups(batches, "shard"):
            shard = _build_shard(rows.filter(rows["is_reference"]))
            yield shard.repeated_spans(
                rows.filter(pc.invert(rows["is_reference"])), min_words
            )

    by_shard = excerpts.repartition("shard").sortWithinPartitions("shard")
    return map_batches(by_shard, build_and_match, SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove each span along with its trailing whitespace."""
    words, (data, offsets) = split_words(texts), to_utf8_buffer(texts)
    n_removed, merged_spans, kept_texts = [], [], []
    for row, (starts, ends) in enumerate(iter_merged_spans(spans)):
        content = data[offsets[row] : offsets[row + 1]].tobytes()
        merged_spans.append(list(zip(starts.tolist(), ends.tolist())))
        n_removed.append(sum(end - start for start, end in merged_spans[-1]))
        if len(starts):
            word_starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]] - offsets[row]
            )
            byte_offsets = np.append(word_starts, len(content))
            content = remove_byte_ranges(
                content, byte_offsets[starts], byte_offsets[ends]
            )
        kept_texts.append(content)
    return words.counts, n_removed, merged_spans, kept_texts
