"""Detect benchmark contamination in documents using weighted word shingles.

1. Select each item's *anchors* (prefix filtering): take its highest-weight shingles until the rest
   cannot reach the threshold. Every match contains an anchor, even if truncated or edited.
2. Look up every document shingle in the anchor index.
3. For each document with an anchor, score all windows of that item's length exactly.

The items are broadcast and the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import find_run_offsets, window_hashes
from fleetlake.llm.frames import (
    Batches,
    Columns,
    with_batch_columns,
    map_batches,
    split_batches,
    store,
    total,
    text_or_empty,
)
from fleetlake.llm.words import split_normalised_words

_FILTER_SLOTS = 1 << 21
# Weights are integers so that rounding error in a sum cannot flip a match at the threshold.
_WEIGHT_SCALE = 1 << 40
_MATCHES_TYPE = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
    index_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``matches`` (the ``benchmark`` items found in each ``text``) and a ``contaminated`` flag.

    Matching ignores case and punctuation. Each match has the ``item_id``, the position of the best
    window in normalised words, and its similarity: the fraction of the item's shingle weight that
    the window contains. Shingles are weighted by inverse document frequency across items, so a
    prompt shared by many items contributes little. An item shorter than a shingle must appear in
    full. A window has as many words as the item, or covers the whole text if that is shorter.

    Items without words and null or empty documents never match. An item without an id is reported
    with a null id, and duplicate items count once. Ties between windows go to the earliest. A
    benchmark larger than ``index_bytes`` is broadcast in shards of about that size, with one pass
    over the documents per shard; shingle weights are computed over the whole benchmark.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_shards = max(1, math.ceil(total(items, F.octet_length("text") + 8) / index_bytes))
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    )
    n_items, doc_freqs = _count_document_frequencies(items, shingle_words)
    annotated = documents.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    for shard in range(n_shards):
        item_rows, freq_rows = (
            list(map(tuple, df.filter(F.col("shard") == shard).drop("shard").collect()))
            for df in (items, doc_freqs)
        )
        shard_broadcast = documents.sparkSession.sparkContext.broadcast(
            (item_rows, n_items, dict(freq_rows))
        )
        matcher = _BenchmarkMatcher(shard_broadcast, shingle_words, min_similarity)
        inputs = [text_or_empty(), F.col("matches")]
        annotated = store(annotated) if shard else annotated
        annotated = with_batch_columns(
            annotated, inputs, matcher.add_matches, f"matches {_MATCHES_TYPE}"
        )
    return annotated.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def _count_document_frequencies(
    items: DataFrame, shingle_words: int
) -> tuple[int, DataFrame]:
    """Return the number of items with words and the document frequency of each shard's shingles.

    Frequencies are counted across all shards. Shingles that occur in only one item are omitted.
    """

    def extract_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield batch["shard"], [
                list(shingles)
                for _, shingles in _iter_shingles(batch["text"], shingle_words)
            ]

    shingled = store(
        map_batches(items, extract_shingles, "shard long, shingles array<long>")
    )
    exploded = shingled.select("shard", F.explode("shingles").alias("shingle"))
    repeated = exploded.groupBy("shingle").count().filter("count > 1")
    doc_freqs = (
        exploded.distinct()
        .join(repeated, "shingle")
        .select("shard", "shingle", "count")
    )
    return shingled.filter(F.size("shingles") > 0).count(), store(doc_freqs)


def _iter_shingles(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[int, set[int]]]:
    """Yield the word count and the set of shingle hashes for each text."""
    words = split_normalised_words(texts)
    hashes = words.hashes()
    for start, end in pairwise(words.bounds.tolist()):
        width = max(1, min(shingle_words, end - start))
        yield end - start, set(
            window_hashes(hashes[start:end], width).view(np.int64).tolist()
        )


@dataclass(eq=False)
class _BenchmarkItem:
    """A benchmark item's word count and shingle weights."""

    item_id: int | None
    n_words: int
    weights: dict[int, int]

    def anchors(self, min_similarity: float) -> Iterator[int]:
        """Yield shingles by descending weight until the rest cannot reach ``min_similarity``."""
        remaining_weight = total_weight = sum(self.weights.values())
        for shingle in sorted(self.weights, key=self.weights.get, reverse=True):
            if remaining_weight / total_weight < min_similarity:
                return
            remaining_weight -= self.weights[shingle]
            yield shingle

    def best_stretch(
        self, positions: dict[int, list[int]], width: int
    ) -> tuple[float, int]:
        """Return the best window's similarity and word offset, given the shingle ``positions``."""
        hits = sorted(
            (pos, key)
            for key in self.weights.keys() & positions
            for pos in positions[key]
        )
        window_counts: Counter[int] = Counter()
        window_weight = left = best_weight = first_word = 0
        # Weight only increases where a shingle ends, so the earliest best window is among these.
        for position, entering in hits:
            start = max(position + width - self.n_words, 0)
            window_weight += 0 if window_counts[entering] else self.weights[entering]
            window_counts[entering] += 1
            while hits[left][0] < start:
                leaving = hits[left][1]
                window_counts[leaving] -= 1
                window_weight -= 0 if window_counts[leaving] else self.weights[leaving]
                left += 1
            if window_weight > best_weight:
                best_weight, first_word = window_weight, start
        return best_weight / sum(self.weights.values()), first_word


class _ShingleIndex:
    """Index of the shingles and anchors of items whose shingles have ``width`` words."""

    def __init__(
        self, items: list[_BenchmarkItem], width: int, min_similarity: float
    ) -> None:
        self.width = width
        self._shingles = np.unique(
            [shingle for item in items for shingle in item.weights]
        )
        self._filled = np.zeros(_FILTER_SLOTS, dtype=bool)
        self._filled[self._shingles & (_FILTER_SLOTS - 1)] = True
        self._anchored = defaultdict(list)
        for item in items:
            for shingle in item.anchors(min_similarity):
                self._anchored[shingle].append(item)

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _BenchmarkItem, dict[int, list[int]]]]:
        """Yield (row, item, shingle positions) for each text and item that share an anchor."""
        shingles = window_hashes(hashes, self.width).view(np.int64)
        hits = np.flatnonzero(self._filled.take(shingles & (_FILTER_SLOTS - 1)))
        indexed_shingles = self._shingles.take(
            self._shingles.searchsorted(shingles[hits]), mode="clip"
        )
        rows = offsets.searchsorted(hits, side="right") - 1
        is_match = (indexed_shingles == shingles[hits]) & (
            hits + self.width <= offsets[rows + 1]
        )
        hits, rows = hits[is_match], rows[is_match]
        for start, end in pairwise(find_run_offsets(rows)):
            row, row_hits, positions = (
                int(rows[start]),
                hits[start:end],
                defaultdict(list),
            )
            for shingle, position in zip(
                shingles[row_hits].tolist(), (row_hits - offsets[row]).tolist()
            ):
                positions[shingle].append(position)
            for item in {
                item
                for shingle in positions
                for item in self._anchored.get(shingle, ())
            }:
                yield row, item, positions


@dataclass
class _BenchmarkMatcher:
    """Matches documents against a broadcast shard of items, indexed lazily on the executors."""

    shard: Broadcast
    shingle_words: int
    min_similarity: float

    def _items(self) -> Iterator[_BenchmarkItem]:
        rows, n_items, doc_freqs = self.shard.value
        texts = pa.array([text for _, text in rows], pa.string())

        def idf_weight(shingle: int) -> int:
            return round(
                _WEIGHT_SCALE * math.log1p(n_items / doc_freqs.get(shingle, 1))
            )

        for (item_id, _), (n_words, shingles) in zip(
            rows, _iter_shingles(texts, self.shingle_words)
        ):
            if n_words:
                yield _BenchmarkItem(
                    item_id,
                    n_words,
                    {shingle: idf_weight(shingle) for shingle in shingles},
                )

    @cached_property
    def _indexes(self) -> list[_ShingleIndex]:
        by_width = defaultdict(list)
        for item in self._items():
            by_width[min(self.shingle_words, item.n_words)].append(item)
        return [
            _ShingleIndex(items, width, self.min_similarity)
            for width, items in by_width.items()
        ]

    def add_matches(self, texts: pa.Array, existing_matches: pa.Array) -> Columns:
        words = split_normalised_words(texts)
        hashes = words.hashes()
        lengths = words.counts.tolist()
        matches = existing_matches.to_pylist()
        for index in self._indexes:
            for row, item, positions in index.candidates(hashes, words.bounds):
                similarity, first_word = item.best_stretch(positions, index.width)
                if similarity >= self.min_similarity:
                    span = {
                        "first_word": first_word,
                        "n_words": min(item.n_words, lengths[row]),
                    }
                    matches[row].append(
                        {"item_id": item.item_id, **span, "similarity": similarity}
                    )
        return [matches]
