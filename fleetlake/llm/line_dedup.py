"""Exact and fuzzy line deduplication across a corpus.

Lines are normalised to remove case and punctuation, then exact duplicates are merged. Each distinct
line gets a SimHash of its words, which is split into blocks. By the pigeonhole principle, two
fingerprints within Hamming distance ``radius`` differ in at most ``radius`` blocks, so every
combination of ``blocks - radius`` blocks is used as a join key. Candidate pairs are verified by
edit similarity, and the first occurrence in each connected component is kept.

Changing one word can flip many bits of a short line's SimHash, so the same principle is applied to
the line itself. Its *outline* splits the words into eight segments and hashes each, and every
combination of seven is a join key. A segment is omitted only if it fits entirely within the edit
budget, so lines sharing such a key are matches, and templates with a long variable part do not
cause bucket skew.

Neither key tolerates scattered edits or an inserted word, so a line's *sketch* also includes
MinHash values of its byte n-grams, which an edit affects only locally. Triples of these values are
used as additional join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    counts_to_offsets,
    mix64,
    counts_to_row_indices,
    ranges,
    row_hashes,
    row_sums,
    find_run_offsets,
    generate_salts,
    take_dense_ranges,
    matrix_to_lists,
    lists_to_matrix,
)
from fleetlake.llm.edit_distance import prefilter_pairs, within_distance
from fleetlake.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    Columns,
    join_results,
    document_key,
    select_keyed_texts,
    map_batches,
    split_batches,
    store,
    stored,
    text_or_empty,
)
from fleetlake.llm.line_linking import SKETCH_COLUMN_PREFIX, similar_lines
from fleetlake.llm.words import Words, split_normalised_words
from fleetlake.operators.frames import splittable_join

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_OUTLINE_PARTS = 8
# With fewer words, the remaining segments have too few bits to distinguish unrelated lines.
_OUTLINE_MIN_WORDS = 4
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_BYTE_LIMIT = 255
_LONGEST_GRAM = 8
_GRAM_SAMPLES = 128
_SAMPLE_BITS = 16
# Sized so that a chunk of n-gram hashes and their products fits in the CPU cache.
_GRAMS_AT_ONCE = 1 << 15
# These offsets have distinct pairwise differences, so two triples share at most one MinHash value.
_TRIPLE = (0, 1, 3)


@dataclass(frozen=True)
class FuzzyDedupSettings:
    """The edit similarity threshold and the fingerprint parameters for candidate generation.

    Every pair within Hamming distance ``radius`` is a candidate, as is any other pair that shares a
    key. A SimHash key has ``bits * (blocks - radius) / blocks`` bits, 32 by default; increase
    ``bits`` for corpora with billions of distinct lines.

    Candidate generation is probabilistic, but verification is exact. At 80 percent, nearly all
    pairs that differ by substituted, inserted or deleted words are found. Pairs with typos in most
    words (more than about one character in ten) share few n-grams and are often missed.
    """

    min_percent: int = 80
    bits: int = 128
    blocks: int = 8
    radius: int = 6

    def __post_init__(self) -> None:
        if self.bits % 64 or self.bits / self.blocks not in (8, 16, 32, 64):
            raise ValueError(
                "bits must be a multiple of 64, in blocks of 8, 16, 32 or 64"
            )
        if not 0 <= self.radius < self.blocks:
            raise ValueError("there must be more blocks than the radius")

    @property
    def n_buckets(self) -> int:
        """The number of bucket keys per line."""
        return math.comb(self.blocks, self.radius) + _OUTLINE_PARTS + _GRAM_SAMPLES

    @property
    def sketch_columns(self) -> list[str]:
        """The sketch's column names, one per 64-bit word."""
        n_columns = (self.bits + _GRAM_SAMPLES * _SAMPLE_BITS) // 64
        return [f"{SKETCH_COLUMN_PREFIX}{i}" for i in range(n_columns)]

    @property
    def max_distance(self) -> int:
        """The expected sketch distance if all allowed edits are random single-character edits."""
        intact_fraction = (self.min_percent / 100) ** _LONGEST_GRAM
        # Sketches are noisy, so let half the MinHash values differ even at a strict threshold.
        jaccard = min(intact_fraction / (2 - intact_fraction), 0.5)
        return math.ceil((self.bits + _GRAM_SAMPLES * _SAMPLE_BITS * (1 - jaccard)) / 2)

    def sketches(self, words: Words, word_hashes: np.ndarray) -> np.ndarray:
        """Concatenate the SimHash and n-gram MinHash values of each line that contains words."""
        simhashes = self.fingerprints(word_hashes, words.counts[words.counts > 0])
        return np.hstack([simhashes, _ngram_minhashes(words).view(np.int64)])

    def fingerprints(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the SimHash of each line's distinct words, given the per-line ``word_counts``."""
        line_word_keys = np.sort(
            (counts_to_row_indices(word_counts).view(np.uint64) << 32)
            | (word_hashes >> 32)
        )
        line_word_keys = line_word_keys[find_run_offsets(line_word_keys)[:-1]]
        line_offsets = find_run_offsets(line_word_keys >> 32)
        n_distinct = np.diff(line_offsets)
        # Count eight bit positions at once, one per byte of the sum, in chunks to avoid overflow.
        n_chunks = -(-n_distinct // _BYTE_LIMIT)
        chunk_starts = np.repeat(line_offsets[:-1], n_chunks) + _BYTE_LIMIT * ranges(
            0, n_chunks
        )
        simhashes = np.zeros((len(n_distinct), self.bits // 64), dtype=np.uint64)
        for column, salt in zip(simhashes.T, generate_salts(self.bits // 64)):
            features = mix64((line_word_keys << 32) + salt)
            for bit in range(8):
                sums = np.add.reduceat(
                    (features >> bit) & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts
                )
                bit_counts = sums.view(np.uint8).reshape(-1, 8)
                bit_counts = np.add.reduceat(
                    bit_counts, counts_to_offsets(n_chunks)[:-1], dtype=np.int64
                )
                # Alternate tie-breaking between 0 and 1 to keep the bits balanced.
                column |= (2 * bit_counts + bit % 2 > n_distinct[:, None]).view(
                    np.uint64
                ).ravel() << bit
        return simhashes.view(np.int64)

    def outlines(self, words: Words, word_hashes: np.ndarray) -> np.ndarray:
        """Return a 16-bit hash per line segment, with the low bit set if it can be omitted."""
        counts = words.counts[:, None]
        line_starts = words.bounds[:-1, None]
        offsets = np.append(
            line_starts + counts * np.arange(_OUTLINE_PARTS) // _OUTLINE_PARTS,
            len(word_hashes),
        )
        lengths = np.diff(
            counts_to_offsets(words.ends - words.starts + 1)[offsets]
        ).reshape(len(counts), -1)
        max_edits = (
            (lengths.sum(axis=1, keepdims=True) - 1) * (100 - self.min_percent) // 100
        )
        can_omit = (
            (lengths > 0) & (lengths - 1 <= max_edits) & (counts >= _OUTLINE_MIN_WORDS)
        )
        segment_hashes = (
            row_hashes(word_hashes, offsets).astype(np.uint16).reshape(lengths.shape)
        )
        return (segment_hashes << 1 | can_omit).view(np.int64)

    def buckets(
        self, batch: pa.RecordBatch, key_idx: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return each line's SimHash, outline and n-gram keys, or those at sorted ``key_idx``."""
        key_idx = np.arange(self.n_buckets) if key_idx is None else np.asarray(key_idx)
        simhashes, minhashes = np.hsplit(self._sketches_of(batch), [self.bits // 64])
        simhash_idx, outline_idx, ngram_idx = self._by_kind(key_idx)
        keys = []
        if len(simhash_idx):
            keys.append(self.block_keys(simhashes)[:, simhash_idx])
        if len(outline_idx):
            keys.append(_outline_keys(batch)[:, outline_idx])
        if len(ngram_idx) and minhashes.size:
            keys.append(_ngram_keys(minhashes.view(np.uint16), ngram_idx))
        return np.hstack(keys)

    def unread_columns(self, key_idx: Sequence[int]) -> list[str]:
        """Return the signature columns not needed to compute the keys at sorted ``key_idx``."""
        simhash_idx, outline_idx, ngram_idx = self._by_kind(np.asarray(key_idx))
        is_required = np.zeros(len(self.sketch_columns) + 1, dtype=bool)
        is_required[: self.bits // 64], is_required[-1] = (
            len(simhash_idx) > 0,
            len(outline_idx) > 0,
        )
        is_required[(self.bits + _triple_indices(ngram_idx) * _SAMPLE_BITS) // 64] = (
            True
        )
        return [
            name
            for name, required in zip([*self.sketch_columns, "outline"], is_required)
            if not required
        ]

    def block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one bucket key per combination of ``blocks - radius`` SimHash blocks."""
        blocks = fingerprints.view(f"u{self.bits // self.blocks // 8}")
        hashes = mix64(blocks + generate_salts(self.blocks))
        subsets = np.array(
            list(combinations(range(self.blocks), self.blocks - self.radius))
        )
        return sum(hashes[:, block_idx] for block_idx in subsets.T).view(np.int64)

    def prepare(self, texts: pa.Array) -> list[str]:
        """Return the normalised text of each line."""
        return (
            _join_words(split_normalised_words(texts))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def may_link(
        self, texts: list[str], left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is False for pairs whose prefixes alone exceed the edit budget."""
        return prefilter_pairs(texts, left_idx, right_idx, 100 - self.min_percent)

    def confirm(self, left: str, right: str) -> bool:
        """Return whether edit similarity, relative to the longer line, reaches ``min_percent``."""
        max_length = max(len(left), len(right))
        return within_distance(
            left, right, max_length * (100 - self.min_percent) // 100
        )

    def _by_kind(
        self, key_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ``key_idx`` into SimHash, outline and n-gram key indices, each zero-based."""
        starts = self.n_buckets - _GRAM_SAMPLES - np.array([_OUTLINE_PARTS, 0])
        simhash_idx, outline_idx, ngram_idx = np.split(
            key_idx, np.searchsorted(key_idx, starts)
        )
        return simhash_idx, outline_idx - starts[0], ngram_idx - starts[1]

    def _sketches_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the sketches as a matrix, filling any missing sketch columns with zeros."""
        if "sketch" in (column_names := batch.column_names):
            return lists_to_matrix(batch["sketch"])
        sketches = np.zeros((len(batch), len(self.sketch_columns)), dtype=np.int64)
        for column, name in zip(sketches.T, self.sketch_columns):
            if name in column_names:
                column[:] = batch[name].to_numpy()
        return sketches


def remove_repeated_lines(
    documents: DataFrame, settings: FuzzyDedupSettings = FuzzyDedupSettings()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence by ``doc_id`` and line number.

    Adds ``n_lines``, ``removed_lines`` (zero-based line numbers), ``n_removed`` and ``kept_text``,
    which contains the remaining lines unchanged. Text is split on line feeds.

    Lines without words, such as blank lines and horizontal rules, are always kept. Null or empty
    text has zero lines and an empty ``kept_text``. Rows with a null ID keep all their lines, and
    rows with the same ID and text count as a single occurrence.
    """
    with stored(_normalise_lines(select_keyed_texts(documents))) as lines:
        first_occurrence = F.min(F.struct(*_LINE_KEY, "text")).alias("first")
        distinct_lines = lines.groupBy("line").agg(
            first_occurrence, F.count("*").alias("n")
        )
        # Every bucket key carries an ID, and sequential IDs compress much better than hashes.
        extra_columns = {
            "id": F.monotonically_increasing_id(),
            "length": F.length("text").cast("long"),
        }
        distinct_lines = store(
            distinct_lines.select("line", "n", "first.*").withColumns(extra_columns)
        )
        occurrences = store(lines.drop("text"))

    components = store(
        similar_lines(
            distinct_lines, _compute_signatures(distinct_lines, settings), settings
        )
    )
    removed_lines = (
        splittable_join(
            occurrences,
            _find_canonical_lines(distinct_lines, components),
            ["line"],
            "inner",
        )
        .filter(F.struct(*_LINE_KEY) != F.col("keeper"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    return _remove_lines(join_results(documents, store(removed_lines), document_key()))


def _ngram_minhashes(words: Words) -> np.ndarray:
    """Compute 16-bit MinHash values over the byte n-grams of each line that contains words.

    Longer lines use longer n-grams, since unrelated lines would otherwise share too many. The two
    halves of the signature switch n-gram size at different line lengths, so similar lines use the
    same size in at least one half.
    """
    word_lengths = words.ends - words.starts + 1
    data, word_offsets = _normalised_bytes(words)
    data = np.insert(
        data, word_offsets[1:][np.diff(word_offsets) < word_lengths], ord(" ")
    )
    padded = np.pad(data, (0, _LONGEST_GRAM))
    windows = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    line_lengths = row_sums(word_lengths, words.bounds)[words.counts > 0]
    line_offsets = counts_to_offsets(line_lengths)
    bit_lengths = np.frexp(line_lengths)[1]
    multipliers = (
        generate_salts(_GRAM_SAMPLES, seed=2).astype(np.uint32).reshape(2, -1) | 1
    )

    minhashes = np.empty((*multipliers.shape, len(line_lengths)), dtype=np.uint32)
    for start, end in pairwise(find_run_offsets(line_offsets[:-1] // _GRAMS_AT_ONCE)):
        chunk = slice(start, end)
        chunk_windows = windows[line_offsets[start] : line_offsets[end]].copy()
        for half in range(2):
            ngram_sizes = np.minimum(
                bit_lengths[chunk] - (bit_lengths[chunk] + half) % 2, _LONGEST_GRAM
            )
            ngram_counts = line_lengths[chunk] - ngram_sizes + 1
            excess_bits = np.repeat(
                (64 - 8 * ngram_sizes).astype(np.uint64), line_lengths[chunk]
            )
            hashes = mix64(chunk_windows << excess_bits).astype(np.uint32)
            hashes = take_dense_ranges(
                hashes, line_offsets[chunk] - line_offsets[start], ngram_counts
            )
            products = np.empty_like(hashes)
            line_starts = counts_to_offsets(ngram_counts)[:-1]
            for multiplier, minima in zip(multipliers[half], minhashes[half, :, chunk]):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=products),
                    line_starts,
                    out=minima,
                )
    return minhashes.reshape(_GRAM_SAMPLES, -1).T.astype(np.uint16, order="C")


def _triple_indices(key_idx: np.ndarray) -> np.ndarray:
    """Return a column per key: its MinHash index and two others from the same signature half."""
    half_size = _GRAM_SAMPLES // 2
    return (
        key_idx
        - key_idx % half_size
        + (key_idx - np.array(_TRIPLE)[:, None]) % half_size
    )


def _ngram_keys(minhashes: np.ndarray, key_idx: np.ndarray) -> np.ndarray:
    """Hash the MinHash triple for each index in ``key_idx`` into a bucket key."""
    required_idx, triples = np.unique(_triple_indices(key_idx), return_inverse=True)
    hashes = mix64(
        minhashes[:, required_idx] + generate_salts(_GRAM_SAMPLES, seed=3)[required_idx]
    )
    return sum(hashes[:, positions] for positions in triples).view(np.int64)


def _outline_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return a leave-one-out bucket key for each outline segment."""
    segments = lists_to_matrix(batch["outline"]).view(np.uint16)
    hashes = mix64(segments + generate_salts(_OUTLINE_PARTS, seed=1))
    keys = (hashes.sum(axis=1, keepdims=True) - hashes).view(np.int64)
    # If a segment cannot be omitted, salt its key with the line ID so it matches no other line.
    id_hashes = mix64(batch["id"].to_numpy().view(np.uint64)).view(np.int64)
    return keys + np.where(segments & 1, 0, id_hashes[:, None])


def _normalised_bytes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalised bytes and word offsets, ending with the total length."""
    has_separator = np.append(words.starts[1:] > words.ends[:-1], False)[
        : len(words.starts)
    ]
    has_separator[words.bounds[1:][words.counts > 0] - 1] = False
    lengths = words.ends - words.starts + has_separator
    data = take_dense_ranges(words.data, words.starts, lengths)
    word_offsets = counts_to_offsets(lengths)
    data[word_offsets[1:][has_separator] - 1] = ord(" ")
    return data, word_offsets


def _join_words(words: Words) -> pa.Array:
    """Join each line's words, replacing any gap between them with a single space."""
    data, word_offsets = _normalised_bytes(words)
    buffers = map(pa.py_buffer, (word_offsets[words.bounds].astype(np.int32), data))
    return pa.StringArray.from_buffers(len(words.counts), *buffers)


def _normalise_lines(texts: DataFrame) -> DataFrame:
    """Return the position, word hash (``line``) and normalised text of each line with words."""

    def normalise(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            n_lines, words = lines.value_lengths().to_numpy(), split_normalised_words(
                lines.flatten()
            )
            if len(nonempty_idx := np.flatnonzero(words.counts)):
                yield (
                    *(
                        batch[name].take(counts_to_row_indices(n_lines)[nonempty_idx])
                        for name in DOCUMENT_KEY
                    ),
                    ranges(0, n_lines)[nonempty_idx],
                    row_hashes(words.hashes(), words.bounds)[nonempty_idx].view(
                        np.int64
                    ),
                    _join_words(words).take(nonempty_idx),
                )

    schema = "doc_id long, version long, line_no int, line long, text string"
    return map_batches(texts, normalise, schema)


def _compute_signatures(lines: DataFrame, settings: FuzzyDedupSettings) -> DataFrame:
    """Compute the sketch (one column per 64-bit word) and outline of each distinct line."""

    def iter_signature_chunks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in split_batches([batch]):
            words = split_normalised_words(chunk["text"])
            hashes = words.hashes()
            yield np.hstack(
                [settings.sketches(words, hashes), settings.outlines(words, hashes)]
            )

    def compute_batch_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            signatures = np.vstack(list(iter_signature_chunks(batch)))
            sketches, outlines = np.hsplit(signatures, [len(settings.sketch_columns)])
            yield batch["id"], batch["length"], *sketches.T.copy(), matrix_to_lists(
                outlines
            )

    sketch_fields = ", ".join(f"{name} long" for name in settings.sketch_columns)
    schema = f"id long, length long, {sketch_fields}, outline array<long>"
    return map_batches(
        lines.select("id", "length", "text"), compute_batch_signatures, schema
    )


def _find_canonical_lines(
    distinct_lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each line with an exact or near duplicate to the first occurrence in its component."""
    roots = components.select(F.col("component").alias("id"), "component").distinct()
    duplicates = (
        distinct_lines.join(components.unionByName(roots), "id", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .select("line", F.coalesce("component", "id").alias("component"), *_LINE_KEY)
    )
    duplicates = store(duplicates)
    canonical = duplicates.groupBy("component").agg(
        F.min(F.struct(*_LINE_KEY)).alias("keeper")
    )
    return splittable_join(duplicates, canonical, ["component"], "inner").select(
        "line", "keeper"
    )


def _remove_lines(documents: DataFrame) -> DataFrame:
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))

    def join_kept_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    lines = F.split(text_or_empty(), "\n")
    deduped_text = F.transform(F.array(lines), join_kept_lines)[0]
    return documents.withColumns(
        {
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long"),
            "removed_lines": removed_lines,
            "n_removed": F.size(removed_lines).cast("long"),
            "kept_text": F.when(F.size(removed_lines) > 0, deduped_text).otherwise(
                text_or_empty()
            ),
        }
    )
