"""Language identification using hyperdimensional computing.

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by binding its letter
vectors: each is rotated by its position, and the three are multiplied element-wise. A text's
profile bundles (sums) its trigram vectors, and a language's prototype does the same over all its
training text. Each document is assigned the language whose prototype has the highest cosine
similarity to its profile.

Trigrams are weighted by the square root of their count so that the most frequent ones do not
dominate. Counting trigrams first reduces bundling to a matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    mix64,
    counts_to_row_indices,
    generate_salts,
    matrix_to_lists,
    unit,
)
from fleetlake.llm.frames import (
    Batches,
    Columns,
    with_batch_columns,
    map_batches,
    split_batches,
    text_or_empty,
)

UNDETERMINED = "und"

# Prototypes are sent to every task, so cap the number of languages.
MAX_LANGUAGES = 2048

_TRIGRAMS_PER_BATCH = 256
_CODE_POINT_BITS = 21


class LanguageProfiles(NamedTuple):
    """Language labels in alphabetical order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(training_df: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Build one prototype per ``lang`` from the full ``text`` of every row.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Only trigram counts are shuffled. ``dimensions`` must be a multiple of 64.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    examples = training_df.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    trigram_counts = (
        map_batches(
            examples.dropna(), _count_by_language, "lang string, trigram long, n long"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang")
    )
    prototype_rows = (
        map_batches(
            trigram_counts,
            partial(_bundle_by_language, dimensions),
            "lang string, v array<float>",
        )
        .select("lang", F.posexplode("v").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    vectors = np.array(
        [row.vector for row in prototype_rows], dtype=np.float32
    ).reshape(-1, dimensions)
    return LanguageProfiles([row.lang for row in prototype_rows], unit(vectors))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity clipped to [0, 1]) using only ``text``.

    Null text and text with no letters get ``und`` with score 0, as does every row if ``profiles``
    has no languages. Ties are broken alphabetically. Does not trigger a shuffle.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], dtype=object)

    def predict(texts: pa.Array) -> Columns:
        trigram_counts = _count_trigrams(texts, np.arange(len(texts)))
        vectors = _bundle(*trigram_counts, len(texts), profiles.prototypes.shape[1])
        similarities = unit(vectors) @ profiles.prototypes.T
        fallback = np.where(vectors.any(axis=1), -np.inf, np.inf)
        best_idx = np.column_stack([similarities, fallback]).argmax(axis=1)
        return labels[best_idx], similarities.max(axis=1, initial=0).clip(0, 1).astype(
            float
        ).round(5)

    return with_batch_columns(
        documents, [text_or_empty()], predict, "lang_pred string, score double"
    )


def _count_by_language(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, 1 << 20):
        labels = batch["lang"].dictionary_encode()
        group_ids, trigrams, counts = _count_trigrams(
            batch["text"], labels.indices.to_numpy()
        )
        yield labels.dictionary.take(group_ids), trigrams, counts


def _bundle_by_language(dimensions: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        trigram_counts = (
            labels.indices.to_numpy(),
            batch["trigram"].to_numpy(),
            batch["n"].to_numpy(),
        )
        yield labels.dictionary, matrix_to_lists(
            _bundle(*trigram_counts, len(labels.dictionary), dimensions)
        )


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (group ID, trigram, count) arrays for the lowercase trigrams centred on a letter.

    Non-letters are treated as spaces. Each trigram's three code points are packed into one integer.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        f" {' '.join(strings)}  ".encode("utf-32-le"), dtype=np.int32
    )
    unique_codes = np.flatnonzero(np.bincount(code_points))
    normalised_codes = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_codes)
    ]
    alphabet, alphabet_idx = np.unique(normalised_codes, return_inverse=True)
    code_to_id = np.zeros(unique_codes[-1] + 1, dtype=np.int64)
    code_to_id[unique_codes] = alphabet_idx
    char_ids = code_to_id[code_points]
    alphabet_size = len(alphabet)

    keys = group_ids.astype(np.int64)[
        counts_to_row_indices(np.array([len(text) + 1 for text in strings]))
    ]
    for shifted_ids in (char_ids[:-2], char_ids[1:-1], char_ids[2:]):
        keys *= alphabet_size
        keys += shifted_ids
    keys, counts = np.unique(keys[char_ids[1:-1] > 0], return_counts=True)
    trigrams = np.zeros(len(keys), dtype=np.int64)
    for position in range(3):
        keys, char_id = np.divmod(keys, alphabet_size)
        trigrams |= alphabet[char_id] << (_CODE_POINT_BITS * position)
    return keys, trigrams, counts


def _bundle(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of each group's trigram vectors."""
    unique_trigrams, trigram_idx = np.unique(trigrams, return_inverse=True)
    order = np.argsort(trigram_idx)
    group_ids = group_ids[order]
    trigram_idx = trigram_idx[order]
    weights = np.sqrt(counts[order])
    sums = np.zeros((n_groups, dimensions), dtype=np.float32)
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
        vectors = _bind(
            unique_trigrams[start : start + _TRIGRAMS_PER_BATCH], dimensions
        )
        chunk = slice(*np.searchsorted(trigram_idx, [start, start + len(vectors)]))
        weight_matrix = np.zeros((n_groups, len(vectors)), dtype=np.float32)
        weight_matrix[group_ids[chunk], trigram_idx[chunk] - start] = weights[chunk]
        sums += weight_matrix @ vectors
    return sums


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's bipolar vector. Signs are bit-packed, so multiplication is XOR."""
    salts = generate_salts(dimensions // 64)
    bits = np.zeros((len(trigrams), len(salts)), dtype=np.uint64)
    for position in range(3):
        code_points = (trigrams >> (_CODE_POINT_BITS * position)) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        bits ^= np.roll(
            mix64(code_points.view(np.uint64)[:, None] + salts), position, axis=1
        )
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )
