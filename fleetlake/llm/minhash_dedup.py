"""Near-duplicate document detection using MinHash LSH and odd sketches.

Each document's MinHash signature is used twice. It is split into LSH bands to generate candidate
pairs, and each sample flips one bit of a parity bitmap, the odd sketch (Mitzenmacher, Pagh and
Pham, 2014). Shared samples cancel in the XOR of two sketches, so the Hamming distance estimates the
number of differing samples, most accurately when that number is small. Only candidates that pass
this 128-byte filter are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    counts_to_offsets,
    mix64,
    generate_salts,
    matrix_to_lists,
    lists_to_matrix,
    window_hashes,
)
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
)
from fleetlake.llm.linking import find_similar_groups
from fleetlake.llm.words import split_words
from fleetlake.operators.frames import splittable_join


@dataclass(frozen=True)
class MinHashSettings:
    """Jaccard similarity threshold and shingle, band and sketch sizes for MinHash LSH.

    With the defaults, a pair exactly at the threshold shares no band with probability 2e-6, and the
    sketch filter rejects it about as rarely. More similar pairs have far fewer false negatives.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_buckets: int = 48
    band_samples: int = 5
    sketch_bits: int = 1024

    @property
    def n_samples(self) -> int:
        """Number of MinHash samples per document."""
        return self.n_buckets * self.band_samples

    @property
    def max_distance(self) -> int:
        """Expected sketch Hamming distance at the threshold, plus five standard deviations."""
        jaccard_distance = 1 - self.min_percent / 100
        flips = 2 * self.n_samples * jaccard_distance
        parity_bias = math.exp(-2 * flips / self.sketch_bits)
        sampling_var = (
            4
            * self.n_samples
            * jaccard_distance
            * (1 - jaccard_distance)
            * parity_bias**2
        )
        collision_var = (
            self.sketch_bits / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        )
        expected = self.sketch_bits / 2 * (1 - parity_bias)
        return math.ceil(expected + 5 * math.sqrt(sampling_var + collision_var))

    def prepare(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = window_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    window_hashes(word_hashes[start:end], max(end - start, 1))
                )
            else:
                ordered = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    ordered[np.append(True, ordered[1:] != ordered[:-1])]
                )
        return shingle_sets

    def may_link(
        self, shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose set sizes are close enough to meet the threshold."""
        sizes = np.array([len(shingles) for shingles in shingle_sets], dtype=np.int64)
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        return 100 * smaller >= self.min_percent * larger

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per set, hashing each sample with a per-permutation salt."""
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = counts_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        salts = generate_salts(self.n_samples)
        min_hashes = np.empty((self.n_samples, len(shingle_sets)), dtype=np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(min_hashes, salts.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + salts)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's odd sketch: the count parities of ``sketch_bits`` bins."""
        bins = (signatures % self.sketch_bits).view(np.int64)
        bins += self.sketch_bits * np.arange(len(signatures))[:, None]
        counts = np.bincount(bins.ravel(), minlength=len(signatures) * self.sketch_bits)
        return np.packbits(counts & 1).view(np.int64).reshape(len(signatures), -1)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature into one key per LSH band."""
        return (
            signatures.reshape(len(signatures), self.n_buckets, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def buckets(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the batch's precomputed band keys as a matrix."""
        return lists_to_matrix(batch["bands"])


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Texts are ASCII-lowercased and compared as sets of word shingles; a text shorter than the
    shingle size forms one shingle. ``component_id`` is the minimum ``doc_id`` in the document's
    connected component, and ``kept`` is true for the document with that id. Identical sets are
    deduplicated first, so exact duplicates add no cost to the similarity search.

    Null texts and texts without words have no shingles, match nothing and are kept. Rows with a
    null id are also kept, with a null ``component_id``. Rows with the same id and text get the same
    result.
    """
    texts = select_keyed_texts(documents)
    signatures = store(_compute_signatures(texts, settings))
    representatives = signatures.groupBy("id").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    unique_signatures = signatures.join(
        representatives.select("first.*"), DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    unique_signatures = store(unique_signatures.drop("n_shingles"))

    def join_texts(df: DataFrame) -> DataFrame:
        return texts.join(df, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)

    components = find_similar_groups(unique_signatures, join_texts, settings)
    clustered = splittable_join(
        signatures.drop("bands", "sketch"), components, ["id"], "left"
    )
    clustered = store(
        clustered.withColumn("component", F.coalesce("component", "id")).distinct()
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = splittable_join(clustered, component_ids, ["component"], "inner").drop(
        "id", "component"
    )

    doc_id = document_key()["doc_id"]
    component_id = F.coalesce("component_id", doc_id)
    return join_results(documents, labelled, document_key()).withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(doc_id),
        }
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute the digest (``id``), size, LSH bands and odd sketch of each non-empty shingle set."""

    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            shingle_sets = settings.prepare(batch["text"])
            if non_empty_rows := [
                row for row, shingles in enumerate(shingle_sets) if len(shingles)
            ]:
                shingle_sets = [shingle_sets[row] for row in non_empty_rows]
                digests = b"".join(
                    blake2b(shingles, digest_size=8).digest()
                    for shingles in shingle_sets
                )
                signatures = settings.samples(shingle_sets)
                yield (
                    *(batch[name].take(non_empty_rows) for name in DOCUMENT_KEY),
                    np.frombuffer(digests, dtype=np.int64),
                    [len(shingles) for shingles in shingle_sets],
                    matrix_to_lists(settings.bands(signatures)),
                    matrix_to_lists(settings.sketches(signatures)),
                )

    signature_schema = "id long, n_shingles long, bands array<long>, sketch array<long>"
    return map_batches(
        texts, hash_batches, f"doc_id long, version long, {signature_schema}"
    )
