"""Score documents with a recurrent language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by one end token. The most frequent
tokens have a dedicated symbol in the network. Every other word shares a symbol with words of the
same shape (a hash of the leading and trailing bytes) and receives a share of that symbol's
probability proportional to its add-one smoothed count. Each shape also reserves one count for
out-of-vocabulary words, so the model is a proper distribution over all words.

Training makes a single pass over the training documents, in rounds. In each round, every task
starts from the same broadcast weights and trains on its own partition, and Spark averages the
results. Counts cover the whole vocabulary: common words' counts are broadcast, and the rest are
joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    counts_to_offsets,
    mix64,
    row_sums,
    find_run_offsets,
    matrix_to_lists,
)
from fleetlake.llm.frames import (
    Batches,
    Columns,
    join_results,
    top_k_prefilter,
    map_batches,
    split_batches,
    store,
    text_or_empty,
)
from fleetlake.llm.gru import ModelLayout, Network, initial_parameters
from fleetlake.llm.words import split_words
from fleetlake.operators.frames import splittable_join

# A token is a word hash with its lowest bits replaced by the word's shape.
_N_SHAPES = 256
_END_TOKEN = 0
# A batch's longest text sets the number of steps, so a few large batches cost less than many small.
_TOKENS_PER_BATCH = 4_000_000
# Small partitions train on fewer parallel sequences (lanes) to still get about this many updates.
_MIN_UPDATES = 100


@dataclass(frozen=True)
class ModelSettings:
    """Network and training hyperparameters. At most ``broadcast_words`` words are collected."""

    units: int = 16
    own_symbols: int = 1792
    classes: int = 32
    window: int = 16
    lanes: int = 256
    rounds: int = 4
    learning_rate: float = 0.02
    broadcast_words: int = 1 << 18


class LanguageModel(NamedTuple):
    """The network, the broadcast common words, and the counts of all ``n_distinct`` tokens."""

    layout: ModelLayout
    parameters: np.ndarray
    common: Broadcast
    counts: DataFrame
    n_tokens: int
    n_distinct: int


class _Vocabulary:
    """Maps tokens to symbols. ``masses`` holds the total smoothed count of each symbol."""

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, *tables: np.ndarray
    ) -> None:
        self._index = pd.Index(tokens)
        self._counts = np.append(counts, 0)
        self._own_symbols, self._shape_symbols, self.masses = tables

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 outside the broadcast vocabulary."""
        ranks = self._index.get_indexer(tokens)
        has_own_symbol = (ranks >= 0) & (ranks < len(self._own_symbols))
        own_symbols = self._own_symbols.take(ranks, mode="clip")
        return (
            np.where(
                has_own_symbol, own_symbols, self._shape_symbols[tokens % _N_SHAPES]
            ),
            self._counts[ranks],
        )


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train the network on the full ``text`` of every document.

    Null text is treated as empty and contributes only an end token. Duplicate rows are trained on
    once per occurrence. Empty input produces a uniform model.
    """
    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = map_batches(texts, _count_tokens, "token long, n long")
    counts = store(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    shape_counts = counts.groupBy(F.pmod("token", F.lit(_N_SHAPES))).agg(
        F.sum("n"), F.count("*")
    )
    shapes, n_tokens, n_distinct = (
        np.array(shape_counts.collect(), dtype=np.int64).reshape(-1, 3).T
    )
    shape_masses = np.bincount(shapes, n_tokens + n_distinct, _N_SHAPES) + 1.0

    layout, tables = _assign_symbols(counts, shape_masses, settings)
    sc = documents.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(tables)
    parameters = initial_parameters(layout, tables[-1])
    for round_index in range(settings.rounds):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(settings.rounds)) == round_index
        )
        decayed_rate = settings.learning_rate * (1 - round_index / settings.rounds)
        train_fn = partial(
            _train_partition,
            layout,
            sc.broadcast(parameters),
            broadcast_vocab,
            settings,
            decayed_rate,
        )
        parameters = _average_parameters(
            map_batches(shard, train_fn, "n long, values array<float>"), parameters
        )
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(layout, parameters, broadcast_vocab, counts, *totals)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the model's log10 probability of each full ``text``, and supporting metrics.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (log10
    probability under an add-one smoothed unigram model). Null or empty text is scored as a single
    end token. Results depend only on ``text``, so identical texts get identical results.
    """
    join_keys = {
        "text_hash": F.xxhash64(text_or_empty()),
        "text_bytes": F.octet_length(text_or_empty()),
    }
    texts = documents.select(
        *(join_keys[name].alias(name) for name in join_keys),
        text_or_empty().alias("text"),
    )
    scored = map_batches(
        texts,
        partial(_score_partition, model.layout, model.parameters, model.common),
        "text_hash long, text_bytes int, n_tokens long, by_symbols double, by_counts double, "
        "rare array<long>",
    )
    scored = store(scored.dropDuplicates(list(join_keys)))
    rare_tokens = scored.select(*join_keys, F.explode("rare").alias("token"))
    # Decimal sums are order-independent, which keeps reruns exactly reproducible.
    log_counts = F.sum(F.log10(F.col("n") + 1).cast("decimal(18, 14)")).cast("double")
    rare_stats = (
        splittable_join(rare_tokens, model.counts, ["token"], "inner")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_rare_known"), log_counts.alias("by_rare_counts"))
    )
    count_score = F.col("by_counts") + F.zeroifnull("by_rare_counts")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    results = scored.join(rare_stats, list(join_keys), "left").select(
        *join_keys,
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.zeroifnull("n_rare_known")).alias(
            "n_known"
        ),
        (count_score - F.col("n_tokens") * log_total).alias("base_score"),
        (count_score + F.col("by_symbols")).alias("score"),
    )
    return join_results(documents, store(results), join_keys)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    shape_bytes = np.zeros(len(words.starts), dtype=np.uint64)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shape_bytes = (shape_bytes << 8) | words.data[positions]
    tokens = (words.hashes() * _N_SHAPES + mix64(shape_bytes) % _N_SHAPES).view(
        np.int64
    )
    return np.insert(tokens, words.bounds[1:], _END_TOKEN), words.counts + 1


def _iter_token_batches(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Yield tokens, per-text token counts and the non-text columns in batches of bounded size."""
    buffer, n_tokens = [], 0
    for batch in split_batches(batches):
        other_columns = (
            column.to_numpy() for column in batch.drop_columns(["text"]).columns
        )
        buffer.append(
            (*_tokenize(batch["text"]), *(column.copy() for column in other_columns))
        )
        n_tokens += len(buffer[-1][0])
        if n_tokens >= _TOKENS_PER_BATCH:
            token_batch, buffer, n_tokens = (
                [np.concatenate(parts) for parts in zip(*buffer)],
                [],
                0,
            )
            yield token_batch
    if buffer:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for tokens, _ in _iter_token_batches(batches):
        yield np.unique(tokens, return_counts=True)


def _assign_symbols(
    counts: DataFrame, shape_masses: np.ndarray, settings: ModelSettings
) -> tuple[ModelLayout, tuple[np.ndarray, ...]]:
    """Assign symbol IDs by descending mass and bin them into classes of equal total sqrt(mass)."""
    is_end_token = F.col("token") == _END_TOKEN
    candidates = counts.where(
        is_end_token | top_k_prefilter(counts, "n", settings.broadcast_words)
    )
    top_tokens = candidates.orderBy(~is_end_token, F.desc("n"), "token").limit(
        settings.broadcast_words
    )
    columns = top_tokens.toArrow().columns
    tokens, token_counts = (
        column.to_numpy() if len(column) else np.array([0]) for column in columns
    )

    n_own_symbols = min(settings.own_symbols, len(tokens))
    own_masses = token_counts[:n_own_symbols] + 1.0
    own_mass_by_shape = np.bincount(
        tokens[:n_own_symbols] % _N_SHAPES, own_masses, _N_SHAPES
    )
    masses = np.concatenate(
        [own_masses, np.maximum(shape_masses - own_mass_by_shape, 1)]
    )
    order = np.argsort(-masses, kind="stable")
    symbols = np.argsort(order).astype(np.min_scalar_type(len(order)))
    sqrt_masses = np.sqrt(masses[order])
    classes = (
        (np.cumsum(sqrt_masses) - sqrt_masses) * settings.classes // sqrt_masses.sum()
    )
    layout = ModelLayout(settings.units, find_run_offsets(classes), int(symbols[0]))
    return layout, (
        tokens,
        token_counts,
        symbols[:n_own_symbols],
        symbols[n_own_symbols:],
        masses[order],
    )


def _train_partition(
    layout: ModelLayout,
    start: Broadcast,
    common: Broadcast,
    settings: ModelSettings,
    learning_rate: float,
    batches: Batches,
) -> Iterator[Columns]:
    network = Network(layout, start.value.copy())
    vocabulary = _Vocabulary(*common.value)
    n_seen = 0
    for tokens, _ in _iter_token_batches(batches):
        n_seen += len(tokens)
        n_lanes = np.clip(n_seen // (_MIN_UPDATES * settings.window), 1, settings.lanes)
        # Fewer lanes give noisier gradients, so scale down the learning rate.
        scaled_rate = learning_rate * math.sqrt(n_lanes / settings.lanes)
        network.train(
            vocabulary.look_up(tokens)[0], n_lanes, settings.window, scaled_rate
        )
    if n_seen:
        yield [n_seen], matrix_to_lists(network.parameters[None])


def _average_parameters(task_parameters: DataFrame, fallback: np.ndarray) -> np.ndarray:
    """Average the tasks' parameters, weighted by the number of tokens each task trained on."""
    values = task_parameters.select("n", F.posexplode("values").alias("place", "value"))
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")
    indices, means = values.groupBy("place").agg(weighted_mean).toArrow().columns
    averaged = fallback.copy()
    averaged[indices.to_numpy()] = means.to_numpy()
    return averaged


def _score_partition(
    layout: ModelLayout, parameters: np.ndarray, common: Broadcast, batches: Batches
) -> Iterator[Columns]:
    """Yield each text's partial scores, which exclude rare-token counts, and its rare tokens."""
    network = Network(layout, parameters)
    vocabulary = _Vocabulary(*common.value)
    log_masses = np.log10(vocabulary.masses)
    for tokens, lengths, *key_columns in _iter_token_batches(batches):
        (symbols, counts), offsets = vocabulary.look_up(tokens), counts_to_offsets(
            lengths
        )
        symbol_log_probs = network.log_likelihoods(symbols, lengths) / math.log(10)
        rare_indices = np.flatnonzero(counts == 0)
        yield (
            *key_columns,
            lengths,
            symbol_log_probs - row_sums(log_masses[symbols], offsets),
            row_sums(np.log10(counts + 1.0), offsets),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets).astype(np.int32),
                tokens[rare_indices],
            ),
        )
