"""Tests that line linking avoids unnecessary reads, shuffles and comparisons."""

import random
from itertools import product

import numpy as np
import pyarrow as pa

from fleetlake.llm import exchange, line_dedup, line_linking
from fleetlake.llm.arrays import mix64, generate_salts, matrix_to_lists
from fleetlake.llm.edit_distance import edit_distance, prefilter_pairs
from fleetlake.llm.line_dedup import FuzzyDedupSettings
from fleetlake.llm.words import split_normalised_words
from tests.llm.texts import collect_by_id, documents, apply_random_edits, generate_text


def test_each_round_prunes_sketch_columns_and_uses_one_task_per_core(
    spark, configure, monkeypatch
):
    round_stats = []

    def spy_pair_equal_keys(df, *args):
        pairs_df = exchange.pair_equal_keys(df, *args)
        round_stats.append(
            (len(np.hstack(df.first())), pairs_df.rdd.getNumPartitions())
        )
        return pairs_df

    n_cores = spark.sparkContext.defaultParallelism
    rng = random.Random(1)
    configure({"spark.sql.shuffle.partitions": str(2 * n_cores)})
    monkeypatch.setattr(line_linking, "pair_equal_keys", spy_pair_equal_keys)
    monkeypatch.setattr(line_linking, "_MIN_KEYS_PER_TURN", 200)
    line = generate_text(rng, 40)
    result_df = line_dedup.remove_repeated_lines(
        documents(spark, {1: line, 2: apply_random_edits(rng, line, 1)})
    )
    assert collect_by_id(result_df, "kept_text") == {1: line, 2: ""}
    assert [(row_width < 30, n_tasks) for row_width, n_tasks in round_stats] == [
        (True, n_cores)
    ] * 2


def test_bucket_keys_do_not_depend_on_pruned_columns():
    rng = random.Random(2)
    settings = FuzzyDedupSettings()
    words = split_normalised_words(
        pa.array([generate_text(rng, n_words) for n_words in (1, 9, 70)])
    )
    sketches = settings.sketches(words, words.hashes())
    base_columns = {
        "id": np.arange(3),
        "outline": matrix_to_lists(settings.outlines(words, words.hashes())),
    }
    keys = settings.buckets(
        pa.record_batch(base_columns | {"sketch": matrix_to_lists(sketches)})
    )
    wide_batch = pa.record_batch(
        base_columns | dict(zip(settings.sketch_columns, sketches.T))
    )
    for key_index in range(settings.n_buckets):
        pruned_batch = wide_batch.drop_columns(settings.unread_columns([key_index]))
        assert (
            settings.buckets(pruned_batch, [key_index]).ravel().tolist()
            == keys[:, key_index].tolist()
        )


def test_ngram_minhashes_match_reference_regardless_of_adjacent_lines(monkeypatch):
    rng = random.Random(3)
    lines = [
        "a",
        "",
        " b,  c! ",
        "日本語 ab中",
        *(generate_text(rng, n, "xc") for n in (3, 30, 300, 2)),
    ]
    normalised = ["a", "b c", "日 本 語 ab 中", *lines[4:]]
    multipliers = generate_salts(128, seed=2).astype(np.uint32).reshape(2, -1, 1) | 1
    expected = []
    for line, half in product((f"{line} ".encode() for line in normalised), range(2)):
        size = min(len(line).bit_length() - (len(line).bit_length() + half) % 2, 8)
        ngrams = (
            line[i : i + size].rjust(8, b"\0") for i in range(len(line) - size + 1)
        )
        hashes = mix64(np.frombuffer(b"".join(ngrams), "<u8")).astype(np.uint32)
        expected += (hashes * multipliers[half]).min(axis=1).astype(np.uint16).tolist()
    monkeypatch.setattr(line_dedup, "_GRAMS_AT_ONCE", 100)
    assert (
        line_dedup._ngram_minhashes(split_normalised_words(pa.array(lines)))
        .ravel()
        .tolist()
        == expected
    )


def test_two_near_duplicate_clusters_merge_with_one_comparison():
    comparisons = []

    class SpySettings(FuzzyDedupSettings):
        def may_link(self, texts, first, second):
            comparisons.extend(first)
            return super().may_link(texts, first, second)

        def confirm(self, first, second):
            comparisons.append(first)
            return super().confirm(first, second)

    rng, ids = random.Random(4), list(range(60))
    line = generate_text(rng, 40)
    texts = sorted((apply_random_edits(rng, line, 1) for _ in ids), key=len)
    rows = [
        {"tile": 1, "id": n, "text": texts[n], "component": n, "members": None}
        for n in ids
    ]
    rows += [{"tile": 1, "members": members} for members in (ids, ids[::2], ids[1::2])]
    ((merged_ids, _),) = line_linking._verify_candidates(
        SpySettings(), [pa.RecordBatch.from_pylist(rows)]
    )
    assert sorted(merged_ids) == ids[1:]
    assert len(comparisons) == len(merged_ids)


def test_prefilter_classifies_small_batch_of_long_variable_length_pairs():
    # The lines and their edits are synthetic.
    rng, texts = random.Random(5), []
    for _ in range(20):
        line = "".join(rng.choices("abcdefg ", k=rng.randint(1400, 2000)))
        n_edits = len(line) // 5 + rng.randint(-1, 2)
        shift = n_edits // 2
        for variant in (
            line[n_edits:],
            line[shift:] + "z" * shift,
            "z" * shift + line[:-shift],
        ):
            texts += rng.sample([line, variant], 2)
    pairs = zip(texts[::2], texts[1::2])
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    assert (
        prefilter_pairs(texts, *np.arange(len(texts)).reshape(-1, 2).T, 20).tolist()
        == expected
    )


def test_packed_blocks_preserve_record_order_within_each_partition():
    records = generate_salts(100_000).view(np.int64).reshape(2, -1)
    partition_ids = records[0] % 7 * 2
    blocks = list(zip(*exchange.pack_records(records, partition_ids)))
    assert [block[0] for block in blocks] == list(range(0, 14, 2))
    for partition_id, *block in blocks:
        deserialised = exchange._deserialise_records(
            [dict(zip(("width", "n_records", "content"), block))]
        )
        assert np.array_equal(deserialised, records[:, partition_ids == partition_id])
    assert not any(map(len, exchange.pack_records(records[:, :0], partition_ids[:0])))
