"""Tests that tiled line comparison limits shuffle volume without losing matches."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import line_linking
from fleetlake.llm.frames import store
from fleetlake.llm.line_dedup import FuzzyDedupSettings
from tests.llm import brute_force
from tests.llm.texts import documents, apply_random_edits, generate_text
from tests.shuffles.traffic import count_shuffled_rows


def cluster_in_single_bucket(spark, texts):
    class SingleBucketSettings(FuzzyDedupSettings):
        n_buckets = 1

        def buckets(self, items, key_indices=None):
            return np.ones((len(items), 1), dtype=np.int64)

    lines_df = documents(spark, dict(enumerate(texts)))
    lines_df = store(
        lines_df.selectExpr("doc_id AS id", "text", "bigint(length(text)) AS length")
    )
    return dict(
        line_linking.similar_lines(
            lines_df, lines_df.drop("text"), SingleBucketSettings()
        ).collect()
    )


def test_shuffled_row_count_is_linear_in_bucket_size(spark):
    rng, groups = random.Random(1), {}
    texts = [generate_text(rng, 30)[:100] for _ in range(200)]
    texts.append(apply_random_edits(rng, texts[77], 1))
    n_shuffled = count_shuffled_rows(
        spark, lambda: groups.update(cluster_in_single_bucket(spark, texts))
    )
    assert groups == {200: 77}
    assert n_shuffled < 10 * len(texts)


def test_chunking_a_bucket_preserves_connected_components(spark, monkeypatch):
    rng = random.Random(2)
    texts = [
        generate_text(rng, n_words, "xc") for n_words in (6, 7, 14, 15, 16, 17, 18, 19)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts] + [
        text[len(text) // 5 :] for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * brute_force.edit_distance(texts[a], texts[b])
        <= max(len(texts[a]), len(texts[b]))
    ]
    monkeypatch.setattr(line_linking, "_CHUNK_LETTERS", 300)
    groups = cluster_in_single_bucket(spark, texts)
    ids = range(len(texts))
    assert {n: groups.get(n, n) for n in ids} == brute_force.components(ids, edges)


def test_near_duplicates_need_one_comparison_per_merge():
    comparisons = []

    class SpySettings(FuzzyDedupSettings):
        def may_link(self, texts, first, second):
            comparisons.extend(first)
            return super().may_link(texts, first, second)

        def confirm(self, first, second):
            comparisons.append(first)
            return super().confirm(first, second)

    rng, ids = random.Random(3), list(range(60))
    line = generate_text(rng, 40)
    texts = sorted((apply_random_edits(rng, line, 1) for _ in ids), key=len)
    rows = [
        {"tile": 1, "id": n, "text": texts[n], "component": n, "members": None}
        for n in ids
    ]
    rows += [{"tile": 1, "members": members} for members in (ids, ids[:30], ids[29:])]
    ((merged_ids, _),) = line_linking._verify_candidates(
        SpySettings(), [pa.RecordBatch.from_pylist(rows)]
    )
    assert sorted(merged_ids) == ids[1:]
    assert len(comparisons) == len(merged_ids)


@pytest.mark.parametrize("crowd, rows_per_line", [(3, 2.5), (2, 3.5)])
def test_group_lookup_does_not_shuffle_texts(spark, configure, crowd, rows_per_line):
    class PrecomputedKeySettings(FuzzyDedupSettings):
        n_buckets = 1

        def buckets(self, items, key_indices=None):
            return items["key"].to_numpy()[:, None]

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_lines, groups = 5000, {}
    lines_df = spark.range(n_lines, numPartitions=1).selectExpr(
        "id",
        "format_string('line number %04d', id) AS text",
        "16L AS length",
        "array(0L) AS sketch",
        "if(id < 5, id div 3, id) AS key",
    )
    args = (
        (lines_df := store(lines_df)),
        lines_df.drop("text"),
        PrecomputedKeySettings(),
        crowd,
    )
    n_shuffled = count_shuffled_rows(
        spark, lambda: groups.update(line_linking.similar_lines(*args).collect())
    )
    assert groups == {1: 0, 2: 0, 4: 3}
    assert n_shuffled < rows_per_line * n_lines
