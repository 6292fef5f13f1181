"""Tests that linking lines in rounds bounds disk usage without changing results."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from fleetlake.llm import line_dedup, line_linking
from fleetlake.llm.frames import stored
from tests.llm.texts import collect_by_id, documents, apply_random_edits, generate_text


def test_each_round_shuffles_under_a_tenth_of_keys_for_large_corpus():
    n_keys = line_dedup.FuzzyDedupSettings().n_buckets
    rounds = line_linking._plan_key_rounds(25_000_000, n_keys)
    assert np.concatenate(rounds).tolist() == list(range(n_keys))
    assert max(map(len, rounds)) < n_keys / 10


def test_stored_deletes_files_on_context_exit(spark):
    with stored(spark.range(3)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_rounds_preserve_matches_in_skewed_and_small_buckets(spark, monkeypatch):
    rng = random.Random(9)
    originals = [generate_text(rng, n_words) for n_words in (12, 30, 40)]
    variants = [
        apply_random_edits(rng, line, 1)
        for line, n in zip(originals, (1, 2, 7))
        for _ in range(n)
    ]
    original_groups_of_trees = line_linking.groups_of_trees
    monkeypatch.setattr(line_linking, "_MIN_KEYS_PER_TURN", 1000)
    monkeypatch.setattr(
        line_linking,
        "groups_of_trees",
        lambda *args: original_groups_of_trees(*args[:-1], 8000),
    )
    monkeypatch.setattr(line_linking, "total", lambda *_: 0)
    monkeypatch.setattr(line_linking, "_MIN_BYTES_PER_TURN", 400)
    monkeypatch.setattr(
        line_dedup,
        "similar_lines",
        lambda *args: line_linking.similar_lines(*args, crowd=3),
    )
    texts = {1: "\n".join(originals), 2: "\n".join(variants)}
    result_df = line_dedup.remove_repeated_lines(documents(spark, texts))
    assert collect_by_id(result_df, "kept_text") == {1: texts[1], 2: ""}
