"""Tests for passage-level and byte-level deduplication, checked against brute force."""

import random

import pytest

from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.texts import collect_by_id, documents, apply_random_edits, generate_text


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    passage = generate_text(rng, 70, "xb")
    long_text = generate_text(rng, 9000)
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {passage}\n{generate_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 120),
        f"{long_text} \t {long_text[-900:]}",
        "ha " * 3000,
        "é" * 700,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]
    texts += [None, "", " \n", passage[:399], "\0" * 30 + passage]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("min_words", "sizes"),
    [
        (20, {}),
        (20, {"shard_words": 300, "broadcast_words": 0}),
        (7, {"shard_words": 200, "broadcast_words": 500}),
    ],
    ids=["all broadcast", "none broadcast", "both"],
)
def test_removes_later_occurrences_of_duplicate_passages(
    spark, corpus, min_words, sizes
):
    result = remove_repeated_passages(
        documents(spark, corpus), min_words=min_words, **sizes
    )
    expected = brute_force.remove_duplicate_word_windows(corpus, min_words)
    actual = collect_by_id(result, "kept_text", "n_words", "n_removed")
    assert actual.keys() == corpus.keys()
    for doc_id, (kept_text, n_words, n_removed) in actual.items():
        assert brute_force.words_of(kept_text) == expected[doc_id]
        assert n_words == len(brute_force.words_of(corpus[doc_id]))
        assert n_words - n_removed == len(expected[doc_id])


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "a b c", 2: " x\n\na  b c\ty\n z"}
    result = remove_repeated_passages(documents(spark, texts), min_words=3)
    assert collect_by_id(result, "kept_text", "removed_spans") == {
        1: ("a b c", []),
        2: (" x\n\ny\n z", [(1, 4)]),
    }


@pytest.mark.parametrize(("min_bytes", "bucket_suffixes"), [(400, 40), (24, 900)])
def test_repeated_bytes_are_removed_across_buckets(
    spark, corpus, min_bytes, bucket_suffixes
):
    result = remove_repeated_bytes(
        documents(spark, corpus), min_bytes=min_bytes, bucket_suffixes=bucket_suffixes
    )
    assert collect_by_id(
        result, "kept_bytes"
    ) == brute_force.remove_duplicate_byte_windows(corpus, min_bytes)


def test_byte_matches_do_not_cross_documents_and_adjacent_spans_merge(spark):
    texts = {1: "..ab", 2: "cd..", 3: "abcd", 4: "wxyzWXYZ-wxyz", 5: "WXYZ"}
    result = remove_repeated_bytes(documents(spark, texts).coalesce(1), min_bytes=4)
    spans = collect_by_id(result, "removed_spans")
    assert spans == {1: [], 2: [], 3: [], 4: [(0, 8), (9, 13)], 5: [(0, 4)]}
