"""Tests for detecting benchmark items inserted into documents. All items are synthetic."""

import math
import random
from collections import Counter

import pytest

from fleetlake.llm.decontamination import find_benchmark_items
from tests.builders import make_df
from tests.llm.brute_force import shingle_set
from tests.llm.texts import collect_by_id, documents, apply_random_edits, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_matches(texts, items, min_similarity=0.75):
    """Return the similarity of each matching (document, item) pair by scanning every window."""
    shingles_by_item = {
        item_id: shingle_set(text) for item_id, text in items.items() if text
    }
    item_counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def sum_idf(shingles):
        return math.fsum(
            math.log1p(len(shingles_by_item) / item_counts[shingle])
            for shingle in shingles
        )

    similarities = {}
    for doc_id, text in texts.items():
        words, doc_shingles = text.split(), shingle_set(text)
        for item_id, item_shingles in shingles_by_item.items():
            if item_shingles & doc_shingles:
                size = len(items[item_id].split())
                windows = (
                    " ".join(words[start : start + size]) for start in range(len(words))
                )
                max_overlap = max(
                    sum_idf(item_shingles & shingle_set(window)) for window in windows
                )
                similarities[doc_id, item_id] = round(
                    max_overlap / sum_idf(item_shingles), 12
                )
    return {
        pair: score for pair, score in similarities.items() if score >= min_similarity
    }


def find_matches(spark, texts, items, **settings):
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items.items())
    matches = collect_by_id(
        find_benchmark_items(documents(spark, texts), benchmark_df, **settings),
        "matches",
    )
    return {
        (doc_id, match.item_id): match.similarity
        for doc_id in matches
        for match in matches[doc_id]
    }


@pytest.mark.parametrize("min_similarity", [0.75, 0.4])
def test_matches_for_truncated_and_edited_items_agree_with_brute_force(
    spark, min_similarity
):
    rng, texts = random.Random(3), {}
    items = {n: generate_text(rng, n) for n in range(15, 60)} | {
        0: " ".join([generate_text(rng, 7)] * 4)
    }
    for item in items.values():
        words = item.split()
        lengths = [len(words) * percent // 100 for percent in (70, 80, 85, 90)]
        variants = [words[:length] for length in lengths] + [
            words[-length:] for length in lengths
        ]
        variants += [
            apply_random_edits(rng, item, 1).split(),
            words[:8] + words[9:],
            words[: lengths[0]] * 2,
        ]
        variants += [
            [*words[:8], generate_text(rng, gap), *words[8:]] for gap in (1, 60)
        ]
        for variant in variants:
            prefix, suffix = (generate_text(rng, rng.choice((0, 20))) for _ in range(2))
            texts[len(texts)] = " ".join([prefix, *variant, suffix])
    actual = find_matches(spark, texts, items, min_similarity=min_similarity)
    expected = brute_force_matches(texts, items, min_similarity)
    assert len(actual) == len(expected) > 200
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 3000], ids=["one shard", "several shards"]
)
def test_finds_items_of_any_length_at_any_offset(spark, index_bytes):
    rng = random.Random(1)
    items = {n: generate_text(rng, n) for n in (3, 5, 14, 16, 26, 59, 400)}
    texts = {
        n: f"{generate_text(rng, 4090)}\n{items[n].upper().replace(' ', ', ')}!"
        for n in items
    }
    half = len(items[59]) // 2
    texts |= {
        -1: f"{items[14]} {items[26]}",
        -2: items[59][:half],
        -3: items[59][half:],
        -4: None,
    }
    benchmark_df = make_df(
        spark, ITEMS_SCHEMA, [*items.items(), (14, items[14]), (1, None), (2, "?")]
    )
    result_df = find_benchmark_items(
        documents(spark, texts).coalesce(1), benchmark_df, index_bytes=index_bytes
    )
    assert collect_by_id(result_df, "contaminated", "matches") == {
        **{n: (True, [(n, 4090, n, 1.0)]) for n in items},
        -1: (True, [(14, 0, 14, 1.0), (26, 14, 26, 1.0)]),
        **dict.fromkeys((-2, -3, -4), (False, [])),
    }


def test_flags_edited_items_but_not_shared_prompts_or_shuffled_words(spark):
    rng = random.Random(2)
    prompt = generate_text(rng, 40)
    items = {
        n: generate_text(rng, 60) if n < 50 else f"{prompt} {generate_text(rng, 6)}"
        for n in range(80)
    }
    texts = {
        n: f"{generate_text(rng, 30)} {apply_random_edits(rng, items[n], 1)} {generate_text(rng, 30)}"
        for n in range(50)
    }
    texts |= {
        -1: f"{prompt} {generate_text(rng, 6)}",
        -2: " ".join(rng.sample(items[0].split(), 60)),
    }
    result_df = find_benchmark_items(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items.items())
    )
    contaminated = collect_by_id(result_df, "contaminated")
    assert not contaminated[-1] and not contaminated[-2]
    assert sum(contaminated.values()) >= 48


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 2000], ids=["one shard", "several shards"]
)
def test_shingle_weights_are_computed_over_the_whole_benchmark(spark, index_bytes):
    rng = random.Random(4)
    passages = [generate_text(rng, 12) for _ in range(5)]
    texts = {n: generate_text(rng, 22 + n) for n in range(20)}
    items = {n: f"{passages[n % 5]} {text}" for n, text in texts.items()} | {20: ""}
    actual = find_matches(spark, texts, items, index_bytes=index_bytes)
    expected = brute_force_matches(texts, items)
    assert len(actual) == len(expected) < len(texts)
    assert actual == pytest.approx(expected)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_benchmark_items(
        documents(spark, {1: "a b"}), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_by_id(result_df, "contaminated") == {1: False}
