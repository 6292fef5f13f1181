"""Tests for near-duplicate detection of documents and lines, checked against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlake.llm.arrays import generate_salts, matrix_to_lists
from fleetlake.llm.components import connected_components
from fleetlake.llm.edit_distance import edit_distance
from fleetlake.llm.frames import store
from fleetlake.llm.line_dedup import FuzzyDedupSettings, remove_repeated_lines
from fleetlake.llm.linking import find_similar_groups
from fleetlake.llm.minhash_dedup import MinHashSettings, find_near_duplicates
from fleetlake.llm.words import split_normalised_words
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.texts import collect_by_id, documents, apply_random_edits, generate_text


def test_connected_components_on_shuffled_chain_and_star(spark):
    nodes = random.Random(1).sample(range(-99, 99), 80)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[-1], node) for node in nodes[50:])]
    actual = dict(
        connected_components(make_df(spark, "a long, b long", edges * 2)).collect()
    )
    assert {node: actual.get(node, node) for node in nodes} == brute_force.components(
        nodes, edges
    )


def test_oversized_bucket_keeps_edges_across_chunks(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 60) for _ in range(6)]
    while len(texts) < 70:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.choice((1, 1, 2))))
    corpus = dict(zip(rng.sample(range(1000), len(texts)), texts))
    items = documents(spark, corpus).selectExpr(
        "doc_id AS id",
        "text AS content",
        "array(0L) AS sketch",
        "array(1L, 2L) AS bands",
    )
    groups = find_similar_groups(
        store(items),
        lambda df: df.withColumnRenamed("content", "text"),
        MinHashSettings(n_buckets=2),
        chunk_items=8,
    )
    actual = dict(groups.collect())
    assert {n: actual.get(n, n) for n in corpus} == brute_force.jaccard_groups(corpus)


def test_document_groups_match_brute_force_at_jaccard_threshold(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(90)]
    words = [f"w{i}" for i in range(44)]
    texts += [" ".join(words), " ".join(words[:34]), " ".join(words[11:])]
    texts += ["Few words", "few\n WORDS", "few words more", "É", "é", None, "", " ", ""]
    corpus = dict(zip(rng.sample(range(1000), len(texts)), texts))
    groups = brute_force.jaccard_groups(corpus)
    result = find_near_duplicates(documents(spark, corpus))
    assert collect_by_id(result, "n_shingles", "component_id", "kept") == {
        doc_id: (
            len(brute_force.shingle_set(text)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in corpus.items()
    }


def test_bands_and_odd_sketches_accept_threshold_pairs_and_reject_distant_pairs():
    settings = MinHashSettings()
    values = generate_salts(500 * 80).reshape(500, 80)

    def apply_filters(n_shared):
        size = (80 + n_shared) // 2
        left, right = (
            settings.samples(list(v)) for v in (values[:, :size], values[:, -size:])
        )
        diff_bits = (settings.sketches(left) ^ settings.sketches(right)).view(np.uint64)
        shares_band = (settings.bands(left) == settings.bands(right)).any(axis=1)
        return (
            shares_band,
            np.bitwise_count(diff_bits).sum(axis=1) <= settings.max_distance,
        )

    assert all(passed.all() for passed in apply_filters(60))
    assert not apply_filters(32)[1].any()


def test_fingerprints_within_hamming_radius_share_a_blocking_key():
    settings = FuzzyDedupSettings()
    rng = np.random.default_rng(4)
    fingerprints = generate_salts(2000).reshape(-1, 2)
    flip_mask = rng.permuted(
        np.tile(np.arange(128) < settings.radius, (1000, 1)), axis=1
    )
    neighbours = fingerprints ^ np.packbits(flip_mask, axis=1).view(np.uint64)
    assert (
        (settings.block_keys(fingerprints) == settings.block_keys(neighbours))
        .any(axis=1)
        .all()
    )


def test_outline_ignores_only_short_variable_parts():
    lines = [
        f"posted in the news by {name}" for name in ("kim", "alex", "a" * 30, "b" * 30)
    ]
    settings = FuzzyDedupSettings()
    words = split_normalised_words(pa.array(lines))
    columns = {
        "id": generate_salts(len(lines)).view(np.int64),
        "sketch": matrix_to_lists(
            generate_salts(2 * len(lines)).view(np.int64).reshape(-1, 2)
        ),
        "outline": matrix_to_lists(settings.outlines(words, words.hashes())),
    }
    keys = settings.buckets(pa.record_batch(columns))
    assert [
        (a, b) for a, b in combinations(range(4), 2) if {*keys[a]} & {*keys[b]}
    ] == [(0, 1)]


def test_lines_with_one_typo_are_deduplicated_at_any_length(spark):
    rng, texts = random.Random(7), {}
    for n_words in (8, 16, 32, 64):
        lines = [generate_text(rng, n_words) for _ in range(100)]
        texts[n_words] = "\n".join(
            lines + [line.replace("a", "e", 1) for line in lines]
        )
    removed = collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "removed_lines"
    )
    assert all(
        min(indices) >= 100 and len(indices) >= 95 for indices in removed.values()
    )


def test_lines_with_scattered_edits_and_shifts_match_down_to_threshold(spark):
    # Both the lines and their mutations are synthetic.
    rng, texts = random.Random(8), {}
    mutations = [
        lambda word: generate_text(rng, 1),
        lambda word: f"{word} {generate_text(rng, 1)}",
        lambda word: "",
        lambda word: rng.choice(
            [
                generate_text(rng, 1),
                f"{generate_text(rng, 1)} {word}",
                "",
                f"x{word[1:]}",
            ]
        ),
    ]
    for mutate, n_words, _ in product(mutations, (8, 16, 32, 64), range(20)):
        line = mutated = generate_text(rng, n_words)
        while 5 * edit_distance(line, mutated) <= max(len(line), len(mutated)):
            last_match, words = mutated, mutated.split()
            index = rng.randrange(len(words))
            words[index : index + 1] = mutate(words[index]).split()
            mutated = " ".join(words)
        texts[len(texts)] = f"{line}\n{last_match}"
    removed = list(
        collect_by_id(
            remove_repeated_lines(documents(spark, texts)), "removed_lines"
        ).values()
    )
    assert all(indices in ([], [1]) for indices in removed)
    assert removed.count([1]) >= 0.98 * len(texts)


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(5)
    lines = [generate_text(rng, 30) for _ in range(10)]
    lines += [" ".join(rng.sample(line.split(), 30)) for line in lines[:3]]
    while len(lines) < 60:
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.choice((0, 1, 1))))
    rng.shuffle(lines)

    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if 5 * brute_force.edit_distance(lines[a], lines[b])
        <= max(len(lines[a]), len(lines[b]))
    ]
    first_indices = set(brute_force.components(range(len(lines)), edges).values())
    assert len(first_indices) < len(set(lines)) - 10

    texts = {
        start: "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    }
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "kept_text"
    ) == {
        start: "\n".join(
            lines[n] for n in range(start, start + 4) if n in first_indices
        )
        for start in texts
    }


def test_line_dedup_ignores_case_and_punctuation_and_keeps_blank_lines(spark):
    long_line = generate_text(random.Random(6), 3000)
    texts = {
        2: f"Sign  UP, today!\n\n---\nown\n{long_line}s",
        1: f"sign up today\n\n---\n{long_line}\nx\nX",
    }
    result = remove_repeated_lines(documents(spark, texts)).withColumn(
        "n", F.length("kept_text")
    )
    assert collect_by_id(result, "n_lines", "removed_lines", "n") == {
        1: (6, [5], len(texts[1]) - 2),
        2: (5, [0, 4], len("\n---\nown")),
    }
