"""Tests for batch prefiltering of candidate pairs before computing edit distance."""

import random
from itertools import product

import numpy as np

from fleetlake.llm.edit_distance import edit_distance, prefilter_pairs, within_distance
from tests.llm.texts import SYLLABLES, apply_random_edits, generate_text


def test_prefilter_keeps_all_similar_pairs_and_rejects_most_unrelated_pairs():
    # The lines and their edits are synthetic.
    rng, similar, unrelated = random.Random(1), [], []
    for _ in range(600):
        lang = rng.choice(list(SYLLABLES))
        n_words = rng.choice((1, 3, 12, 40))
        line = generate_text(rng, n_words, lang)
        max_edits = len(line) // 5
        for variant in (
            line[max_edits:],
            "#" * max_edits + line[max_edits:],
            apply_random_edits(rng, line, n_words // 4),
        ):
            if 5 * edit_distance(line, variant) <= max(len(line), len(variant)):
                similar += rng.sample([line, variant], 2)
        unrelated += [generate_text(rng, 40, lang), generate_text(rng, 40, lang)]

    def run_prefilter(texts):
        return prefilter_pairs(texts, *np.arange(len(texts)).reshape(-1, 2).T, 20)

    assert run_prefilter(similar).all()
    assert run_prefilter(unrelated).mean() < 0.02
    assert not len(run_prefilter([]))


def test_within_distance_rejects_unrelated_pair_by_prefix(monkeypatch):
    # The lines and their edits are synthetic.
    rng, compared_lengths = random.Random(2), []
    line, unrelated = (generate_text(rng, 200, "xb")[:1000] for _ in range(2))
    for variant in (line[200:], "#" * 200 + line[200:], "#" * 100 + line[:900]):
        distance = edit_distance(line, variant)
        assert within_distance(line, variant, distance) and within_distance(
            variant, line, distance
        )
        assert not within_distance(line, variant, distance - 1)

    def spy_edit_distance(first, second):
        compared_lengths.append(len(first))
        return edit_distance(first, second)

    monkeypatch.setattr("fleetlake.llm.edit_distance.edit_distance", spy_edit_distance)
    assert not within_distance(line, unrelated, 200)
    assert sum(compared_lengths) < len(line) / 2


def test_prefilter_classifies_pairs_near_the_distance_threshold():
    # The lines and their edits are synthetic.
    rng, texts = random.Random(3), []
    for length, _ in product((20, 64, 65, 150, 400), range(30)):
        line = "".join(rng.choices("abcdefgh", k=length))
        max_edits = length // 5
        n_edits = max_edits + rng.randint(-2, 4)
        shift, edited_chars = n_edits // 2, list(line)
        for index in rng.sample(range(length), n_edits):
            edited_chars[index] = rng.choice(("", "z"))
        for variant in (
            line[n_edits:],
            line[:-n_edits] + "z" * n_edits,
            line[shift:] + "z" * shift,
            "z" * shift + line[:-shift],
            "".join(edited_chars),
        ):
            texts += rng.sample([line, variant], 2)
    pairs = zip(texts[::2], texts[1::2])
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    assert (
        prefilter_pairs(texts, *np.arange(len(texts)).reshape(-1, 2).T, 20).tolist()
        == expected
    )
