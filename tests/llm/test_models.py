"""Held-out tests for language identification and the language model, plus GRU numerical checks."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm import gru
from fleetlake.llm.language_id import identify_languages, learn_profiles
from fleetlake.llm.lm_scoring import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)

LAYOUT = gru.ModelLayout(units=3, class_bounds=np.array([0, 1, 3, 7]), end_symbol=1)


@pytest.fixture
def network():
    n_parameters = len(gru.initial_parameters(LAYOUT, np.ones(7)))
    return gru.Network(LAYOUT, np.random.default_rng(0).normal(0, 0.7, n_parameters))


def log_likelihood(network, symbols):
    """Compute a reference log-likelihood by applying the GRU equations one token at a time."""
    weights = gru.unpack_weights(LAYOUT, network.parameters)
    state = None
    prev_symbol = LAYOUT.end_symbol
    total = 0.0
    for symbol in symbols:
        state = np.zeros(3) if prev_symbol == LAYOUT.end_symbol else state
        input_proj = weights.from_input @ np.append(weights.embedding[prev_symbol], 1)
        state_proj = weights.from_state @ state
        update, reset = np.split(
            1 / (1 + np.exp(-2 * (input_proj[:6] + state_proj[:6]))), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * state_proj[6:]
        )
        class_id = np.searchsorted(LAYOUT.class_bounds, symbol, side="right") - 1
        start, end = LAYOUT.class_bounds[class_id : class_id + 2]
        for layer, target in (
            (weights.to_class, class_id),
            (weights.to_symbol[start:end], symbol - start),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
        prev_symbol = symbol
    return total


def test_hidden_state_carries_across_windows_in_long_documents(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.choice([0, 2, 3, 4, 5, 6], size), 1] for size in (5, 12_000, 0, 3000)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    assert actual == pytest.approx(
        [log_likelihood(network, seq) for seq in sequences], rel=1e-9
    )


def test_backpropagation_matches_finite_differences(network):
    targets = np.array([[0, 4, 2, 1, 6, 3], [5, 5, 0, 3, 2, 1]]).T
    inputs = np.vstack([[1, 1], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, network.zero_state(2))

    def loss(step):
        perturbed = gru.Network(LAYOUT, network.parameters + step)
        return -sum(log_likelihood(perturbed, seq) for seq in targets.T)

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_beats_unigram_baseline_on_held_out_text_and_penalises_shuffled_words(
    spark,
):
    rng = random.Random(2)
    phrases = [generate_text(rng, 4) for _ in range(25)]
    texts = {
        n: " ".join([*rng.choices(phrases, k=30), generate_text(rng, 2, "xb")])
        for n in range(300)
    }
    eval_texts = {n: texts.pop(n) for n in range(10)}
    eval_texts |= {
        -1: " ".join(rng.sample(eval_texts[0].split(), 122)),
        -2: None,
        -3: texts[10].upper(),
    }
    settings = ModelSettings(own_symbols=110, broadcast_words=150)
    model = train_language_model(documents(spark, texts).coalesce(2), settings)
    scored_df = score_documents(documents(spark, eval_texts), model)
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "score")

    def tokenise(text):
        return [*(word.lower() for word in brute_force.words_of(text)), None]

    counts = Counter(token for text in texts.values() for token in tokenise(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    for doc_id, text in eval_texts.items():
        frequencies = [counts[token] for token in tokenise(text)]
        baseline = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert actual[doc_id][:3] == (
            len(frequencies),
            np.count_nonzero(frequencies),
            pytest.approx(baseline),
        )
    assert all(actual[n][2] + 50 < actual[n][3] < 0 for n in range(10))
    assert actual[-1][3] < actual[-1][2]


def test_identifies_language_of_held_out_texts_from_letters_only(spark):
    rng = random.Random(3)
    train_rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    train_rows += [
        (20, generate_text(rng, 200), None),
        (21, "123", "digits"),
        (22, None, "nothing"),
    ]
    train_rows += [(23, "qqq", "tie-b"), (24, "qqq", "tie-a")]
    profiles = learn_profiles(make_df(spark, DOCUMENTS_SCHEMA, train_rows))
    assert profiles.languages == ["tie-a", "tie-b", *SYLLABLES]

    expected = dict(enumerate([*SYLLABLES] * 20))
    texts = {
        n: generate_text(rng, rng.randint(3, 60), lang).title()
        for n, lang in expected.items()
    }
    edge_cases = {-1: None, -2: "", -3: "12 ?! ²", -4: "QQQ"}
    actual = collect_by_id(
        identify_languages(documents(spark, texts | edge_cases), profiles),
        "lang_pred",
        "score",
    )
    assert [actual.pop(n) for n in edge_cases] == [*[("und", 0)] * 3, ("tie-a", 1)]
    assert {
        n: lang for n, (lang, score) in actual.items() if 0.1 < score <= 1
    } == expected
