"""Tests for the predefined queries at the smallest scale factor."""

from hashlib import sha256
from zlib import crc32

import pytest

from fleetlake.llm import queries
from tests.llm import brute_force
from tests.llm.texts import collect_by_id


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return queries.read_table(spark, folder, "documents")


def test_digests_match_deduplicated_words_and_bytes(spark, folder, documents):
    texts = collect_by_id(documents, "text")
    assert collect_by_id(queries.substring_dedup(spark, folder), "kept_sha256") == {
        doc_id: sha256(b" ".join(words)).hexdigest()
        for doc_id, words in brute_force.remove_duplicate_word_windows(
            texts, 20
        ).items()
    }
    assert collect_by_id(queries.suffix_array_dedup(spark, folder), "kept_sha256") == {
        doc_id: sha256(kept_bytes).hexdigest()
        for doc_id, kept_bytes in brute_force.remove_duplicate_byte_windows(
            texts, 400
        ).items()
    }


def test_identifies_language_of_held_out_documents(spark, folder, documents):
    predictions = collect_by_id(
        queries.language_id(spark, folder).filter("held_out"), "lang_pred"
    )
    labels = collect_by_id(documents, "lang")
    assert predictions.keys() == {
        doc_id for doc_id in labels if crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        predictions[doc_id] == labels[doc_id] for doc_id in predictions
    ) >= 0.95 * len(predictions)


def test_language_model_beats_baseline_on_held_out_documents(spark, folder):
    held_out_df = queries.lm_scoring(spark, folder).filter("held_out")
    base_score, model_score = held_out_df.groupBy().sum("base_score", "score").first()
    assert base_score < model_score < 0
