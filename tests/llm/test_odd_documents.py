"""Tests that every document operator handles edge-case input as documented."""

import random

import pytest

from fleetlake.llm.decontamination import find_benchmark_items
from fleetlake.llm.language_id import identify_languages, learn_profiles
from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.lm_scoring import score_documents, train_language_model
from fleetlake.llm.minhash_dedup import find_near_duplicates
from fleetlake.llm.mixing import cycling_weights, plan_mix
from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import make_df
from tests.llm.texts import DOCUMENTS_SCHEMA, generate_text

TEXT = generate_text(random.Random(1), 100)
OTHER = generate_text(random.Random(2), 100)
LONG_TEXT = generate_text(random.Random(3), 60_000, "xc")
ROWS = [
    (1, TEXT, "xa", "s", None),
    (1, TEXT, "xa", "s", None),
    (2, TEXT, None, "s", 5),
    (2, OTHER, None, "s", 5),
    (None, TEXT, None, "s", 5),
    (3, None, "xa", None, None),
    (4, "", None, None, 0),
    (5, LONG_TEXT, "xc", "s", 5),
]
CONFLICTING_COLUMNS = "version id count row_key component score kept matches size removed_spans _0 a.b".split()


def leaks(docs):
    benchmark = make_df(docs.sparkSession, "item_id int, text string", [(None, TEXT)])
    return find_benchmark_items(docs, benchmark)


CASES = {
    "lines": (remove_repeated_lines, "n_removed", [0, 0, 1, 0, 0, 0, 0, 0]),
    "passages": (remove_repeated_passages, "n_removed", [0, 0, 100, 0, 0, 0, 0, 0]),
    "bytes": (remove_repeated_bytes, "n_removed", [len(TEXT)] * 3 + [0] * 5),
    "minhash": (find_near_duplicates, "component_id", [1, 1, 1, 2, None, 3, 4, 5]),
    "leaks": (
        leaks,
        "contaminated",
        [True, True, True, False, True, False, False, False],
    ),
    "mixing": (lambda docs: plan_mix(docs, cycling_weights([1])), "copies", [1] * 8),
    "language": (
        lambda docs: identify_languages(docs, learn_profiles(docs)),
        "lang_pred",
        ["xa"] * 5 + ["und", "und", "xc"],
    ),
    "model": (
        lambda docs: score_documents(docs, train_language_model(docs)),
        "n_known",
        [101] * 5 + [1, 1, 60_001],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_handles_nulls_duplicates_long_texts_column_conflicts_and_empty_input(
    spark, name
):
    operator, column, expected = CASES[name]
    indexed_df = make_df(
        spark,
        f"place int, {DOCUMENTS_SCHEMA}",
        [(n, *row) for n, row in enumerate(ROWS)],
    )
    docs = indexed_df.selectExpr(
        "*", *(f"'mine' AS `{extra_col}`" for extra_col in CONFLICTING_COLUMNS)
    )
    result = operator(docs)
    rows = sorted(result.collect(), key=lambda row: row.place)
    assert [row[column] for row in rows] == expected
    assert [row[1:6] for row in rows] == ROWS
    assert len(set(result.columns)) == len(result.columns)
    assert {
        rows[0][extra_col] for extra_col in ("version", "id", "row_key", "_0", "a.b")
    } == {"mine"}

    empty_result = operator(docs.limit(0))
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
