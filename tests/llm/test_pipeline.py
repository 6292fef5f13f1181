"""Tests for each stage of the corpus pipeline."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from fleetlake.llm.frames import store
from tests.builders import collect_column, make_df, collect_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    """Write documents that exercise every stage and a synthetic benchmark; return the directory."""
    rng = random.Random(1)
    line = generate_text(rng, 12)
    body = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 30)
    texts = {
        1: f"{line}\n{body}",
        2: "1234 ---",
        3: None,
        4: f"{line.upper()}\nkari motu",
        5: line,
        6: "\n".join(
            " ".join(body.split()[start : start + 10]) for start in range(0, 200, 10)
        ),
        7: f"{generate_text(rng, 50)} {benchmark_text}",
        8: generate_text(rng, 20_000),
        None: generate_text(rng, 80),
    }
    rows = [
        (doc_id, text, "xa", "big") if doc_id == 8 else (doc_id, text)
        for doc_id, text in texts.items()
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]).selectExpr(
        "*", "7 AS score", "8 AS kept"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = make_df(spark, "item_id long, text string", [(1, benchmark_text)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_documents_and_preserves_columns(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids = [[1, 1, 4, 5, 6, 7, 8], [1, 1, 4, 6, 7, 8], [1, 4, 7, 8], [1, 4, 8]]
    for (_, stage), doc_ids in zip(STAGES, expected_ids):
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert collect_column(docs, "doc_id") == [None, *doc_ids]
    assert collect_rows(docs.filter("doc_id = 4")) == [
        (4, "kari motu", None, None, 9, 7, 8)
    ]

    mix = STAGES[-1][1](spark, docs, folder)
    assert mix.columns == [*input_df.columns, "copy"]
    assert Counter(collect_column(mix, "doc_id")) == {None: 3, 1: 3, 4: 3, 8: 1}


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    for name, ddl in (
        ("documents", DOCUMENTS_SCHEMA),
        ("benchmark", "item_id long, text string"),
    ):
        make_df(spark, ddl, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
