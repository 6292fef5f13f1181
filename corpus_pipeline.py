"""Build a training mix from raw documents in five stages, each materialized as Parquet.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, including extra columns of any name. Rows with a null id
are not compared with other rows, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import find_benchmark_items
from fleetlake.llm.frames import store
from fleetlake.llm.language_id import identify_languages, learn_profiles
from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.minhash_dedup import find_near_duplicates
from fleetlake.llm.mixing import plan_mix
from fleetlake.llm.queries import SOURCE_WEIGHTS, read_table
from fleetlake.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Three standard deviations of the cosine similarity between unrelated profiles.
MIN_LANGUAGE_SCORE = 0.066


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no learned language profile.

    Profiles are learned from the rows labeled with a ``lang``. If there are no labeled rows, the
    input is returned unchanged.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs
    scored_df = identify_languages(_alias_extra_columns(docs), profiles)
    return _restore_column_names(
        scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed. Rows with no lines removed are unchanged, even if their text is null.
    """
    is_unchanged = F.col("n_removed") == 0
    deduped_df = remove_repeated_lines(_alias_extra_columns(docs)).filter(
        is_unchanged | F.col("kept_text").rlike(r"\S")
    )
    new_values = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(new_values[name])
        for name in new_values
    }
    return _restore_column_names(deduped_df.withColumns(updates), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near-duplicates.

    Ties are broken by the other document columns in ascending order. Texts that are null or have
    no words never count as duplicates and are always kept.
    """
    deduped_df = find_near_duplicates(_alias_extra_columns(docs)).filter("kept")
    if docs.groupBy("doc_id").count().filter("count > 1").count():
        tiebreak_window = Window.partitionBy("doc_id").orderBy(*DOCUMENT_COLUMNS)
        is_comparable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        flagged_df = deduped_df.filter(is_comparable).withColumn(
            "kept", F.row_number().over(tiebreak_window) == 1
        )
        deduped_df = flagged_df.filter("kept").union(deduped_df.filter(~is_comparable))
    return _restore_column_names(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null texts are kept."""
    flagged_df = find_benchmark_items(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix with one row per planned copy, indexed from 0 in ``copy``.

    A null source is treated as a separate source, and a null text gets one copy. An existing
    ``copy`` column is overwritten.
    """
    docs = docs.drop("copy")
    plan_df = plan_mix(_alias_extra_columns(docs), SOURCE_WEIGHTS).filter("copies > 0")
    exploded_df = plan_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return _restore_column_names(exploded_df, docs, "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns to avoid collisions with operator output columns."""
    names = (
        n if n in DOCUMENT_COLUMNS else f"extra_{i}" for i, n in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def _restore_column_names(
    result_df: DataFrame, docs: DataFrame, *added_columns: str
) -> DataFrame:
    return result_df.select(*_alias_extra_columns(docs).columns, *added_columns).toDF(
        *docs.columns, *added_columns
    )


def main() -> None:
    """Build a training mix from the input documents and write it as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix as Parquet"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.data).write.parquet(
        args.output, compression="zstd"
    )


if __name__ == "__main__":
    main()
