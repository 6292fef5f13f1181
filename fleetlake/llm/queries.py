"""Entry points that take ``(spark, data_dir)`` and run each operator on a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import find_benchmark_items
from fleetlake.llm.embedding_dedup import find_similar_vectors
from fleetlake.llm.html_extraction import extract_main_text
from fleetlake.llm.language_id import identify_languages, learn_profiles
from fleetlake.llm.line_dedup import remove_repeated_lines
from fleetlake.llm.lm_scoring import score_documents, train_language_model
from fleetlake.llm.minhash_dedup import find_near_duplicates
from fleetlake.llm.mixing import cycling_weights, plan_mix
from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.llm.suffix_dedup import remove_repeated_bytes
from fleetlake.llm.words import WHITE_SPACE

SOURCE_WEIGHTS = cycling_weights([1, 2, 3])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a predicate selecting the one fold of ``n_folds`` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "kept_text"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that also occur earlier, and hash each document's remaining text."""
    normalised_text = F.trim(
        F.regexp_replace("kept_text", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(documents.filter(~held_out(4)))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model and count-based log10 probabilities per document, training on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out(7)))
    return score_documents(documents, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the matched ids and highest similarity."""
    flagged = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte sequences that also occur elsewhere, and hash each document's remainder."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
