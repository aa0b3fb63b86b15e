"""Job entry points. Each runs one operator with default settings on the tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from spokehouse.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language,
    line_dedup,
    lm_scoring,
    suffix_dedup,
    toxicity,
)
from spokehouse.llm.corpus import in_fold, read_table, select_texts
from spokehouse.llm.tokenizer import Tokenizer


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarise the result per document."""
    deduplicated = suffix_dedup.remove_repeated_substrings(
        read_table(spark, source_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's log10 probability with a model trained on 80% of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(1, 5)
    scores = lm_scoring.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on shingles."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, source_dir, "documents")
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the same text."""
    encoded = Tokenizer(spark).tokenize(read_table(spark, source_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 75% of the labels."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    scores = toxicity.fit(docs, labels.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    cleaned = line_dedup.dedup_lines(
        select_texts(read_table(spark, source_dir, "documents"))
    )
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring ASCII case."""
    index = exact_dedup.build_index(read_table(spark, source_dir, "documents"))
    return exact_dedup.get_duplicate_groups(index)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)
