"""Convert raw documents to token ids in five sequential stages.

Each stage takes a SparkSession, the previous stage's full output and the input table directory. All
stages but the last preserve the input columns, regardless of their names. Rows with a null
``doc_id`` are dropped, null and empty texts are kept and produce no tokens, and duplicate rows are
deduplicated in the final output.

Run as ``spark-submit corpus_pipeline.py <input table directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.llm import decontamination, jaccard, line_dedup, toxicity
from spokehouse.llm.corpus import read_table
from spokehouse.llm.scratch import stored
from spokehouse.llm.tokenizer import Tokenizer
from spokehouse.runtime import session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop toxic documents."""
    model = toxicity.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents that become blank."""
    deduped_df = line_dedup.dedup_lines(docs)
    return deduped_df.filter(
        (col("n_removed") == 0) | col("doc.text").rlike(r"\S")
    ).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text)."""
    return Tokenizer(spark).tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``output_dir/<stage name>``. Without an
    ``output_dir``, it is kept in the shared scratch directory for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), output_dir and f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    print(
        run(session_builder().getOrCreate(), options.tables, options.output).count(),
        "documents",
    )
