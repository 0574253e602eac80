"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's output and writes its own before the next stage starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.language import filter_by_language_score, learn_languages
from tillwise.llm.minhash import keep_representatives, near_duplicates
from tillwise.llm.packing import explode_segments, pack_documents
from tillwise.llm.quality import filter_by_quality
from tillwise.llm.tokens import tokenizer_path
from tillwise.session import build_session
from tillwise.sources.tables import is_complete, read_table, replace_table, table_path
from tillwise.sources.workspace import job_scope, scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled documents and drop texts in unknown languages."""
    return filter_by_language_score(docs, learn_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return keep_representatives(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per segment with its position and IDs."""
    return explode_segments(pack_documents(docs, tokenizer_path()))


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a table to ``output``, which defaults to a session-scoped temporary directory.
    Stages whose table is already complete are skipped, so an interrupted run can resume. Use a new
    output directory for a different input. An empty input produces an empty result.
    """
    output = output or scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not is_complete(spark, table_path(output, name)):
            with job_scope(spark):
                replace_table(stage(spark, docs, sf_dir), output, name)
        docs = read_table(spark, output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
