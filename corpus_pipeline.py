"""Convert raw documents to packed training sequences in five stages, each reading the previous stage's output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` must contain ``documents.parquet`` and ``labels.parquet``. Every stage except the last preserves the
document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airlens.llm import (
    line_quality,
    near_duplicates,
    packing,
    repeats,
    secret_scan,
    tokens,
)
from airlens.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, read_table
from airlens.session import build_session
from airlens.sources.folders import Folder
from airlens.sources.scratch import create_scratch_folder, scratch_freed, shuffles_freed


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    model = line_quality.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that already occur earlier in the corpus."""
    return repeats.remove_repeats(docs, counts=False)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens with a placeholder."""
    return secret_scan.redact_secrets(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token IDs a position in a 2048-token sequence."""
    return packing.pack_documents(
        docs, tokens.vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the packed chunks.

    Each stage's output is committed atomically to ``output_dir/<stage>``, by default in a new shared scratch folder.
    An interrupted run resumes after its last completed stage when given the same ``output_dir``.
    """
    output = (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output / name).exists():
            with output.draft() as staging_dir, scratch_freed(), shuffles_freed(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.rename_to(output / name)
        docs = spark.read.parquet((output / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
