"""Pipeline that converts raw documents into the token ids of a training corpus.

Each stage consumes the output of the previous stage. Its result is written as Parquet to the
session's checkpoint directory and read back, so losing an executor never recomputes an earlier
stage. See each operator for how it handles null and empty texts, null ids, duplicate rows and
extra columns.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardstar.llm.decontamination import drop_contaminated
from wardstar.llm.near_duplicates import drop_near_duplicates
from wardstar.llm.personal_data import fit_to_corpus, redact
from wardstar.llm.queries import PIECE_MODEL, get_tokenizer_path
from wardstar.llm.sentence_pieces import SentencePieces
from wardstar.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from wardstar.llm.toxicity import drop_toxic, fit_toxicity_model
from wardstar.session import get_spark_session
from wardstar.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop all documents classified as toxic."""
    return drop_toxic(docs, fit_toxicity_model(docs, LABELS.read(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a substantial part of a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and update `n_chars` to match."""
    return redact(docs, fit_to_corpus(docs), length_column="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return SentencePieces(spark, get_tokenizer_path(PIECE_MODEL)).encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the Parquet result")
    arguments = parser.parse_args()
    run(get_spark_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
