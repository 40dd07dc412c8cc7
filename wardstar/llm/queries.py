"""Queries that run each corpus operator with default parameters on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from wardstar.llm import toxicity
from wardstar.llm.decontamination import detect_contamination
from wardstar.llm.identifier_patterns import PATTERN_KINDS
from wardstar.llm.language_model import score_documents
from wardstar.llm.near_duplicates import cluster_near_duplicates
from wardstar.llm.personal_data import fit_to_corpus
from wardstar.llm.quality import fit_quality_model
from wardstar.llm.sentence_pieces import SentencePieces
from wardstar.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from wardstar.llm.token_files import read_token_files, write_token_files
from wardstar.llm.vector_search import VectorIndex, quantize
from wardstar.llm.web_archive import WebArchive, page_prefix, write_archive
from wardstar.sources.scratch import make_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a 25% test holdout."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_quality_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return _predict_held_out(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a 20% test holdout."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, LABELS.read(spark, data_dir).filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), toxicity.THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap heavily with a benchmark item, and report the best match."""
    return detect_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = SentencePieces(spark, get_tokenizer_path(PIECE_MODEL))
    return tokenizer.encode_documents(DOCUMENTS.read(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging all but each cluster's representative."""
    clusters = cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))
    return clusters.withColumn("is_duplicate", expr("NOT doc_id <=> class_id"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`, with counts and a digest of the pattern-matched ones."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = DOCUMENTS.read(spark, data_dir)
    count_exprs = (
        f"bigint(size(filter(certain, s -> s.kind = '{k}'))) AS n_{k}"
        for k in PATTERN_KINDS
    )
    return (
        docs.select("doc_id", fit_to_corpus(docs).spans("text").alias("found"))
        .withColumn("certain", expr("filter(found, s -> s.by_pattern)"))
        .selectExpr(
            "doc_id",
            *count_exprs,
            f"sha2({serialize_spans_sql('certain')}, 256) AS base_sha256",
            f"{serialize_spans_sql('found')} AS spans",
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read each one back through the index, and return the record metadata."""
    pages = PAGES.read(spark, data_dir)
    output_dir = output or make_scratch_path(spark, "archive")
    write_archive(pages, output_dir)
    lookup_keys = pages.select(page_prefix("url", col("page_id")).alias("prefix"))
    return (
        WebArchive(spark, output_dir)
        .fetch(lookup_keys)
        .selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "refers_to",
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_documents(DOCUMENTS.read(spark, data_dir), trains=~_in_fold(2, 7))
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each `vec_id` divisible by 100."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def token_file_checksums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and return their offsets, token counts and checksums."""
    output_dir = output or make_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.read(spark, data_dir), output_dir, get_tokenizer_path(BYTE_VOCABULARY)
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
