"""Predefined corpus queries, each applying an operator to a full table in a dataset directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gaugeline.llm.decontamination import flag_contamination
from gaugeline.llm.embedding_dedup import find_embedding_duplicates
from gaugeline.llm.html_extraction import extract_main_text
from gaugeline.llm.language_id import fit_language_model
from gaugeline.llm.line_dedup import deduplicate_lines
from gaugeline.llm.near_dedup import ShingleSimilarity, find_near_duplicates
from gaugeline.llm.packing import tokenize_and_chunk, assign_to_sequences
from gaugeline.llm.perplexity import score_documents
from gaugeline.llm.quality import fit_quality_classifier
from gaugeline.llm.sharding import ShardTable, assign_shards

SHARDS = 256
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    output_cols = ("lang_pred", "score", "runner_up", "margin", "ambiguous")
    return predictions.select("doc_id", held_out.alias("held_out"), *output_cols)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and connected component at cosine 0.95."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = fit_quality_classifier(docs, labels).score(docs, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a hash slot and one of 256 shards."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(docs, ShardTable(range(SHARDS)))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out a seventh of them from training."""
    held_out = _in_fold(2, of=7)
    scores = score_documents(read_corpus_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return deduplicate_lines(docs.select("doc_id", "text"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences; return their positions and checksums."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity 0.8 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, ShingleSimilarity(words=4))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
