"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All but the
last preserve the input columns, including extra ones, and empty input produces empty output.
Exact duplicate rows are treated as one document: they are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from gaugeline.llm.cluster import run_stages
from gaugeline.llm.decontamination import ContainmentSearch, drop_contaminated
from gaugeline.llm.language_id import fit_language_model
from gaugeline.llm.line_dedup import deduplicate_lines
from gaugeline.llm.near_dedup import drop_near_duplicates
from gaugeline.llm.packing import tokenize_and_chunk, assign_to_sequences
from gaugeline.llm.queries import default_tokenizer_file, read_corpus_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the documents with a ``lang`` and keep unambiguous documents.

    Drops documents whose text is null, has no letters or is ambiguous. If no document has a
    ``lang``, all are dropped.
    """
    identified = fit_language_model(docs).identify(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(identified.where("NOT ambiguous"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``.

    Documents that become blank are dropped. Those that were already null or blank are kept.
    """
    deduped = deduplicate_lines(_pack_passthrough_columns(docs), drop_emptied=True)
    return _unpack_passthrough_columns(deduped, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on 5-word shingles).

    Documents with no words or no id are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain or partially quote an item from the dataset's benchmark.

    Line dedup may have removed lines from a quoted item, so 13 consecutive words of an item count
    as a match, as does any of its lines with at least five words. Null texts are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, ContainmentSearch(quote_words=13))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position. Null text becomes one end token."""
    return assign_to_sequences(tokenize_and_chunk(docs, default_tokenizer_file()))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet."""
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_stages(read_corpus_table(spark, sf_dir, "documents"), steps)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting non-text columns in a struct so no operator overwrites them."""
    passthrough_cols = (docs[f"`{name}`"] for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("others.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )
