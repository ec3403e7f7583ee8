"""Pack tokenised documents into fixed-size training sequences using minimum bin slack.

A document is split only if it exceeds the sequence capacity. Each sequence takes the longest
remaining chunk plus the multiset of other chunks that minimises its slack (Gupta and Ho, 1999;
Fleszar and Hindi, 2002). Planning needs only a histogram of chunk lengths, so its cost is
independent of corpus size and a single plan covers the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from gaugeline.llm.arrays import RaggedArray, ranges
from gaugeline.llm.cluster import map_texts, ship_package, stored
from gaugeline.llm.tokenizing import TOKEN_TYPE, worker_tokenizer
from gaugeline.runtime import task_count

_SLICE_BYTES = 3 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full text, append ``eos_id``, and split it every ``capacity`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, with the ids as little-endian unsigned
    32-bit integers. A null or empty text yields only ``eos_id``. Rows with a null or duplicate
    ``doc_id`` are processed too. ``tokenizer_file`` is read on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids = (
            worker_tokenizer(tokenizer_json.value)
            .encode(batch["text"])
            .appended(eos_id)
        )
        n_chunks = -(-ids.counts // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), n_chunks)
        start = capacity * ranges(0, n_chunks)
        length = np.minimum(ids.counts[doc_idx] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": ids.counts[doc_idx],
            "ids": RaggedArray.from_counts(ids.values, length).to_binary(),
        }

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(texts, chunk_batch, schema, _SLICE_BYTES)


def assign_to_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` in ``chunks(doc_id, start, length, ...)``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Chunks of equal length are
    assigned in hash order, so the result is deterministic.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    length_counts = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens")

    ranked = _rank_within_length(chunks)
    slots = broadcast(_build_slot_table(chunks.sparkSession, length_counts, capacity))
    slot_idx = col("rank") - col("first_rank")
    return (
        ranked.join(slots, "length")
        .where((slot_idx >= 0) & (slot_idx < col("size")))
        .select(
            "piece.*",
            expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_idx % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(
    assigned_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into ``(sequence_id, doc_ids, offsets, n_tokens, input_ids)``.

    ``input_ids`` is padded to ``capacity``; ``offsets`` marks where attention should reset.
    """
    ship_package(assigned_chunks.sparkSession)

    @arrow_udf("array<int>")
    def concat_and_pad(chunks: pa.Array) -> pa.Array:
        ids = RaggedArray.from_bytes(chunks.flatten())
        list_offsets = chunks.offsets.to_numpy()
        lengths = (
            np.diff(ids.offsets[list_offsets - list_offsets[0]]) // TOKEN_TYPE.itemsize
        )
        padded = np.full((len(chunks), capacity), pad_id, np.int32)
        padded[np.arange(capacity) < lengths[:, None]] = ids.values.view(TOKEN_TYPE)
        return RaggedArray.from_counts(
            padded.ravel(), np.full(len(chunks), capacity)
        ).to_lists()

    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        concat_and_pad("pieces.ids").alias("input_ids"),
    )


def plan_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (a multiset of lengths) and its repeat count until all are packed."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = next(iter(remaining))
        pattern = find_min_slack_pattern(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
        yield pattern, repeats


def find_min_slack_pattern(
    length_counts: Mapping[int, int], free_space: int
) -> Counter[int]:
    """Return the multiset of lengths that best fills ``free_space``, preferring earlier entries.

    Solves subset sum with a bitset: bit s of ``reachable`` is set if some of the lengths seen so
    far sum to s.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for length, count in length_counts.items():
        if length <= free_space:
            history.append((length, reachable))
            for _ in range(min(count, free_space // length)):
                reachable |= reachable << length & mask
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            pattern[length] += 1
    return pattern


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank chunks within each length, returning ``(length, rank, piece)``.

    Ranks are computed in hash buckets to avoid skew, since most chunks may share one length.
    """
    bucket_width = (1 << 62) // task_count(chunks.sparkSession)
    bucketed = chunks.select(
        "length",
        shiftrightunsigned(xxhash64("doc_id", "start"), 2).alias("draw"),
        struct("*").alias("piece"),
    ).withColumn("lane", expr(f"draw div {bucket_width:d}"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("passed"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    rank = col("passed") + rank_in_bucket - 1
    return bucketed.join(offsets, ["length", "lane"]).select(
        "length", rank.alias("rank"), "piece"
    )


def _build_slot_table(
    spark: SparkSession, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build a lookup table mapping each length's rank ranges to sequences and offsets.

    Each pattern at least halves the remaining count of one length and leaves fewer such chunks
    than fit in a sequence, so the row count is bounded by the capacity alone.
    """
    names = ("length", "first_rank", "size", "copies", "first_sequence", "first_offset")
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_packing_patterns(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
