"""Near-duplicate documents by a multi-index Hamming join on b-bit MinHash signatures.

Two signatures differ in about the share of positions that is the Jaccard distance of their shingle
sets (Li and König, 2010). Signatures are split into m chunks. If two differ in fewer than m(e + 1)
positions, some chunk has at most e errors (Norouzi, Punjani and Fleet, 2012), so indexing every
chunk once for each way to leave out e positions finds all pairs within that radius. Those pairs
form neighbourhoods, within which links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    from_json,
    greatest,
    lit,
    octet_length,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from gaugeline.llm.arrays import (
    RaggedArray,
    intersection_sizes,
    matrix_to_binary,
    splitmix64,
    minhash_multipliers,
)
from gaugeline.llm.cluster import map_texts, stored
from gaugeline.llm.tiles import Tile, find_local_roots, map_tiles, replicate_to_tiles
from gaugeline.llm.words import shingle_hashes, text_slices, word_hashes
from gaugeline.operators.components import connected_components

# A position of a signature holds the lowest 16 bits of a MinHash value.
_POSITION = np.dtype("<u2")
_BLOCK_ROWS, _BLOCK_BYTES = 512, 2 << 20


@dataclass(frozen=True)
class HammingIndex:
    """The defaults find all pairs that differ in at most 31 of 80 positions.

    A pair with a similarity of exactly 0.8 lies beyond that about once in 30,000 cases, and one
    with 0.85 once in 20 million. Lower thresholds need shorter chunks or more errors.
    """

    chunks: int = 16
    chunk_length: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, sets: RaggedArray) -> pa.Array:
        hashes = sets.values.astype(np.uint32)
        filled = np.flatnonzero(sets.counts)
        signatures = np.zeros((len(sets), self.length), _POSITION)
        starts = sets.offsets[filled]
        for position, permutation in enumerate(minhash_multipliers(self.length)):
            signatures[filled, position] = np.minimum.reduceat(
                hashes * permutation, starts
            )
        return matrix_to_binary(signatures)

    def buckets(self, signed: DataFrame) -> DataFrame:
        """``(group, id)`` for each bucket of each ``signed(id, signature)``."""
        compared = self.chunk_length - self.chunk_errors
        size = _POSITION.itemsize
        probes = [
            [1 + size * (start + position) for position in kept]
            for start in range(0, self.length, self.chunk_length)
            for kept in combinations(range(self.chunk_length), compared)
        ]
        probes = from_json(lit(str(probes)), "array<array<int>>")
        values = (
            substring("signature", col("probe")[n], size) for n in range(compared)
        )
        probed = signed.select(
            "id", "signature", posexplode(probes).alias("number", "probe")
        )
        return probed.select(xxhash64("number", *values).alias("group"), "id")

    def pairwise(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return (self._positions(left) != self._positions(right)).sum(
            axis=0
        ) <= self.radius

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        differs = (
            self._positions(left)[:, :, None] != self._positions(right)[:, None, :]
        )
        return differs.sum(axis=0, dtype=np.uint16) <= self.radius

    def _positions(self, signatures: pa.Array) -> np.ndarray:
        values = RaggedArray.from_bytes(signatures).values.view(_POSITION)
        return np.ascontiguousarray(values.reshape(-1, self.length).T)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are linked if the Jaccard similarity of their word shingles is ``percent`` or more.

    Words lie between ASCII white space, with A to Z lower-cased; shingles are compared as 64-bit
    hashes. A text with fewer than ``words`` words is a single shingle.
    """

    words: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_hashes(word_hashes(texts), self.words).distinct()

    def pairwise(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        linked = np.zeros(len(left), bool)
        for part in text_slices(left):
            ones, others = self.sets(left[part]), self.sets(right[part])
            shared = [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(ones, others)
            ]
            linked[part] = self._is_enough(
                np.array(shared), ones.counts + others.counts
            )
        return linked

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        ones, others = self.sets(left), self.sets(right)
        sizes = ones.counts[:, None] + others.counts
        return self._is_enough(intersection_sizes(ones, others), sizes)

    def _is_enough(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (sizes - shared)


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, and that document is the one kept. A text
    that is null or has no words is linked with nothing. So is a row without an id: it has no
    component and is kept. Repeated rows are one document, and each gets its result.

    Equal shingle sets are merged first, so any number of copies costs as much as one.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")

    def sketch(batch: pa.RecordBatch) -> dict:
        sets = similarity.sets(batch["text"])
        digest = np.stack(
            (sets.sums(sets.values), sets.sums(splitmix64(sets.values))), axis=1
        )
        return {
            "id": batch["id"],
            "n_shingles": sets.counts,
            "digest": matrix_to_binary(digest),
            "signature": index.signatures(sets),
        }

    schema = "id long, n_shingles long, digest binary, signature binary"
    sketches = stored(map_texts(texts, sketch, schema), "sketches")
    originals = stored(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), first("signature").alias("signature")),
        "originals",
    )
    # Stored ids have a known size. If they are few, joining them shuffles no text.
    neighbours = stored(
        _find_candidate_groups(originals.drop("digest"), index), "neighbour-ids"
    )
    neighbours = stored(neighbours.join(texts.toDF("id", "value"), "id"), "neighbours")
    leaders = neighbours.groupBy("group").agg(
        F.max(struct("mates", "id", "value")).alias("best")
    )
    leaders = stored(leaders.select("group", "best.id", "best.value"), "leaders")
    roots = connected_components(
        _find_verified_links(neighbours.drop("mates"), leaders, similarity)
    )

    component = when(col("doc_id").isNotNull(), coalesce("root", "id", "doc_id"))
    return (
        sketches.select(col("id").alias("doc_id"), "n_shingles", "digest")
        .join(originals.select("digest", "id"), "digest", "left")
        .join(roots, "id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`near_duplicates` keeps."""
    copies = find_near_duplicates(docs, similarity, index).where("NOT kept")
    copies = stored(copies.select("doc_id"), "copies")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def _find_candidate_groups(signed: DataFrame, index: HammingIndex) -> DataFrame:
    """``(id, mates, group)``: the components of the graph of all pairs within the radius.

    ``mates`` counts the entries in a document's buckets; it is highest for the text from which
    the others were derived.
    """
    entries = index.buckets(signed)
    buckets = entries.groupBy("group").agg(
        F.min("id").alias("id"), count("*").alias("size")
    )
    buckets = stored(buckets.where("size > 1"), "buckets")
    entries = stored(entries.join(buckets.drop("id"), "group"), "entries")

    signatures = signed.toDF("id", "value")
    members, leaders = (
        rows.drop("size").join(signatures, "id") for rows in (entries, buckets)
    )
    roots = connected_components(_find_verified_links(members, leaders, index))
    groups = roots.selectExpr("explode(array(id, root)) AS id", "root AS group")
    return (
        entries.groupBy("id")
        .agg(F.sum("size").alias("mates"))
        .join(groups.distinct(), "id")
    )


def _find_verified_links(
    members: DataFrame, leaders: DataFrame, rule: HammingIndex | ShingleSimilarity
) -> DataFrame:
    """Enough links to connect all members of a group that ``rule`` connects.

    Both inputs are ``(group, id, value)``. Every member is compared with its group's leader. Only
    those that this leaves unlinked are compared with all others, tile by tile.
    """

    @arrow_udf("boolean")
    def is_linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(rule.pairwise(left, right))

    def link_tile(tile: Tile) -> dict:
        linked = tile.once(rule.matrix(tile.left["value"], tile.right["value"]))
        return dict(zip(("id", "leader"), find_local_roots(*tile.ends(linked))))

    leaders = leaders.selectExpr("group", "id AS leader", "value AS leader_value")
    followers = members.join(leaders, "group").where("id != leader")
    followers = followers.withColumn("settled", is_linked("value", "leader_value"))
    followers = stored(followers.drop("leader_value"), "followers")
    tiles = replicate_to_tiles(followers.drop("leader"), _block_fraction(col("value")))
    direct = followers.where("settled").select("id", "leader")
    return direct.union(map_tiles(tiles, link_tile, "id long, leader long"))


def _block_fraction(value: Column) -> Column:
    return greatest(lit(1 / _BLOCK_ROWS), octet_length(value) / _BLOCK_BYTES)
