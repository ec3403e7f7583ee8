"""Removing lines that repeat, exactly or nearly, anywhere in a corpus. DataFrame functions only.

Equal lines are merged first. Every distinct line gets a MinHash signature of its character
shingles, lines that agree in a band of it are verified by exact Jaccard similarity, and union-find
joins the verified pairs. Of each component, only the line that comes first in the corpus stays.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_size,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeline.llm.cluster import write_scratch_table, stored, materialize_step
from gaugeline.llm.tiles import TILE_KEY, replicate_to_tiles
from gaugeline.operators.components import connected_components

# Where a line stands. ``version`` is a hash of the text, which tells apart rows that share an id.
_LINE_ID_COLUMNS = ("doc_id", "version", "line_no")

_TRIM_CHARS = " \t\r\v\f"
# At a fixed width, a shingle is found without scanning its line.
_ENCODING, _CHAR_BYTES = "UTF-16LE", 2
_SHINGLES_PER_ROW = 24
# How many shingles of a line are expected under the ceiling below which its minima are sought.
_UNDER_CEILING = 12
_BLOCK_ROWS = 256
# The 64-bit words of a bitmap in which each of a follower's changes flips one bit.
_PARITIES = [f"parity_{n}" for n in range(16)]
# A broadcast Bloom filter has at most four million words, however many keys it holds.
_FILTER_WORD_BITS = 22


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are linked if the Jaccard similarity of their shingles is ``percent`` or more.

    Shingles are runs of ``shingle_chars`` characters, compared as 64-bit hashes; a shorter line is
    a single shingle, and emoji and other characters beyond U+FFFF count as two. The default bands
    find about 99.5 % of the pairs at a similarity of 0.8 (99 % for lines of a few words), and
    nearly all at 0.9.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 10
    band_rows: int = 4

    def last_start(self, chars: Column) -> Column:
        return greatest(length(chars) - _CHAR_BYTES * self.shingle_chars + 1, lit(1))

    def shingle(self, chars: Column, start: Column) -> Column:
        return xxhash64(substring(chars, start, _CHAR_BYTES * self.shingle_chars))

    def shingles(self, line: Column | str) -> Column:
        """All shingles of a line, with repeats."""

        def shingles(chars: Column) -> Column:
            starts = sequence(lit(1), self.last_start(chars), lit(_CHAR_BYTES))
            return transform(starts, lambda start: self.shingle(chars, start))

        # As a lambda's argument, the line is encoded once and not for every shingle.
        return transform(array(encode(line, _ENCODING)), shingles)[0]

    def links(self, sizes: Column, unshared: Column) -> Column:
        """Whether two sets are linked, from their added sizes and what only one of them has."""
        sizes = sizes.cast("long")
        return 100 * (sizes - unshared) >= self.percent * (sizes + unshared)


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Rewrite ``text`` without repeated lines, and add or replace ``n_lines`` and ``n_removed``.

    Lines end at line feeds and are compared without the white space around them. The line that
    stays is the first by ``doc_id``, null ids first, and then by position. Blank lines always stay,
    and a null text stays null. Rows keep their other columns. A text that loses all other lines is
    returned blank, or not at all with ``drop_emptied``. Repeated rows are one document, and each
    gets its result.
    """
    kept = materialize_step(
        partial(_find_kept_lines, similarity=similarity), docs, "kept-lines"
    )
    return _rewrite_documents(docs, kept.rows, drop_emptied)


def _find_kept_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """``(doc_id, version, kept)``: the numbers of the lines that come first in their component."""
    signed = _build_line_signatures(docs, similarity)
    copies = _find_near_duplicate_lines(_candidates(signed, docs), similarity).select(
        "id.*"
    )
    kept = signed.join(
        copies,
        [signed[name].eqNullSafe(copies[name]) for name in _LINE_ID_COLUMNS],
        "anti",
    )
    return kept.groupBy("doc_id", "version").agg(collect_list("line_no").alias("kept"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """``(id, line)`` for each line that is not blank, where ``id`` is its place."""
    versions = docs.select("doc_id", xxhash64("text").alias("version"), "text")
    trimmed = transform(split("text", "\n"), _trim_line)
    lines = versions.select(
        "doc_id", "version", posexplode(trimmed).alias("line_no", "line")
    )
    return lines.where(col("line") != "").select(
        struct(*_LINE_ID_COLUMNS).alias("id"), "line"
    )


def _lookup_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add the ``line`` to ``places(id, ...)``. Texts that have none of them are not split."""
    texts = _apply_bloom_filter(
        docs.select("doc_id", "text"), places.select("id.doc_id"), "doc_id"
    )
    return _bloom_join(_explode_lines(texts), places, "id")


def _trim_line(line: Column) -> Column:
    """Trimming walks the whole line, so it is left to lines that start or end in a low byte."""
    raw, space = line.cast("binary"), lit(b" ")
    is_bare = (substring(raw, 1, 1) > space) & (substring(raw, -1, 1) > space)
    return when(is_bare, line).otherwise(btrim(line, lit(_TRIM_CHARS)))


def _build_line_signatures(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """The first place of each distinct line, with a ``number`` and the ``buckets`` of its bands.

    A minimum is found faster if it seldom changes on the way, so each starts at a low ceiling. A
    line with no shingle under that in some order, such as one that repeats itself, is signed again.
    """
    first = stored(
        _compute_minhash_buckets(_explode_lines(docs), similarity, _UNDER_CEILING),
        "lines",
    )
    missed = first.where("NOT complete").select(struct(*_LINE_ID_COLUMNS).alias("id"))
    if missed.isEmpty():
        return first
    again = stored(
        _compute_minhash_buckets(_lookup_lines(docs, missed), similarity), "lines"
    )
    return first.where("complete").union(
        again.withColumn("number", bitwise_not("number"))
    )


def _compute_minhash_buckets(
    lines: DataFrame, similarity: LineSimilarity, under_ceiling: float = inf
) -> DataFrame:
    """Sign each distinct line. Its buckets are ``complete`` if no minimum stayed at the ceiling.

    Both aggregations start their key with the line's digest, so only the first one shuffles.
    """
    digest = {"digest": xxhash64("line"), "check": xxhash64(lit(1), "line")}
    distinct = lines.withColumns(digest).groupBy(*digest)
    distinct = distinct.agg(F.min("id").alias("id"), F.first("line").alias("line"))
    key = (*digest, *_LINE_ID_COLUMNS)
    chars = col("chars")

    # Several shingles share a row, which spares most updates of the aggregate.
    starts = sequence(lit(1), col("last"), lit(_CHAR_BYTES * _SHINGLES_PER_ROW))
    shingles = {
        f"shingle_{n}": similarity.shingle(
            chars, least(col("start") + _CHAR_BYTES * n, "last")
        )
        for n in range(_SHINGLES_PER_ROW)
    }
    minima = {
        f"min_{n}": f"min(least(ceiling, {', '.join(map(order.format, shingles))}))"
        for n, order in enumerate(_permutation_templates(similarity))
    }
    bands = (list(minima)[band :: similarity.bands] for band in range(similarity.bands))
    share = under_ceiling * _CHAR_BYTES / (col("last") + 1)
    ceiling = coalesce(((share - 0.5) * 2.0**64).try_cast("long"), lit((1 << 63) - 1))
    return (
        distinct.select(*digest, "id.*", encode("line", _ENCODING).alias("chars"))
        .withColumn("last", similarity.last_start(chars))
        .withColumn("ceiling", ceiling)
        .withColumn("start", explode(starts))
        .select(
            *key,
            "ceiling",
            *(shingle.alias(name) for name, shingle in shingles.items()),
        )
        .groupBy(*key, "ceiling")
        .agg(*(expr(minimum).alias(name) for name, minimum in minima.items()))
        .select(
            *_LINE_ID_COLUMNS,
            monotonically_increasing_id().alias("number"),
            array(*(xxhash64(*band) for band in bands)).alias("buckets"),
            (array_max(array(*minima)) < col("ceiling")).alias("complete"),
        )
    )


def _permutation_templates(similarity: LineSimilarity) -> Iterator[str]:
    """SQL templates, each of which puts the shingle hashes in another order.

    A band's XOR masks are spread evenly over the 64-bit range, so its minima come from different
    shingles. Each band leads with other bits, which keeps the bands of a short line independent.
    """
    rng = random.Random(0)
    count = similarity.bands * similarity.band_rows
    for n in range(count):
        mask = ((n << 64) + rng.getrandbits(64)) // count - (1 << 63)
        shift = 3 * (n % similarity.bands) % 32
        yield f"shiftleft({{}} ^ {mask >> shift:d}L, {shift})"


def _candidates(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, line, buckets, mates)`` of the lines that share a bucket, with only such buckets.

    ``mates`` counts the entries in them; it is highest for the line that others were derived from.
    """
    entries = signed.select("number", explode("buckets").alias("bucket"))
    shared = write_scratch_table(
        entries.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    sharing = stored(
        _bloom_join(entries, shared.rows, "bucket")
        .groupBy("number")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("mates"))
        .join(signed.select("number", struct(*_LINE_ID_COLUMNS).alias("id")), "number")
        .drop("number"),
        "sharing",
    )
    shared.remove()
    return stored(_lookup_lines(docs, sharing).dropDuplicates(["id"]), "candidates")


def _bloom_join(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """An inner join that shuffles only the ``rows`` which pass a Bloom filter of the other keys."""
    return _apply_bloom_filter(rows, few, key).join(few, key)


def _apply_bloom_filter(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose key is among ``few``, and the odd other one that passes a Bloom filter.

    The filter is a table of 64-bit words, in each of which a key sets three bits.
    """
    word = f"shiftrightunsigned(xxhash64({key}), {64 - _FILTER_WORD_BITS})"
    bits = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {6 * n}) & 63))" for n in range(3)
    )
    words = few.groupBy(expr(word).alias("word")).agg(bit_or(expr(bits)).alias("bits"))
    may_match = expr(f"word = {word} AND (({bits}) & ~bits) = 0")
    return rows.join(broadcast(words), may_match, "left_semi")


def _find_near_duplicate_lines(
    candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """The ``id`` of each distinct line that links, directly or not, to an earlier one.

    First every line is verified against the leaders of its buckets, which settles groups of close
    copies in linear time. Then the followers outside a leader's component meet all its others.
    """
    followers = stored(_diff_against_leaders(candidates, similarity), "followers")
    is_close = similarity.links(col("size") + col("leader_size"), size("changes"))
    roots = connected_components(followers.where(is_close).select("id", "leader"))

    members = (
        followers.join(roots, "id", "left")
        .join(roots.toDF("leader", "leader_root"), "leader", "left")
        .withColumn("root", coalesce("root", "id"))
        .withColumn("settled", col("root") == coalesce("leader_root", "leader"))
        .join(stored(_build_parity_bitmaps(followers), "parities"), "number")
        .withColumnRenamed("leader", "group")
        .select(
            "group", "id", "root", "settled", "buckets", "size", "changes", *_PARITIES
        )
    )
    tiles = replicate_to_tiles(members, lit(1 / _BLOCK_ROWS))
    return roots.union(
        connected_components(_find_links_in_tiles(tiles, similarity))
    ).select("id")


def _diff_against_leaders(
    candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Each line once for each of its leaders, with the ``changes`` between their shingle sets.

    Two followers differ in exactly the shingles that are among the changes of only one of them. So
    they can be compared by these short lists, without being cut into shingles again.
    """
    members = candidates.withColumn("bucket", explode("buckets"))
    leader = F.max(struct("mates", "id"))["id"].alias("leader")
    leaders = stored(members.groupBy("bucket").agg(leader), "leaders")
    pairs = (
        members.join(leaders, "bucket")
        .where("id != leader")
        .select("id", "leader")
        .distinct()
    )
    own, led = col("own"), col("led")
    # Behind a generator the shingles are built once, however often they are mentioned.
    shingles = similarity.shingles("line").alias("own"), similarity.shingles(
        "other"
    ).alias("led")
    return (
        pairs.join(candidates, "id")
        .join(candidates.selectExpr("id AS leader", "line AS other"), "leader")
        .select("id", "leader", "buckets", inline(array(struct(*shingles))))
        .withColumns({"added": array_except(own, led), "lost": array_except(led, own)})
        .withColumn("leader_size", size(array_distinct(led)))
        .withColumn("size", col("leader_size") + size("added") - size("lost"))
        .withColumn("changes", concat("added", "lost"))
        .drop("own", "led", "added", "lost")
        .withColumn("number", monotonically_increasing_id())
    )


def _build_parity_bitmaps(followers: DataFrame) -> DataFrame:
    """Each follower's bitmap. Two followers differ in at least as many shingles as bits."""
    change = col("change")
    word = pmod(change, len(_PARITIES))
    bit = expr("shiftleft(1L, int(change >>> 58))")
    flips = followers.select("number", explode_outer("changes").alias("change"))
    flips = flips.select("number", word.alias("word"), bit.alias("bit"))
    words = (
        expr(f"bit_xor(IF(word = {n}, bit, 0)) {name}")
        for n, name in enumerate(_PARITIES)
    )
    return flips.groupBy("number").agg(*words)


def _find_links_in_tiles(tiles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Pairs of roots to unite. Lines are verified inside the join, so only links leave it.

    Their changes are intersected only if their bitmaps leave room for a link.
    """
    one = tiles.where("block = low_block").alias("one")
    other = tiles.where("block = high_block").alias("other")
    same_tile = [col(f"one.{name}") == col(f"other.{name}") for name in TILE_KEY]
    is_due = expr("""one.root != other.root
        AND (one.low_block < one.high_block OR one.id < other.id)
        AND arrays_overlap(one.buckets, other.buckets)""")
    changes = col("one.changes"), col("other.changes")
    unshared = sum(map(size, changes)) - 2 * size(array_intersect(*changes))
    flipped = expr(
        " + ".join(f"bit_count(one.{name} ^ other.{name})" for name in _PARITIES)
    )
    sizes = col("one.size") + col("other.size")
    may_link = similarity.links(sizes, flipped)
    is_linked = similarity.links(sizes, unshared)
    return one.join(other, [*same_tile, may_link, is_due, is_linked]).select(
        col("one.root").alias("one"), col("other.root").alias("other")
    )


def _rewrite_documents(
    docs: DataFrame, kept: DataFrame, drop_emptied: bool
) -> DataFrame:
    """``docs`` with only its blank lines and those in ``kept(doc_id, version, kept)``."""
    rows = docs.select(struct("*").alias("row"), xxhash64("text").alias("row_version"))
    rows = rows.join(
        kept, expr("row.doc_id <=> doc_id AND row_version = version"), "left"
    )
    if drop_emptied:
        had_lines = coalesce(col("row.text").rlike(f"[^{_TRIM_CHARS}\n]"), lit(False))
        rows = rows.where(col("kept").isNotNull() | ~had_lines)
    rows = rows.select("row", "kept", split("row.text", "\n").alias("lines"))

    blanks = transform(
        "lines", lambda line, number: when(_trim_line(line) == "", number)
    )
    staying = concat(array_compact(blanks), coalesce("kept", array()))
    rows = rows.withColumn("kept", sort_array(staying))
    text = array_join(transform("kept", lambda number: col("lines")[number]), "\n")
    n_lines, n_kept = (
        zeroifnull(array_size(name)).cast("long") for name in ("lines", "kept")
    )
    row = col("row").withField("text", text).withField("n_lines", n_lines)
    return rows.select(
        row.withField("n_removed", n_lines - n_kept).alias("row")
    ).select("row.*")
