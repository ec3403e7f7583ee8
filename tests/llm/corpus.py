"""Test corpus builders and pure-Python reference implementations of the operators.

All text is synthetic, generated from random syllables.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka to ri mu ne sa ko ta mi ru".split(),
    "bb": "sch ung ber keit lich pf tz ö ach ver".split(),
    "cc": "eau oi é ment que aux è ç ier elle".split(),
    "dd": "ло на ст при во ко ть же ми ду".split(),
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def apply_random_edits(text: str, seed: object, n_edits: int = 1) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=6))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, lang) tuples."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clash")))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_shingles(items: Sequence, width: int) -> set[tuple]:
    starts = range(max(len(items) - width + 1, 1)) if items else ()
    return {tuple(items[start : start + width]) for start in starts}


def is_similar(one: set, other: set) -> bool:
    return bool(one) and 100 * len(one & other) >= 80 * len(one | other)


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(values: Mapping, is_match: Callable[..., bool]) -> list[tuple]:
    return [
        (a, b) for a, b in combinations(values, 2) if is_match(values[a], values[b])
    ]
