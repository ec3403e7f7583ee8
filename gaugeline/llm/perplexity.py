"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In the Chinese restaurant process representation, each context (the preceding word) is a restaurant
whose customers are the tokens that follow it. Each of its tables contributes one customer to a
shared parent restaurant, whose base distribution is uniform over the vocabulary plus one unknown
word. Table counts are drawn by Gibbs sampling, and a token's probability is its predictive
probability averaged over the samples.

The model is never broadcast or collected. It is partitioned into the cells of a bigram grid, which
resample their table counts in parallel and synchronise restaurant totals after each sweep, as in
approximate distributed Gibbs sampling (Newman et al., 2009). For scoring, each token is shuffled to
the cell that holds its bigram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    zeroifnull,
)

from gaugeline.llm.arrays import splitmix64, counts_to_offsets, pack, unpack
from gaugeline.llm.bigram_grid import (
    BigramGrid,
    Bigrams,
    groups,
    merge_counts,
    iter_runs,
)
from gaugeline.llm.cluster import BATCH_BYTES, map_texts, write_scratch_table, stored
from gaugeline.llm.seating import sample_table_counts
from gaugeline.runtime import ScratchTable

_MIN_GRID_SIDE = 3
_BYTES_PER_TOKEN = 3
# Partial sums of logarithms are shuffled as fixed-point integers with this scale factor.
_LOG_FIXED_POINT_SCALE = 2.0**34

_COUNTS_SCHEMA = "cell long, tokens long, block binary"
# ``pairs`` holds a cell's bigrams and their counts; ``learned`` holds the statistics for scoring.
_CELLS_SCHEMA = "cell long, tokens long, pairs binary, tables binary, learned binary"
_REPORTS_SCHEMA = "is_word boolean, stripe long, cell long, block binary"
_TOTALS_SCHEMA = (
    f"{_REPORTS_SCHEMA}, vocabulary long, parent_customers long, parent_tables long"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters and Gibbs sampler settings.

    The first ``burn_in`` samples are discarded, and the next ``samples`` are averaged. The context
    discount is estimated from the number of bigrams seen once and twice (Ney, Essen and Kneser,
    1994). There is one cell, and therefore one task, per ``cell_bytes`` of text.
    """

    strength: float = 1.0
    parent_discount: float = 0.5
    parent_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    cell_bytes: int = 16 << 20


def score_documents(
    docs: DataFrame, is_train: str | Column = "true", model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the rows matching the ``is_train`` predicate, then score all rows.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended; a null
    or empty text yields only the end token. The result has, per ``doc_id``:

    - ``n_tokens``, and ``n_known``, the number of those that occur in the training data;
    - ``train_tokens``, the total number of training tokens;
    - ``score``, the model's log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``, the log10 probability under an add-one smoothed unigram baseline.

    Rows that share an id are aggregated as one document. Rows with a null id are used for training
    but not scored. Without training rows, every token is out of vocabulary and all scores are 0.
    """
    is_train = coalesce(
        expr(is_train) if isinstance(is_train, str) else is_train, lit(False)
    )
    texts = docs.select(col("doc_id").cast("long"), "text", is_train.alias("train"))
    total_bytes = texts.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    grid = BigramGrid(max(_MIN_GRID_SIDE, ceil(sqrt(total_bytes / model.cell_bytes))))

    blocks = map_texts(texts, grid.count_blocks, _COUNTS_SCHEMA, BATCH_BYTES)
    schema = f"{_CELLS_SCHEMA}, customers long, once long, twice long"
    cells = write_scratch_table(
        blocks.groupBy("cell").applyInArrow(_init_cell, schema), "cells"
    )
    train_tokens, singletons, doubletons = _sum_columns(
        cells.rows, "customers", "once", "twice"
    )
    discount = min(max((singletons + 1) / (singletons + 2 * doubletons + 2), 0.1), 0.95)
    cells, vocab_size = _run_gibbs_sampler(cells, _GibbsSweep(model, grid, discount))

    scores = _score_texts(texts.dropna(subset="doc_id"), cells.rows, grid, model)
    cells.remove()
    base_score = col("log_counts") - col("n_tokens") * log10(
        train_tokens + vocab_size + 1
    )
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs iteration: synchronise totals, then resample table counts.

    The last three fields describe the parent restaurant.
    """

    model: PitmanYor
    grid: BigramGrid
    discount: float
    number: int = 0
    vocabulary: int = 0
    parent_customers: int = 0
    parent_tables: int = 0

    @property
    def new_word_weight(self) -> float:
        """The parent restaurant's new-table weight for any single word."""
        total_weight = (
            self.model.parent_strength + self.model.parent_discount * self.parent_tables
        )
        return total_weight / (self.vocabulary + 1)

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each cell's customer and table counts per context and per word, split by stripe."""
        for cell in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            [cell] = cell.to_pylist()
            bigrams, [customers] = Bigrams.unpack(cell["pairs"])
            columns, partials = (customers, *unpack(cell["tables"])), []
            axes = zip(
                (False, True), (bigrams.contexts, bigrams.words), bigrams.positions
            )
            for is_word, words, indices in axes:
                sums, stripes = [
                    np.bincount(indices, c) for c in columns
                ], self.grid.stripe(words)
                partials += (
                    {
                        "is_word": is_word,
                        "stripe": stripes[start],
                        "cell": cell["cell"],
                        "block": pack(
                            *(column[start:end] for column in (words, *sums))
                        ),
                    }
                    for start, end in iter_runs(stripes)
                )
            yield pa.RecordBatch.from_pylist(partials)

    def add_up(self, partials: pa.Table) -> pa.Table:
        """Sum a stripe's partial counts, resample parent tables, and return totals for each cell."""
        is_word = partials["is_word"][0].as_py()
        stripe = partials["stripe"][0].as_py()
        parts = [unpack(block) for block in partials["block"].to_pylist()]
        words, *columns = map(np.concatenate, zip(*parts))
        word_idx = np.unique(words, return_inverse=True)[1]
        customers, tables = (
            np.bincount(word_idx, column).astype(np.int64) for column in columns
        )

        # A word's table count across all contexts is its customer count in the parent restaurant.
        parent_customers = tables * is_word
        rng = self._rng(0, stripe)
        weight_fn = _constant_weight(self.new_word_weight)
        parent_tables = sample_table_counts(
            parent_customers,
            parent_customers,
            self.model.parent_discount,
            weight_fn,
            rng,
        )

        idx_by_cell = np.split(
            word_idx, counts_to_offsets([len(part[0]) for part in parts])[1:-1]
        )
        is_first = np.arange(len(parts)) == 0
        return pa.table(
            {
                **{name: partials[name] for name in ("is_word", "stripe", "cell")},
                "block": [
                    pack(customers[idx], tables[idx], parent_tables[idx])
                    for idx in idx_by_cell
                ],
                "vocabulary": is_first * np.count_nonzero(parent_customers),
                "parent_customers": is_first * parent_customers.sum(),
                "parent_tables": is_first * parent_tables.sum(),
            }
        )

    def reseat(self, cells: pa.Table, totals: pa.Table) -> pa.Table:
        """Update a cell's mean probabilities (after burn-in) and resample its table counts."""
        model, discount, [cell] = self.model, self.discount, cells.to_pylist()
        bigrams, [customers] = Bigrams.unpack(cell["pairs"])
        [tables], (context_idx, word_idx) = unpack(cell["tables"]), bigrams.positions
        context_customers, context_tables, _ = _concat_totals(totals, is_word=False)
        word_counts, parent_customers, parent_tables = _concat_totals(
            totals, is_word=True
        )
        backoff_weight = (model.strength + discount * context_tables)[context_idx]
        parent_weight = (
            parent_customers
            - model.parent_discount * parent_tables
            + self.new_word_weight
        )[word_idx]
        parent_total = model.parent_strength + self.parent_customers

        if self.number >= model.burn_in:
            mean = (
                customers
                - discount * tables
                + backoff_weight * parent_weight / parent_total
            )
            mean /= ((model.strength + context_customers) * model.samples)[context_idx]
            if self.number > model.burn_in:
                mean += _unpack_learned_stats(cell)[1]
            cell["learned"] = pack(word_counts, mean.astype(np.float32).view(np.int32))

        def compute_table_weight(
            dish_idx: np.ndarray, n_tables: np.ndarray
        ) -> np.ndarray:
            delta = n_tables - tables[dish_idx]
            word_weight = np.maximum(
                parent_weight[dish_idx] + delta, (1 - model.parent_discount) * n_tables
            )
            return (
                (backoff_weight[dish_idx] + discount * delta)
                * word_weight
                / parent_total
            )

        if self.number + 1 < model.burn_in + model.samples:
            rng = self._rng(1, cell["cell"])
            cell["tables"] = pack(
                sample_table_counts(
                    customers, tables, discount, compute_table_weight, rng
                )
            )
        return pa.Table.from_pylist([cell])

    def _rng(self, level: int, partition_id: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same samples."""
        return np.random.default_rng(
            [self.model.seed, self.number, level, partition_id]
        )


def _init_cell(blocks: pa.Table) -> pa.Table:
    """Merge a cell's bigram counts and initialise table counts to typical Pitman-Yor values."""
    bigrams, customers = merge_counts(blocks["block"].to_pylist())
    cell = {
        "cell": blocks["cell"][0].as_py(),
        "tokens": blocks["tokens"].to_numpy().sum(),
        "pairs": bigrams.pack(customers),
        "tables": pack(np.rint(customers**0.8)),
        "learned": b"",
        "customers": customers.sum(),
        "once": np.count_nonzero(customers == 1),
        "twice": np.count_nonzero(customers == 2),
    }
    return pa.Table.from_pylist([cell])


def _run_gibbs_sampler(
    cells: ScratchTable, sweep: _GibbsSweep
) -> tuple[ScratchTable, int]:
    """Run all Gibbs sweeps and return the fitted cells and the vocabulary size."""
    parent_cols = ("vocabulary", "parent_customers", "parent_tables")
    for iteration in range(sweep.model.burn_in + sweep.model.samples):
        sweep = replace(sweep, number=iteration)
        partials = cells.rows.select("cell", "pairs", "tables").mapInArrow(
            sweep.report, _REPORTS_SCHEMA
        )
        totals = partials.groupBy("is_word", "stripe").applyInArrow(
            _as_function(sweep.add_up), _TOTALS_SCHEMA
        )
        totals = write_scratch_table(totals, "totals")
        sweep = replace(
            sweep, **dict(zip(parent_cols, _sum_columns(totals.rows, *parent_cols)))
        )

        state = cells.rows.select(
            "cell", "tokens", "pairs", "tables", "learned"
        ).groupBy("cell")
        cogrouped = state.cogroup(totals.rows.drop(*parent_cols).groupBy("cell"))
        resampled = write_scratch_table(
            cogrouped.applyInArrow(_as_function(sweep.reseat), _CELLS_SCHEMA), "cells"
        )
        totals.remove()
        cells.remove()
        cells = resampled
    return cells, sweep.vocabulary


def _score_texts(
    texts: DataFrame, cells: DataFrame, grid: BigramGrid, model: PitmanYor
) -> DataFrame:
    """Compute token counts and log sums per document.

    To limit skew, a cell with a very frequent bigram is replicated, using ``lane`` as a salt.
    """
    n_salts = F.ceil(col("tokens") * _BYTES_PER_TOKEN / model.cell_bytes)
    salt_counts = dict(cells.where(n_salts > 1).select("cell", n_salts).collect())
    schema = "cell long, lane long, block binary"
    tokens = map_texts(
        texts, lambda batch: grid.token_blocks(batch, salt_counts), schema, BATCH_BYTES
    )
    salt = explode(sequence(lit(0), n_salts - 1)).alias("lane")
    replicas = cells.select("cell", salt, "pairs", "learned").groupBy("cell", "lane")
    partials = replicas.cogroup(tokens.groupBy("cell", "lane")).applyInArrow(
        lambda cell, blocks: _score_cell(cell, blocks, grid.side**2),
        "bucket long, block binary",
    )
    return stored(
        partials.groupBy("bucket").applyInArrow(_sum_by_document, _SCORES_SCHEMA),
        "scores",
    )


def _score_cell(cells: pa.Table, blocks: pa.Table, n_buckets: int) -> pa.Table:
    """Compute a cell's partial sums per document, packed into one block per document bucket."""
    [cell] = cells.to_pylist()
    bigrams = Bigrams.unpack(cell["pairs"])[0]
    word_counts, probabilities = _unpack_learned_stats(cell)
    log_counts = np.log10(word_counts + 1)
    partials = [np.zeros((5, 0), np.int64)]
    for block in blocks["block"]:
        tokens, (doc_ids, doc_idx) = Bigrams.unpack(block.as_py())
        keys = tokens.keys_among(bigrams.contexts, bigrams.words)
        token_log_counts = log_counts[keys % len(bigrams.words)]
        log_probs = np.log10(
            probabilities[bigrams.keys.searchsorted(keys)], dtype=np.float64
        )
        n_known = np.bincount(doc_idx[token_log_counts > 0], minlength=len(doc_ids))
        log_sums = np.array(
            [
                np.bincount(doc_idx, token_log_counts),
                np.bincount(doc_idx, np.maximum(-log_probs, 0)),
            ]
        )
        log_sums = np.rint(log_sums * _LOG_FIXED_POINT_SCALE).astype(np.int64)
        partials.append(np.array([doc_ids, np.bincount(doc_idx), n_known, *log_sums]))
    sums = np.concatenate(partials, axis=1)
    packed = {
        bucket: pack(*sums[:, idx])
        for bucket, idx in groups(splitmix64(sums[0]) % np.uint64(n_buckets))
    }
    columns = pa.array(list(packed), pa.int64()), pa.array(
        list(packed.values()), pa.binary()
    )
    return pa.table(list(columns), ["bucket", "block"])


def _sum_by_document(blocks: pa.Table) -> pa.Table:
    partials = np.concatenate(
        [unpack(block.as_py()) for block in blocks["block"]], axis=1
    )
    partials = partials[:, np.argsort(partials[0])]
    doc_ids, starts = np.unique(partials[0], return_index=True)
    n_tokens, n_known, log_counts, surprisal = np.add.reduceat(
        partials[1:], starts, axis=1
    )
    sums = {
        "log_counts": log_counts / _LOG_FIXED_POINT_SCALE,
        "score": -surprisal / _LOG_FIXED_POINT_SCALE,
    }
    return pa.table(
        {"doc_id": doc_ids, "n_tokens": n_tokens, "n_known": n_known, **sums}
    )


def _unpack_learned_stats(cell: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus count of each word and the mean probability of each bigram in a cell."""
    word_counts, bits = unpack(cell["learned"])
    return word_counts, bits.astype(np.int32).view(np.float32)


def _concat_totals(totals: pa.Table, is_word: bool) -> Iterator[np.ndarray]:
    """Concatenate the per-stripe totals for a cell's words or contexts, in the cell's order."""
    stripe_totals = totals.filter(totals["is_word"].to_numpy() == is_word).sort_by(
        "stripe"
    )
    return map(np.concatenate, zip(*map(unpack, stripe_totals["block"].to_pylist())))


def _constant_weight(weight: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    return lambda dish_idx, n_tables: np.full(
        np.broadcast(dish_idx, n_tables).shape, weight
    )


def _as_function(method: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap a bound method in a function so Spark does not mistake ``self`` for the grouping key."""
    if method.__code__.co_argcount == 2:
        return lambda table: method(table)
    return lambda left, right: method(left, right)


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]
