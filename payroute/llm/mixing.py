"""Temperature mixing: flatten the sources' token shares, then sample documents to match. Uses no Python UDFs.

A source's weight is proportional to its token share raised to an exponent: 1 keeps the natural mix and 0
weights all sources equally. Its documents are hashed into blocks. Each epoch reads the blocks in a new
seeded order until the source's token budget is reached, so no document repeats until all have been read.
A block's position in its source's read order is its ``turn``. These positions are derived from the document id,
so the plan needs only one row per source, recording the cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from payroute.functions.literals import sql_array, sql_double
from payroute.llm.text import WORD_PATTERN
from payroute.operators.ordering import add_row_numbers, add_running_totals
from payroute.runtime import staged

# Bisection steps per pass over the source totals. Each pass evaluates every midpoint those steps could visit.
STEPS_PER_PASS = 7
N_PASSES = 3

# Blocks per chunk when computing running totals of block sizes, so that a large source is spread across tasks.
TURNS_PER_CHUNK = 10_000

READ_ORDER_COLUMNS = ("progress", "key", "rank")


@dataclass(frozen=True)
class Mixture:
    """The chosen exponent and the resulting sampling plan.

    ``plan`` has one row per source, and ``units`` has one row per document with its token count.
    Both use ``key``, a struct wrapping the source, as the join key.
    """

    exponent: float
    plan: DataFrame
    units: DataFrame
    seed: int

    @property
    def sources(self) -> DataFrame:
        return self.plan.select("key.source", "source_tokens", "weight", "budget")

    @property
    def draws(self) -> DataFrame:
        """The sampled documents, with one row per document and epoch."""
        return self._drawn(self.units).select(
            "doc_id", "key.source", "epoch", "n_tokens", "weight", *READ_ORDER_COLUMNS
        )

    def schedule(self) -> DataFrame:
        """Return the draws with a consecutive ``position``, interleaving blocks so any long range matches the mix."""
        return add_row_numbers(self.draws, READ_ORDER_COLUMNS, "position").drop(
            *READ_ORDER_COLUMNS
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Sample the rows the plan was built from, returning them unchanged, once per draw and in schedule order."""
        keyed_df = docs.select(*_document_key_columns(docs), struct("*").alias("row"))
        return (
            self._drawn(keyed_df)
            .select("row", *READ_ORDER_COLUMNS)
            .orderBy(*READ_ORDER_COLUMNS)
            .select("row.*")
        )

    def _drawn(self, df: DataFrame) -> DataFrame:
        """Repeat each row per ``epoch`` that samples it. ``progress`` is the fraction of its source's block reads done."""
        planned_df = _assign_blocks(
            df.join(self.plan.where("last_turn IS NOT NULL"), "key"), self.seed
        )
        epochs_df = planned_df.withColumn(
            "epoch", explode(expr("sequence(0, int(last_turn div n_blocks))"))
        )
        before_cutoff = (
            "turn < last_turn OR turn = last_turn AND (stop IS NULL OR rank < stop)"
        )
        sampled_df = epochs_df.withColumn(
            "turn", _block_read_position(self.seed)
        ).where(before_cutoff)
        return sampled_df.withColumn(
            "progress", expr("(turn + 0.5D) / (last_turn + 1)")
        )


def plan_mixture(
    docs: DataFrame,
    evenness: float = 0.75,
    max_epochs: float = 4.0,
    token_budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 13,
) -> Mixture:
    """Plan a mixture with the largest exponent that reaches the target entropy, or the smallest ``max_epochs`` allows.

    ``evenness`` interpolates the target between the entropies of the natural (0) and uniform (1) distributions.
    ``max_epochs`` caps the ratio of each source's budget to its size. ``token_budget`` defaults to the corpus
    size, and ``tokens`` to the word count plus one end token. Every row counts as at least 1 token, including
    null and empty texts. Documents are never truncated: each source meets its budget to within half a
    document regardless of row order, and a document is included if exactly half of it fits.

    A null ``source`` is treated as a separate source. Within a source, rows with the same ``doc_id``, or with a
    null id and the same text, are sampled together. Other columns are ignored, and empty input returns an empty
    mixture with exponent 1.
    """
    if not 0 <= evenness <= 1 or block_tokens < 1:
        raise ValueError(
            "evenness must lie between 0 and 1, and block_tokens must be positive"
        )
    if tokens is None:
        tokens = regexp_count("text", lit(WORD_PATTERN)) + 1
    row_tokens_df = docs.select(
        *_document_key_columns(docs), greatest(tokens, lit(1)).alias("n_tokens")
    )
    doc_tokens_df = staged(
        row_tokens_df.groupBy("doc_id", "text_hash", "key").agg(
            expr("bigint(sum(n_tokens)) AS n_tokens")
        )
    )
    totals_df = staged(
        doc_tokens_df.groupBy("key").agg(F.sum("n_tokens").alias("source_tokens"))
    )

    exponent, norm, token_budget = _choose_exponent(
        totals_df, evenness, max_epochs, token_budget
    )
    weight = F.pow("source_tokens", exponent) / norm
    budget = F.round(weight * token_budget).cast("bigint")
    n_blocks = expr(
        f"shiftleft(1L, greatest(int(ceil(log2(source_tokens / {block_tokens}))), 0))"
    )
    sources_df = totals_df.withColumns(
        {"weight": weight, "budget": budget, "n_blocks": n_blocks}
    )
    return Mixture(
        exponent,
        staged(
            sources_df.join(
                _find_budget_cutoffs(doc_tokens_df, sources_df, seed), "key", "left"
            )
        ),
        doc_tokens_df,
        seed,
    )


def _document_key_columns(docs: DataFrame) -> list[Column]:
    """Return the document key: the id, a text hash for null ids, and the source in a struct for null-safe joins."""
    text_expr = "text" if "text" in docs.columns else "NULL"
    text_hash = expr(f"IF(doc_id IS NULL, xxhash64({text_expr}), NULL) AS text_hash")
    return [col("doc_id"), text_hash, struct("source").alias("key")]


def _choose_exponent(
    totals_df: DataFrame, evenness: float, max_epochs: float, token_budget: int | None
) -> tuple[float, float, int]:
    """Return the exponent, the normalizing constant for its weights, and the token budget.

    Entropy and repetition both increase as the exponent decreases, so one bisection finds whichever limit is hit first.
    """
    n_points = 2**STEPS_PER_PASS
    candidates = _evaluate_exponents(
        totals_df, [point / n_points for point in range(n_points + 1)]
    )
    if not candidates:
        return 1.0, 1.0, 0
    uniform, natural = candidates[0], candidates[-1]
    target_entropy = natural.entropy + evenness * (uniform.entropy - natural.entropy)
    budget = round(natural.norm) if token_budget is None else token_budget
    if not 0 <= budget <= max_epochs * natural.norm:
        raise ValueError(
            f"a budget of {budget:,} tokens cannot be met within {max_epochs} epochs"
        )
    if math.isclose(target_entropy, natural.entropy, abs_tol=1e-12):
        return 1.0, natural.norm, budget

    for passes_left in reversed(range(N_PASSES)):
        low, high = 0, n_points
        while high - low > 1:
            mid = (low + high) // 2
            limit_reached = (
                candidates[mid].entropy >= target_entropy
                or budget * candidates[mid].top_rate > max_epochs
            )
            low, high = (mid, high) if limit_reached else (low, mid)
        lower, upper = candidates[low], candidates[high]
        if passes_left:
            step = (upper.exponent - lower.exponent) / n_points
            candidates = _evaluate_exponents(
                totals_df,
                [lower.exponent + point * step for point in range(n_points + 1)],
            )
    chosen = upper if budget * lower.top_rate > max_epochs else lower
    return chosen.exponent, chosen.norm, budget


def _evaluate_exponents(totals_df: DataFrame, exponents: Sequence[float]) -> list[Row]:
    """Return the weights' ``norm``, ``entropy`` and ``top_rate`` (maximum weight per token), sorted by exponent."""
    exponents_sql = sql_array(map(sql_double, exponents), "double")
    exploded_df = totals_df.selectExpr(
        "source_tokens", f"explode({exponents_sql}) AS exponent"
    )
    metrics_df = (
        exploded_df.withColumn("raised", F.pow("source_tokens", "exponent"))
        .groupBy("exponent")
        .agg(
            expr("sum(raised) AS norm"),
            expr("ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised) AS entropy"),
            expr("max(raised / source_tokens) / sum(raised) AS top_rate"),
        )
    )
    return sorted(metrics_df.collect())


def _assign_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Hash each document into a ``block`` of its source, and add ``rank``, its sort key within that block."""
    doc_hash = xxhash64(lit(seed), "doc_id", "text_hash")
    return df.withColumns(
        {
            "block": pmod(doc_hash, "n_blocks"),
            "rank": struct(doc_hash.alias("draw"), "doc_id"),
        }
    )


def _block_read_position(seed: int) -> Column:
    """Return the total number of blocks a source reads before it reaches ``block`` in ``epoch``.

    ``n_blocks`` is a power of two, so an XOR mask, an odd factor and a shift, all seeded per epoch, permute the blocks.
    """
    mask, factor, shift = (f"xxhash64({seed}, key, epoch, {salt})" for salt in range(3))
    permuted_index = f"((block ^ pmod({mask}, n_blocks)) * (pmod({factor}, {2**24}) | 1) + pmod({shift}, n_blocks)) % n_blocks"
    return expr(f"epoch * n_blocks + {permuted_index}")


def _find_budget_cutoffs(
    doc_tokens_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Return the cutoff for each source with a positive budget.

    ``last_turn`` is the block read that exhausts the budget, and ``stop`` is its first excluded ``rank``, if any.
    All epochs but the last are read in full, and only the documents in each source's last block are sorted.
    """
    blocked_df = _assign_blocks(
        doc_tokens_df.join(sources_df.select("key", "n_blocks"), "key"), seed
    )
    block_sizes_df = (
        blocked_df.groupBy("key", "block")
        .agg(F.sum("n_tokens").alias("size"))
        .join(sources_df, "key")
    )
    reads_df = block_sizes_df.withColumn(
        "epoch", expr("int((budget - 1) div source_tokens)")
    ).withColumn("turn", _block_read_position(seed))
    reads_df = add_running_totals(
        reads_df.where("budget > 0"),
        ["key"],
        "turn",
        expr(f"turn div {TURNS_PER_CHUNK}"),
        ["size"],
    )
    reads_df = reads_df.withColumn(
        "room", expr("budget - epoch * source_tokens - size_below")
    )
    last_blocks_df = staged(
        reads_df.where("room BETWEEN 1 AND size").selectExpr(
            "key", "block", "turn AS last_turn", "room"
        )
    )

    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("key").orderBy("rank")
    )
    cumulative_df = blocked_df.join(last_blocks_df, ["key", "block"]).withColumn(
        "read", cumulative_tokens
    )
    return cumulative_df.groupBy("key", "last_turn").agg(
        expr("min(if(2 * read - n_tokens > 2 * room, rank, NULL)) AS stop")
    )
