"""Quality filtering rules calibrated to guarantee a maximum false rejection rate.

The rules tighten together over a fixed grid of strictness levels. For each stratum, labelled documents give an
exact binomial (Clopper-Pearson) upper bound on each level's false rejection rate, and only levels whose
bound is within the limit are eligible ("learn then test"; Angelopoulos et al., 2021). The error
probability is divided among the strata (Bonferroni). Levels are nested and tested from lax to strict,
which needs no further correction.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrow_udf,
    col,
    create_map,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from payroute.functions.literals import sql_array, sql_double
from payroute.llm.text import utf8
from payroute.runtime import staged

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
N_LEVELS = 32


@dataclass(frozen=True)
class QualityRule:
    """A threshold on ``measure``, a SQL expression over the signals, with cutoffs from ``lax`` to ``strict``."""

    name: str
    measure: str
    lax: float
    strict: float

    def cutoffs(self) -> str:
        """Return a SQL array with the cutoff for each level, starting at level 1."""
        return sql_array(
            map(sql_double, np.geomspace(self.lax, self.strict, N_LEVELS)), "double"
        )

    def levels_passed(self) -> Column:
        """Count the levels the document passes. Nulls and values equal to the cutoff pass."""
        violation_sql = (
            f"({self.measure}) {'>' if self.strict < self.lax else '<'} cutoff"
        )
        return expr(
            f"{N_LEVELS} - size(filter({self.cutoffs()}, cutoff -> {violation_sql}))"
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.1),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.4),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.4),
    QualityRule("upper_case", "try_divide(n_upper_words, n_words)", 0.95, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 100.0, 10.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.2, 3.0),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, signals, ``base_failed``, ``kept``, ``failed_rules`` and ``risk_bound``.

    Texts that are null, have under 50 words or have over half their words in repeated trigrams always fail. For
    the other good documents, the rejection rate is at most ``max_false_rejection`` in every stratum with
    confidence ``1 - error_probability``, provided the labelled documents are a random sample. ``risk_bound`` is
    the stratum's upper bound on that rate. If there are too few labels for any level to be eligible, it is null
    and no rule applies.

    ``labels`` has ``doc_id`` and ``quality``: 1 is good, 0 is bad, and anything else is unlabelled. Duplicate
    labels count once, and conflicting labels resolve to good. Null is treated as a separate stratum, and null
    ids are unlabelled. Texts are never truncated, values equal to a cutoff pass, and duplicate rows are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    signals = staged(
        with_quality_signals(
            docs.select("doc_id", col(stratum_col).alias("stratum"), "text")
        ).drop("text")
    )
    cutoffs = staged(
        calibrate_cutoffs(
            signals, labels, max_false_rejection, error_probability, rules
        )
    )
    selected_levels = cutoffs.select(
        col("stratum").alias("chosen_for"), "level", "risk_bound"
    )
    failed_rules = array_compact(
        array(*(when(rule.levels_passed() < col("level"), rule.name) for rule in rules))
    )
    evaluated = signals.join(
        selected_levels, expr("stratum <=> chosen_for"), "left"
    ).withColumn("failed_rules", failed_rules)
    is_kept = expr("NOT base_failed AND size(failed_rules) = 0").alias("kept")
    return evaluated.select(*signals.columns, is_kept, "failed_rules", "risk_bound")


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` and ``base_failed`` columns, computed over the full ``text``, replacing any that exist."""

    @arrow_udf(", ".join(f"{name} bigint" for name in SIGNALS))
    def compute_signals(texts: pa.Array) -> pa.Array:
        signals_type = pa.struct(dict.fromkeys(SIGNALS, pa.int64()))
        return pa.array([text_signals(text.as_py()) for text in texts], signals_type)

    signals = compute_signals(utf8())
    return docs.withColumns({name: signals[name] for name in SIGNALS}).withColumn(
        "base_failed", expr(BASE_FAILED)
    )


def text_signals(text: bytes) -> tuple[int, ...]:
    """Compute the ``SIGNALS`` for one text. Blank lines are ignored; a repeat is a word trigram seen more than once."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts, n_repeat_words = Counter(trigrams), 0
    if len(counts) < len(trigrams):
        repeat_counts = (
            np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) - 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(repeat_counts, [1, 1, 1]))
    return (
        len(words),
        len(text.translate(None, WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float,
    error_probability: float,
    rules: Sequence[QualityRule],
) -> DataFrame:
    """Return ``level``, ``cutoffs`` by rule, ``risk_bound`` and supporting counts per stratum with an eligible level.

    Selects the eligible level that misclassifies the fewest labelled documents, preferring the strictest on ties.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability <= 0.5 and rules):
        raise ValueError(
            "this needs a rule, a rejection limit between 0 and 1 and an error probability up to 0.5"
        )
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(quality) = 1 AS good"))
    )
    levels_passed = array_min(array(*(rule.levels_passed() for rule in rules))).alias(
        "passed"
    )
    holdout = (
        signals.where("NOT base_failed")
        .join(doc_labels, "doc_id")
        .select("doc_id", "stratum", "good", levels_passed)
    )
    counts = staged(holdout.distinct().groupBy("stratum", "good", "passed").count())
    error_per_stratum = error_probability / max(
        counts.where("good").select("stratum").distinct().count(), 1
    )

    @arrow_udf("double")
    def compute_risk_bound(n_rejected: pa.Array, n_total: pa.Array) -> pa.Array:
        count_pairs = list(
            zip(n_rejected.to_pylist(), n_total.to_pylist(), strict=True)
        )
        bounds = {
            pair: binomial_upper_bound(*pair, error_per_stratum)
            for pair in set(count_pairs)
        }
        return pa.array([bounds[pair] for pair in count_pairs], pa.float64())

    level_counts = (
        counts.withColumn("level", explode(expr(f"sequence(1, {N_LEVELS})")))
        .groupBy("stratum", "level")
        .agg(
            expr("sum(if(good, count, 0)) AS n_good"),
            expr("sum(if(good AND passed < level, count, 0)) AS good_rejected"),
            expr("sum(if(NOT good AND passed >= level, count, 0)) AS bad_kept"),
        )
    )
    level_bounds = level_counts.withColumn(
        "risk_bound", compute_risk_bound("good_rejected", "n_good")
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        expr("good_rejected + bad_kept"), desc("level")
    )
    eligible_levels = level_bounds.where(col("risk_bound") <= max_false_rejection)
    best_levels = (
        eligible_levels.withColumn("rank", row_number().over(rank_window))
        .where("rank = 1")
        .drop("rank")
    )
    map_args = (
        arg
        for rule in rules
        for arg in (lit(rule.name), expr(f"element_at({rule.cutoffs()}, level)"))
    )
    return best_levels.withColumn("cutoffs", create_map(*map_args))


def binomial_upper_bound(
    n_events: int, n_trials: int, error_probability: float
) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= n_events)`` equals ``error_probability``."""
    if n_events >= n_trials:
        return 1.0
    # Above the observed rate, terms more than 40 standard deviations below it are negligible in double precision.
    counts = np.arange(n_events, max(n_events - 40 * math.isqrt(n_events) - 80, -1), -1)
    log_first_coeff = (
        math.lgamma(n_trials + 1)
        - math.lgamma(n_events + 1)
        - math.lgamma(n_trials - n_events + 1)
    )
    log_coeffs = log_first_coeff + np.append(
        0, np.cumsum(np.log(counts[:-1] / (n_trials - counts[1:])))
    )
    low, high = n_events / n_trials, 1.0
    for _ in range(44):
        rate = (low + high) / 2
        tail_probability = np.exp(
            log_coeffs + counts * np.log(rate) + (n_trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (
            (rate, high) if tail_probability > error_probability else (low, rate)
        )
    return high
