from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from payroute.llm.quality import (
    N_LEVELS,
    QualityRule,
    binomial_upper_bound,
    calibrate_cutoffs,
    evaluate_quality,
)
from payroute.llm.queries import filter_by_quality
from payroute.llm.tables import LABELS
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, sample_dir

RULE = QualityRule("noise", "noise", 1.0, 0.7)
CUTOFFS = np.geomspace(1.0, 0.7, N_LEVELS)


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )


def cutoffs_for(spark, rows: list[tuple], max_false_rejection: float, alpha: float):
    """Calibrate cutoffs from ``rows`` of (stratum, noise value, quality label)."""
    rows_with_ids = [(doc_id, *row, False) for doc_id, row in enumerate(rows)]
    df = create_small_dataframe(
        spark,
        rows_with_ids,
        "doc_id bigint, stratum int, noise double, quality int, base_failed boolean",
    )
    return calibrate_cutoffs(
        df.drop("quality"),
        df.select("doc_id", "quality"),
        max_false_rejection,
        alpha,
        [RULE],
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 300), (3, 20), (19, 20), (400, 1000)]
)
def test_upper_bound_inverts_binomial_cdf(events, trials):
    assert binomial_cdf(
        events, trials, binomial_upper_bound(events, trials, 0.01)
    ) == pytest.approx(0.01)


def test_upper_bound_handles_zero_and_very_large_trial_counts():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(5, 5, 0.05) == 1
    assert binomial_upper_bound(10**7, 10**9, 0.025) - 0.01 == pytest.approx(
        1.96 * (0.0099 / 10**9) ** 0.5, rel=0.01
    )


def test_cutoffs_match_per_level_testing_with_bonferroni_correction(spark):
    rng = random.Random(1)
    sizes = {0: 900, 1: 200, None: 45, 3: 38}
    rows = [
        (stratum, rng.random(), 1)
        for stratum, size in sizes.items()
        for _ in range(size)
    ]
    rows += [
        (stratum, rng.uniform(0.8, 1.1), 0) for stratum in (0, 1, 4) for _ in range(600)
    ]
    expected = []
    for stratum, size in sizes.items():
        good, bad = (
            np.array([x for s, x, quality in rows if (s, quality) == (stratum, q)])
            for q in (1, 0)
        )
        valid_levels = [
            n
            for n, cutoff in enumerate(CUTOFFS)
            if binomial_cdf(int((good > cutoff).sum()), size, 0.1) <= 0.05 / 4
        ]
        if valid_levels:
            best_level = min(
                valid_levels,
                key=lambda n: (
                    (good > CUTOFFS[n]).sum() + (bad <= CUTOFFS[n]).sum(),
                    -n,
                ),
            )
            expected.append((stratum, best_level + 1, float(CUTOFFS[best_level])))
    assert len(expected) == 3 and binomial_cdf(0, 38, 0.1) < 0.05
    assert_same_rows(
        cutoffs_for(spark, rows, 0.1, 0.05).select("stratum", "level", "cutoffs.noise"),
        expected,
    )


def test_false_rejection_limit_holds_in_every_stratum(spark):
    # Good documents have uniform noise, so a cutoff's true rejection rate is one minus the cutoff.
    rng = random.Random(2)
    rows = [(stratum, rng.random(), 1) for stratum in range(100) for _ in range(300)]
    rows += [
        (stratum, rng.uniform(0.7, 1), 0) for stratum in range(100) for _ in range(300)
    ]
    rejection_rates = (
        1 - cutoffs_for(spark, rows, 0.1, 0.05).select("cutoffs.noise").toPandas().noise
    )
    assert (
        len(rejection_rates) == 100
        and rejection_rates.max() <= 0.1
        and rejection_rates.mean() > 0.03
    )


def test_filter_drops_bad_and_keeps_good_sample_documents(spark):
    evaluated_df = filter_by_quality(spark, sample_dir("sf0.1")).join(
        LABELS.read(spark, sample_dir("sf0.1")), "doc_id"
    )
    pass_rates = (
        evaluated_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02


def test_handles_edge_case_rows_duplicates_and_conflicting_labels(spark):
    rng = random.Random(3)
    # Deliberately corrupted prose.
    noisy_text = corpus.random_text(rng, 80).replace(" ", " ### ")
    rows = [(n, corpus.random_text(rng, 80), None) for n in range(70)] + [
        (70, noisy_text, None),
        (None, noisy_text, None),
    ]
    rows += (
        [(71, noisy_text, "rare")]
        + [(72, corpus.random_text(rng, 80), "rare")] * 90
        + [(73, corpus.random_text(rng, 3000), None)]
    )
    rows += [
        (80 + n, text, None)
        for n, text in enumerate([*corpus.EDGE_CASE_TEXTS, "again and " * 100_000])
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    labels = [(n, 1) for n in (*range(70), 72, 72)] + [
        (0, 0),
        (70, None),
        (70, 7),
        (None, 1),
        (999, 1),
    ]
    labels = corpus.with_conflicting_columns(
        create_small_dataframe(spark, labels, LABELS.ddl), "good"
    )
    evaluated_df = evaluate_quality(
        corpus.with_conflicting_columns(docs, "stratum", "kept"),
        labels,
        max_false_rejection=0.06,
    )
    bounds = {None: 1 - (0.05 / 2) ** (1 / 70), "rare": None}
    expected = [
        (doc_id, (doc_id or 0) >= 80, doc_id in (70, None), bounds[lang])
        for doc_id, _, lang in rows
    ]
    assert_same_rows(
        evaluated_df.selectExpr(
            "doc_id",
            "base_failed",
            "array_contains(failed_rules, 'symbols')",
            "risk_bound",
            "kept",
        ),
        [(*row, not (row[1] or row[2])) for row in expected],
    )


def test_base_counts_match_python_reference(spark, corpus_dir):
    def compute_base_signals(text: str) -> tuple:
        words = corpus.split_words(text)
        lines = [line for line in text.split("\n") if corpus.split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        counts = (
            len(words),
            len("".join(words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        return (
            *counts,
            len(repeated_positions),
            len(words) < 50 or 2 * len(repeated_positions) > len(words),
        )

    evaluated_df = filter_by_quality(spark, corpus_dir)
    assert_same_rows(
        evaluated_df.select(evaluated_df.columns[:7]),
        [(row[0], *compute_base_signals(row[1] or "")) for row in corpus.DOCS],
    )
