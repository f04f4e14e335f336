from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from payroute.llm import language_model
from payroute.llm.language_model import (
    PitmanYorConfig,
    fit_language_model,
    score_corpus,
)
from payroute.llm.seating import log_stirling_numbers, sample_tables
from tests.llm import corpus
from tests.llm.corpus import create_texts_df
from tests.support import assert_same_rows

END = " "
PRIOR = PitmanYorConfig(discount=0.7, strength=2.0, burn_in=4, n_samples=4)


def random_markov_text(rng: random.Random) -> str:
    """Generate text from a 400-word Markov chain in which each word has three likely successors."""
    words = [rng.randrange(3)]
    while rng.random() > 0.02:
        words.append(
            (words[-1] * 7 + rng.randrange(3)) % 400
            if rng.random() < 0.6
            else int(400 * rng.random() ** 4)
        )
    return " ".join(f"w{word}" for word in words)


TRAINING_TEXTS = [random_markov_text(random.Random(n)) for n in range(150)] + [
    "w0 " * 400,
    None,
]
HELD_OUT_TEXTS = [
    random_markov_text(random.Random(-n)) + " new" for n in range(200, 240)
]


class ChineseRestaurantProcess:
    """Reference Chinese restaurant process that tracks the size of every table."""

    def __init__(
        self,
        discount: float,
        strength: float,
        parent: ChineseRestaurantProcess | float,
        rng: random.Random,
    ):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, word: str) -> list[float]:
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (self.strength + self.discount * self.n_tables) * base_prob
        return [*(size - self.discount for size in self.tables[word]), new_table_weight]

    def probability(self, word: str) -> float:
        return sum(self.weights(word)) / (self.strength + self.n_customers)

    def move(self, word: str, delta: int) -> None:
        """Add a customer for ``word`` (``delta`` = +1) or remove a random one (``delta`` = -1)."""
        sizes = self.tables[word]
        weights = self.weights(word) if delta > 0 else sizes
        table = self.rng.choices(range(len(weights)), weights)[0]
        n_tables_before = len(sizes)
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        self.n_customers, self.n_tables = (
            self.n_customers + delta,
            self.n_tables + len(sizes) - n_tables_before,
        )
        if len(sizes) != n_tables_before and isinstance(
            self.parent, ChineseRestaurantProcess
        ):
            self.parent.move(word, delta)


def bigrams(text: str | None) -> list[tuple[str, str]]:
    return list(pairwise([END, *corpus.split_words(corpus.ascii_lower(text)), END]))


def reference_gibbs_scores(texts: list[str]) -> list[float]:
    rng = random.Random(1)
    training_bigrams = [pair for text in TRAINING_TEXTS for pair in bigrams(text)]
    parent = ChineseRestaurantProcess(
        PRIOR.parent_discount,
        PRIOR.parent_strength,
        1 / (len({w for _, w in training_bigrams}) + 1),
        rng,
    )
    contexts = defaultdict(
        lambda: ChineseRestaurantProcess(PRIOR.discount, PRIOR.strength, parent, rng)
    )
    mean_probs = Counter()
    for sweep in range(30):
        for context, word in training_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].move(word, delta)
        for context, word in (
            {pair for text in texts for pair in bigrams(text)} if sweep >= 15 else ()
        ):
            mean_probs[context, word] += contexts[context].probability(word) / 15
    return [
        sum(math.log10(mean_probs[pair]) for pair in bigrams(text)) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_texts_df(spark, enumerate(TRAINING_TEXTS)), PRIOR, block_bytes=2000
    )


def score_texts(spark, model, texts: list):
    return (
        model.score(create_texts_df(spark, enumerate(texts)))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_stirling_numbers_match_brute_force_enumeration():
    seatings = {(1,): 1.0}
    for _ in range(5):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[*sizes, 1] += weight
            for table, size in enumerate(sizes):
                next_seatings[
                    *sizes[:table], size + 1, *sizes[table + 1 :]
                ] += weight * (size - 0.3)
        seatings = next_seatings
    expected = [
        sum(weight for sizes, weight in seatings.items() if len(sizes) == n)
        for n in range(7)
    ]
    assert np.exp(log_stirling_numbers(6, 0.3)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [1, 2, 7, 256, 257, 1500])
@pytest.mark.parametrize("weight", [1e-3, 0.7, 40.0, 5000.0])
@pytest.mark.parametrize("discount", [0.5, 0.85])
def test_sampled_table_counts_match_conditional_mean_and_variance(
    customers, weight, discount
):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling_numbers(customers, discount)[
        customers
    ] + table_counts * np.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = sample_tables(
        np.full(8000, customers),
        np.full(8000, np.log(weight)),
        discount,
        np.random.default_rng(1),
    )
    assert (
        samples.mean() == pytest.approx(mean, rel=0.03)
        and 1 <= samples.min() <= samples.max() <= customers
    )
    assert samples.var() == pytest.approx(
        probs @ (table_counts - mean) ** 2, rel=0.1, abs=0.01
    )


def test_exact_sampling_matches_cdf_for_large_counts():
    sizes = [3, 257, 258, 700]
    log_stirling = log_stirling_numbers(700, 0.85)
    customers = np.tile(sizes, 20_000)
    samples = sample_tables(
        customers,
        np.full(len(customers), np.log(0.7)),
        0.85,
        np.random.default_rng(1),
        None,
    )
    for size in sizes:
        log_weights = log_stirling[size] + np.arange(701) * np.log(0.7)
        empirical_cdf = (
            np.bincount(samples[customers == size], minlength=701).cumsum() / 20_000
        )
        assert empirical_cdf == pytest.approx(
            np.exp(log_weights - np.logaddexp.reduce(log_weights)).cumsum(), abs=0.012
        )


def test_exact_and_approximate_sampling_give_similar_scores(spark, model):
    exact_model = fit_language_model(
        create_texts_df(spark, enumerate(TRAINING_TEXTS)),
        replace(PRIOR, exact_up_to=None),
        2000,
    )
    exact_score, approx_score = (
        score_texts(spark, fitted, HELD_OUT_TEXTS).score.sum()
        for fitted in (exact_model, model)
    )
    assert 1e-9 < abs(exact_score / approx_score - 1) < 0.002


def test_relays_do_not_change_model_or_scores(spark):
    docs = create_texts_df(spark, enumerate(TRAINING_TEXTS))
    prior = replace(PRIOR, burn_in=0, n_samples=2)
    original_conf = spark.conf.getAll
    direct_model, relayed_model = (
        fit_language_model(docs, prior, 2000, fan_out) for fan_out in (100, 3)
    )
    assert direct_model.n_shards > 3**2 and spark.conf.getAll == original_conf
    assert_same_rows(
        relayed_model.score(docs, block_bytes=700, fan_out=8),
        direct_model.score(docs),
        tolerance=1e-12,
    )


def test_scores_match_reference_gibbs_sampler(spark, model):
    texts = [*HELD_OUT_TEXTS, *TRAINING_TEXTS[:10]]
    result = score_texts(spark, model, texts)
    expected = reference_gibbs_scores(texts)
    assert result.score.tolist() == pytest.approx(expected, rel=0.02)
    assert result.score.sum() == pytest.approx(sum(expected), rel=0.002)
    assert result.perplexity.tolist() == pytest.approx(
        (10 ** (-result.score / result.n_tokens)).tolist()
    )


def test_held_out_score_exceeds_unigram_and_shuffled_baselines(spark, model):
    shuffled = [
        " ".join(random.Random(1).sample(text.split(), len(text.split())))
        for text in HELD_OUT_TEXTS
    ]
    result = score_texts(spark, model, HELD_OUT_TEXTS + shuffled)
    original_totals = result[: len(HELD_OUT_TEXTS)].sum()
    shuffled_totals = result[len(HELD_OUT_TEXTS) :].sum()
    assert (
        original_totals.score > 0.9 * original_totals.base_score
        and original_totals.score > 0.8 * shuffled_totals.score
    )
    assert original_totals.base_score == pytest.approx(shuffled_totals.base_score)


def test_probabilities_of_all_texts_sum_to_one(spark):
    training_df = create_texts_df(
        spark, enumerate([""] * 300 + ["a"] * 60 + ["a a"] * 5)
    )
    model = fit_language_model(training_df, PitmanYorConfig(burn_in=1, n_samples=2))
    # Every out-of-vocabulary word maps to the model's single unknown token.
    texts = [
        " ".join(words)
        for n_words in range(14)
        for words in product(["a", "unknown"], repeat=n_words)
    ]
    assert 1 - 1e-4 < (10 ** score_texts(spark, model, texts).score).sum() < 1


def test_model_is_independent_of_row_order_partitioning_and_extra_columns(spark, model):
    docs = corpus.with_conflicting_columns(
        create_texts_df(spark, [*enumerate(TRAINING_TEXTS)][::-1]), "block", "tokens"
    )
    refitted_model = fit_language_model(docs.repartition(3), PRIOR, block_bytes=2000)
    assert_same_rows(
        refitted_model.score(docs, block_bytes=700), model.score(docs), tolerance=1e-12
    )


def test_score_corpus_scans_input_three_times_and_matches_fit_then_score(spark):
    prior = replace(PRIOR, burn_in=0, n_samples=1)
    is_training = col("doc_id") % 7 != 2
    rows = [
        *enumerate([*TRAINING_TEXTS, *corpus.EDGE_CASE_TEXTS]),
        (None, "w1 w7"),
        *[(2, HELD_OUT_TEXTS[0])] * 200,
    ]
    docs = create_texts_df(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = corpus.with_conflicting_columns(
        docs.mapInArrow(count_rows, docs.schema), "kind", "hash", "n"
    )
    actual = score_corpus(
        instrumented_df, is_training, prior, block_bytes=2000
    ).toArrow()
    assert rows_read.value == 3 * len(rows)
    assert_same_rows(
        actual,
        fit_language_model(docs.where(is_training), prior, 2000).score(docs),
        tolerance=1e-12,
    )


def test_counts_are_exact_for_edge_case_rows_and_words_without_short_id(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "N_SHORT_IDS", 2)
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *HELD_OUT_TEXTS[:5]]),
        (None, "ONE one"),
        (4, "one"),
        (99, "w1 w2 " * 100_000),
    ]
    counts = Counter(word for _, text in rows[2:] for _, word in bigrams(text))
    model = fit_language_model(
        create_texts_df(spark, rows[2:]), PitmanYorConfig(burn_in=0, n_samples=1)
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [counts[word] for _, word in bigrams(text)]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    rows.append((100, "école one"))
    result = model.score(create_texts_df(spark, rows)).toArrow()
    assert_same_rows(
        result.drop_columns(["score", "perplexity"]),
        [build_expected_row(*row) for row in rows],
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())
