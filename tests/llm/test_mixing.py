from __future__ import annotations

import random
from itertools import count

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from payroute.llm.mixing import plan_mixture
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows

DDL = "doc_id bigint, source string, text string"
SOURCES = ["web"] * 2400 + ["news"] * 500 + [None] * 220 + ["books"] * 80
ROWS = [
    (n, source, "word " * random.Random(n).randrange(40))
    for n, source in enumerate(SOURCES)
]
TOKENS_PER_SOURCE = {
    source: sum(
        len(text.split()) + 1 for _, row_source, text in ROWS if row_source == source
    )
    for source in set(SOURCES)
}


def mixture_weights(exponent: float) -> np.ndarray:
    raw_weights = np.array([*TOKENS_PER_SOURCE.values()], float) ** exponent
    return raw_weights / raw_weights.sum()


def mixture_entropy(exponent: float) -> float:
    return -mixture_weights(exponent) @ np.log(mixture_weights(exponent))


@pytest.fixture(scope="module")
def mixture(spark):
    return plan_mixture(
        create_small_dataframe(spark, ROWS, DDL),
        evenness=0.7,
        max_epochs=9,
        block_tokens=200,
    )


def test_selects_largest_exponent_that_meets_target_entropy(mixture):
    target = mixture_entropy(1) + 0.7 * (np.log(4) - mixture_entropy(1))
    assert (
        mixture_entropy(mixture.exponent)
        >= target
        > mixture_entropy(mixture.exponent + 1e-6)
    )
    weights = mixture_weights(mixture.exponent).tolist()
    expected = [
        (*source, w, round(w * sum(TOKENS_PER_SOURCE.values())))
        for source, w in zip(TOKENS_PER_SOURCE.items(), weights, strict=True)
    ]
    assert_same_rows(mixture.sources, expected)


def test_schedule_meets_budgets_in_epoch_order_and_interleaves_sources(mixture):
    draws = (
        mixture.schedule().toPandas().fillna({"source": "none"}).sort_values("position")
    )
    assert (
        draws.position.tolist() == list(range(len(draws)))
        and not draws.duplicated(["doc_id", "epoch"]).any()
    )
    for source, size, weight, budget in mixture.sources.collect():
        source_draws = draws[draws.source == (source or "none")]
        assert (
            abs(source_draws.n_tokens.sum() - budget) <= 20
            and source_draws.epoch.is_monotonic_increasing
        )
        assert source_draws.groupby("epoch").n_tokens.sum().tolist()[:-1] == [size] * (
            budget // size
        )
        for quarter in range(4):
            segment = draws[draws.position * 4 // len(draws) == quarter]
            assert segment.n_tokens[
                segment.index.isin(source_draws.index)
            ].sum() / segment.n_tokens.sum() == pytest.approx(weight, abs=0.03)
    first_epoch_ids, second_epoch_ids = (
        draws[(draws.source == "books") & (draws.epoch == epoch)].doc_id.tolist()
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_plan_ignores_row_order_and_extra_columns_and_output_follows_schedule(
    spark, mixture
):
    docs = corpus.with_conflicting_columns(
        create_small_dataframe(spark, ROWS[::-1], DDL), "key", "n_tokens", "draw"
    )
    replanned = plan_mixture(docs, evenness=0.7, max_epochs=9, block_tokens=200)
    assert_same_rows(replanned.draws, mixture.draws)
    scheduled = mixture.schedule().orderBy("position").collect()
    assert replanned.apply(docs).collect() == [
        (*ROWS[draw.doc_id], *["other"] * 4) for draw in scheduled
    ]


def spark_hash(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def iter_source_documents(
    source: str | None, n_blocks: int, seed: bytes = (13).to_bytes(4, "little")
):
    """Yield (block position, epoch, doc ID, token count) for a source's documents, looping over epochs indefinitely."""
    source_key = [source.encode()] if source else []
    docs = [
        (doc_id, len(text.split()) + 1)
        for doc_id, row_source, text in ROWS
        if row_source == source
    ]
    hashed_docs = sorted(
        (spark_hash(seed, doc_id.to_bytes(8, "little")), doc_id, n_tokens)
        for doc_id, n_tokens in docs
    )
    for epoch in count():
        mask, factor, shift = (
            spark_hash(seed, *source_key, *map(bytes, np.int32([[epoch], [part]])))
            for part in range(3)
        )
        permutation = [
            ((block ^ mask % n_blocks) * (factor % 2**24 | 1) + shift) % n_blocks
            for block in range(n_blocks)
        ]
        for block_pos, block in enumerate(
            map(permutation.index, range(n_blocks)), epoch * n_blocks
        ):
            yield from (
                (block_pos, epoch, doc_id, n_tokens)
                for doc_hash, doc_id, n_tokens in hashed_docs
                if doc_hash % n_blocks == block
            )


def test_schedule_matches_sequential_scan_of_permuted_blocks(mixture):
    draws = []
    for source, size, _, remaining_budget in mixture.sources.orderBy(
        "source"
    ).collect():
        source_draws = []
        for block_pos, epoch, doc_id, n_tokens in iter_source_documents(
            source, 2 ** int(np.ceil(np.log2(size / 200)))
        ):
            source_draws += [(block_pos, doc_id, epoch)] * (
                n_tokens <= 2 * remaining_budget
            )
            if (remaining_budget := remaining_budget - n_tokens) <= 0:
                break
        draws += [
            ((draw_block_pos + 0.5) / (block_pos + 1), *draw)
            for draw_block_pos, *draw in source_draws
        ]
    expected = [
        (position, *draw[1:])
        for position, draw in enumerate(sorted(draws, key=lambda draw: draw[0]))
    ]
    assert_same_rows(mixture.schedule().select("position", "doc_id", "epoch"), expected)


def test_rows_with_null_id_are_sampled_individually(spark):
    docs = create_small_dataframe(
        spark, [(None, source, f"{n} {text}") for n, source, text in ROWS], DDL
    )
    mixture = plan_mixture(docs, block_tokens=200)
    sampled_rows = mixture.apply(docs).collect()
    for source, _, _, budget in mixture.sources.collect():
        assert (
            abs(
                sum(
                    len(row.text.split()) + 1
                    for row in sampled_rows
                    if row.source == source
                )
                - budget
            )
            <= 21
        )


def test_max_epochs_limits_weight_flattening(spark):
    docs = create_small_dataframe(spark, ROWS, DDL)
    exponent = plan_mixture(
        docs, evenness=1.0, max_epochs=2, token_budget=50_000
    ).exponent
    peak_epochs = [
        (50_000 * mixture_weights(candidate) / [*TOKENS_PER_SOURCE.values()]).max()
        for candidate in (exponent, exponent - 1e-6)
    ]
    assert peak_epochs[0] <= 2 < peak_epochs[1]
    with pytest.raises(ValueError, match="cannot be met within 2 epochs"):
        plan_mixture(
            docs, max_epochs=2, token_budget=2 * len(ROWS) + 1, tokens=lit(None)
        )


def test_equal_sized_sources_return_each_edge_case_row_once(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [
        (n or None, source, text)
        for source in ("", None)
        for n, text in enumerate(texts)
    ] * 2
    docs = create_small_dataframe(spark, rows, DDL)
    mixture = plan_mixture(docs)
    size = 2 * sum(len(corpus.split_words(text)) + 1 for text in texts)
    assert mixture.exponent == 1
    assert_same_rows(
        mixture.sources, [(source, size, 0.5, size) for source in ("", None)]
    )
    assert_same_rows(mixture.apply(docs), rows)


def test_apply_shuffles_texts_only_for_sorting(spark, corpus_dir, capsys):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    mixture = plan_mixture(docs, block_tokens=200)
    assert mixture.plan.count() == docs.select("source").distinct().count()
    mixed_df = mixture.apply(docs)
    assert set(mixed_df.inputFiles()) == {
        *docs.inputFiles(),
        *mixture.plan.inputFiles(),
    }
    mixed_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
