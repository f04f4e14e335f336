from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from datetime import datetime
from fractions import Fraction

import hypothesis
import pandas as pd
import pytest
from hypothesis import strategies as st

from payroute import DEFAULTS
from payroute.operators import sampling
from payroute.operators.sampling import FoldAssignment, build_split_expr
from payroute.plans.sampling import assign_folds, split_sessions, split_summary
from payroute.runtime import create_small_dataframe
from payroute.sources.tables import ATTEMPTS
from tests import brute_force, made_up
from tests.support import assert_same_rows, rows_of, sample_dir


def create_sessions_df(spark, n: int, *columns: str):
    key_exprs = (
        "string(id) AS transaction_key",
        "TIMESTAMP_NTZ '2024-02-01' AS first_ts",
    )
    return spark.range(n).selectExpr(*key_exprs, *columns)


def assert_balanced(folds_pdf: pd.DataFrame) -> None:
    for _, rows in folds_pdf.assign(
        n_failure=folds_pdf.n_rows - folds_pdf.n_success
    ).groupby("psp"):
        for outcome in ("n_success", "n_failure"):
            per_fold = (
                rows.groupby("fold")[outcome].sum().reindex(range(5), fill_value=0)
            )
            assert per_fold.sum() == rows[outcome].sum()
            assert (
                per_fold - per_fold.mean()
            ).abs().max() <= 0.01 * per_fold.sum() + rows.n_rows.max()


@pytest.mark.parametrize(
    ("n", "successful"),
    [(0, 0), (1, 0), (1, 1), (2, 1), (15, 15), (35, 8), (30_001, 11_111)],
)
@pytest.mark.parametrize("search_bits", [12, 5])
def test_stratified_split_has_exact_test_counts(
    spark, monkeypatch, n, successful, search_bits
):
    monkeypatch.setattr(sampling, "SEARCH_BITS", search_bits)
    sessions_df = create_sessions_df(spark, n, f"id < {successful} AS any_success")
    counts_df = sessions_df.where(
        f"{build_split_expr(sessions_df)} = 'test'"
    ).selectExpr("count(*)", "count_if(any_success)")
    n_test = math.ceil(Fraction(n, 5))
    assert tuple(counts_df.first()) == (
        n_test,
        math.floor(Fraction(n_test * successful, n or 1) + Fraction(1, 2)),
    )


def test_split_keeps_sessions_intact_regardless_of_row_order(spark, tmp_path):
    log = made_up.random_log(300, dirt=0.1)
    data_dir = made_up.write_tables(tmp_path / "forwards", payment_attempts=log)
    reversed_dir = made_up.write_tables(
        tmp_path / "backwards", payment_attempts=log[::-1]
    )
    result = rows_of(split_sessions(spark, data_dir, f"{tmp_path}/out"))
    splits = {group: split for group, *_, split in result}
    sessions = brute_force.sessions(log)

    assert_same_rows(
        result,
        [
            (g, len(rows), any(r.success for r in rows), splits[g])
            for g, rows in sessions.items()
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/attempts").select(
            "split", *ATTEMPTS.columns
        ),
        [(splits[group], *row) for group, rows in sessions.items() for row in rows],
    )
    assert rows_of(split_sessions(spark, reversed_dir)) == result
    assert (
        rows_of(split_sessions(spark, data_dir, settings=replace(DEFAULTS, seed=14)))
        != result
    )

    expected_summary = []
    for split in ("train", "test"):
        success_counts = [
            sum(row.success for row in rows)
            for group, rows in sessions.items()
            if splits[group] == split
        ]
        n_attempts = sum(
            len(rows) for group, rows in sessions.items() if splits[group] == split
        )
        n_successful = sum(map(bool, success_counts))
        expected_summary.append(
            (
                split,
                len(success_counts),
                n_successful,
                n_successful / len(success_counts),
                n_attempts,
                sum(success_counts) / n_attempts,
            )
        )
    assert_same_rows(split_summary(spark, data_dir), expected_summary)


def test_split_is_independent_of_time_key_and_session_length(spark):
    sessions_pdf = split_sessions(spark, sample_dir("sf0.01")).toPandas()
    key_parts = sessions_pdf.purchase_group.str.split("_")
    for grouping in (
        sessions_pdf.n_rows,
        key_parts.str[1],
        key_parts.str[2],
        pd.to_datetime(key_parts.str[-2]).dt.isocalendar().week,
    ):
        test_fractions = (
            (sessions_pdf.split == "test")
            .groupby(grouping)
            .agg(["mean", "size"])
            .query("size >= 2000")["mean"]
        )
        assert len(test_fractions) and test_fractions.between(0.16, 0.24).all()


def test_empty_log_returns_empty_splits_and_no_folds(spark, empty_dir):
    assert_same_rows(
        split_summary(spark, empty_dir),
        [(split, 0, 0, None, 0, None) for split in ("train", "test")],
    )
    assert (
        split_sessions(spark, empty_dir).count()
        == assign_folds(spark, empty_dir).count()
        == 0
    )


def test_folds_cover_each_provider_session_regardless_of_row_order(spark, tmp_path):
    log = made_up.random_log(300, dirt=0.1)
    folds_df = assign_folds(
        spark, made_up.write_tables(tmp_path / "forwards", payment_attempts=log)
    )
    outcomes = [
        (row.psp, group, row.success)
        for group, rows in brute_force.sessions(log).items()
        for row in rows
    ]
    row_counts = Counter(
        (psp, group) for psp, group, _ in outcomes if psp in DEFAULTS.providers
    )
    assert_same_rows(
        folds_df.drop("fold"),
        [(*key, n, outcomes.count((*key, 1))) for key, n in row_counts.items()],
    )
    assert_balanced(folds_df.toPandas())
    reversed_dir = made_up.write_tables(
        tmp_path / "backwards", payment_attempts=log[::-1]
    )
    assert_same_rows(assign_folds(spark, reversed_dir), folds_df)


def test_folds_are_balanced_on_sample_log(spark):
    assert_balanced(assign_folds(spark, sample_dir("sf0.01")).toPandas())


@pytest.mark.parametrize("successes", ["int(id % 3 = 0)", "int(id < 40)"])
def test_folds_are_balanced_when_many_sessions_share_a_hash_bucket(spark, successes):
    groups_df = create_sessions_df(
        spark, 60_000, "'P' AS psp", "1 + id % 2 AS n_rows", f"{successes} AS n_success"
    )
    assignment = FoldAssignment.plan(groups_df)
    assert assignment.placed.count() < 2500
    assert_balanced(assignment.assign(groups_df).toPandas())


@pytest.mark.parametrize("by_attempt", [False, True])
def test_large_sessions_in_same_hash_bucket_get_different_folds(spark, by_attempt):
    sessions_df = create_sessions_df(spark, 20_000, "id", "'P' AS psp")
    same_bucket_rows = (
        sessions_df.select("id", *sampling._bucket_columns(DEFAULTS))
        .where("lot = 7")
        .take(4)
    )
    size_expr = (
        f"IF(id IN ({', '.join(str(row.id) for row in same_bucket_rows)}), 6000, 1)"
    )
    groups_df = sessions_df.selectExpr(
        "*", f"{size_expr} AS n_rows", f"({size_expr} + id % 3) div 3 AS n_success"
    )
    attempts_df = groups_df.selectExpr("*", "explode(sequence(1, n_rows)) AS place")
    attempts_df = attempts_df.selectExpr(
        *sessions_df.columns, "1 AS n_rows", "int(place <= n_success) AS n_success"
    )
    folds_pdf = (
        FoldAssignment.plan(attempts_df if by_attempt else groups_df)
        .assign(groups_df)
        .toPandas()
    )
    assert_balanced(folds_pdf)
    assert folds_pdf[folds_pdf.n_rows > 1].fold.nunique() == 4


@hypothesis.settings(max_examples=15, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60)).filter(any),
        min_size=1,
        max_size=80,
    )
)
def test_folds_are_balanced_for_any_mix_of_session_sizes(spark, outcomes):
    rows = [
        ("P", str(key), datetime(2024, 2, 1), n_failure + n_success, n_success)
        for key, (n_failure, n_success) in enumerate(outcomes)
    ]
    ddl = "psp string, transaction_key string, first_ts timestamp_ntz, n_rows bigint, n_success bigint"
    groups_df = create_small_dataframe(spark, rows, ddl)
    assert_balanced(FoldAssignment.plan(groups_df).assign(groups_df).toPandas())
