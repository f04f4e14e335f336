"""Compare the model's routing with the logged routing, using the output of ``replay``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from payroute.functions.literals import sql_text, sql_texts
from payroute.functions.statistics import two_sided_p_value
from payroute.operators.distributions import histogram
from payroute.operators.economics import outcome_measures
from payroute.operators.replay import SEGMENT_COLUMNS, replay
from payroute.operators.routing import Router
from payroute.operators.sessions import Sessions
from payroute.runtime import create_small_dataframe, staged
from payroute.settings import DEFAULTS, Settings

ROUTINGS = ("logged", "policy")
ATTEMPT_GROUPS = ("1", "2", "3+")


def filter_comparable_sessions(replayed: DataFrame) -> DataFrame:
    """Keep the sessions whose logged attempts can all be priced, and add ``diff``: policy minus logged profit."""
    return replayed.where("logged_profit IS NOT NULL").selectExpr(
        "*", "profit - logged_profit AS diff"
    )


def compare_routings(replayed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per ``metric`` with its ``logged`` and ``policy`` values and their ``diff``."""
    logged = outcome_measures("logged_")
    policy = outcome_measures()
    for measures in (logged, policy):
        measures["monthly_profit"] = (
            f"{measures['total_profit']} / {settings.months_in_log}"
        )
    metric_structs = (
        f"named_struct('metric', '{metric}', 'logged', double({logged[metric]}), 'policy', double({policy[metric]}))"
        for metric in logged
    )
    metrics = filter_comparable_sessions(replayed).selectExpr(
        f"array({', '.join(metric_structs)}) AS metrics"
    )
    return metrics.selectExpr("inline(metrics)").selectExpr(
        "*", "policy - logged AS diff"
    )


def _paired_tests(replayed: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    moments = (
        filter_comparable_sessions(replayed)
        .groupBy(*group_columns)
        .agg(
            expr("count(*) AS n"),
            expr("avg(logged_profit) AS avg_logged"),
            expr("avg(profit) AS avg_policy"),
            expr("sum(diff) AS total_diff"),
            expr("avg(diff) AS mean_diff"),
            # Merging partial variances leaves a rounding error when the true value is exactly 0.
            expr(
                "IF(count(*) > 1 AND min(diff) = max(diff), 0D, stddev_samp(diff)) AS std_diff"
            ),
        )
    )
    t_stats = moments.selectExpr(
        "*",
        "try_divide(mean_diff * sqrt(n), std_diff) AS t",
        "IF(n > 1, n - 1, NULL) AS dof",
    )
    return t_stats.selectExpr("*", f"{two_sided_p_value('t', 'dof')} AS p_value")


def profit_test(replayed: DataFrame) -> DataFrame:
    """Run a two-sided paired t-test on profit per session, returning a single row."""
    return _paired_tests(replayed, []).selectExpr(
        "n", "mean_diff", "std_diff", "t", "dof", "p_value"
    )


def segment_uplift(replayed: DataFrame) -> DataFrame:
    """Compute mean profits, total uplift and a paired t-test per segment.

    The p-values are not adjusted for multiple comparisons.
    """
    return _paired_tests(replayed, SEGMENT_COLUMNS).selectExpr(
        *SEGMENT_COLUMNS,
        "n AS n_sessions",
        "avg_logged",
        "avg_policy",
        "total_diff",
        "t",
        "p_value",
    )


def gain_histogram(replayed: DataFrame, bins: int = 16) -> DataFrame:
    """Count sessions per equal-width bin of profit difference."""
    # Rounding to millionths of a euro preserves every fee and removes floating-point noise.
    gain_counts = (
        filter_comparable_sessions(replayed)
        .groupBy(expr("CAST(diff AS decimal(24, 6)) AS gain"))
        .count()
    )
    return histogram(
        staged(gain_counts), "gain", bins, weight="count"
    ).withColumnRenamed("n", "n_sessions")


def outcome_sources(replayed: DataFrame) -> DataFrame:
    """Count replayed steps by outcome source: log or model. Model outcomes are not empirical evidence."""
    totals = replayed.selectExpr(
        "zeroifnull(sum(n_attempts)) AS steps",
        "zeroifnull(sum(n_from_log)) AS from_log",
    )
    sources = totals.selectExpr(
        "steps", "stack(2, 'log', from_log, 'model', steps - from_log) AS (source, n)"
    )
    return sources.selectExpr("source", "n", "try_divide(n, steps) AS share")


def attempts_needed(replayed: DataFrame) -> DataFrame:
    """Count sessions per ``routing`` and number of attempts."""
    unpivoted = replayed.selectExpr(
        "stack(2, 'logged', logged_n_attempts, 'policy', n_attempts) AS (routing, n_attempts)"
    )
    return unpivoted.groupBy("routing", "n_attempts").agg(
        expr("count(*) AS n_sessions")
    )


def provider_shares(
    attempts: DataFrame, replayed: DataFrame, providers: Sequence[str]
) -> DataFrame:
    """Compute each provider's share of first, second and later attempts under both routings, zero-filled.

    Logged attempts at other providers count toward the total but get no row. Later logged attempts are
    derived as all valid ``attempts`` minus the first and second ones, which avoids sessionizing the log again.
    """
    *early_groups, later_group = ATTEMPT_GROUPS
    step_group_expr = f"{sql_texts(ATTEMPT_GROUPS)}[least(step, {len(early_groups)})]"
    early_logged_route = f"slice(logged_route, 1, {len(early_groups)})"

    def build_steps_expr(
        routing: str, route_expr: str, group_expr: str, weight: int
    ) -> str:
        step_struct = f"named_struct('routing', '{routing}', 'attempt_group', {group_expr}, 'psp', psp, 'n', {weight})"
        return f"transform({route_expr}, (psp, step) -> {step_struct})"

    step_exprs = [
        build_steps_expr("policy", "route", step_group_expr, 1),
        build_steps_expr("logged", early_logged_route, step_group_expr, 1),
        build_steps_expr("logged", early_logged_route, sql_text(later_group), -1),
    ]
    known_psp_expr = f"IF(array_contains({sql_texts(providers)}, psp), psp, NULL)"
    all_logged = attempts.selectExpr(
        "'logged'", sql_text(later_group), known_psp_expr, "1"
    )
    key_columns = ["routing", "attempt_group", "psp"]
    steps = replayed.selectExpr(f"inline(concat({', '.join(step_exprs)}))").union(
        all_logged
    )
    counts = steps.groupBy(*key_columns).agg(expr("sum(n) AS n"))
    shares = counts.selectExpr(
        "*", "try_divide(n, sum(n) OVER (PARTITION BY routing, attempt_group)) AS share"
    )
    combinations = [
        (routing, group, psp)
        for routing in ROUTINGS
        for group in ATTEMPT_GROUPS
        for psp in providers
    ]
    all_keys = create_small_dataframe(
        replayed.sparkSession,
        combinations,
        "routing string, attempt_group string, psp string",
    )
    return all_keys.join(shares, key_columns, "left").fillna(0)


def cost_sweep(sessions: Sessions, router: Router) -> DataFrame:
    """Compute the policy's success rate and profit at each configured opportunity cost, in one pass over the log."""
    cost_levels = {
        percent / 100: percent for percent in router.settings.cost_sweep_percent
    }
    measures = outcome_measures() | {"delta_profit": "avg(profit) - avg(logged_profit)"}
    metric_names = [
        "n_sessions",
        "success_rate",
        "avg_profit",
        "delta_profit",
        "total_profit",
    ]
    replayed = filter_comparable_sessions(replay(sessions, router, list(cost_levels)))
    totals = replayed.groupBy("opportunity_cost").agg(
        *(expr(f"{measures[name]} AS {name}") for name in metric_names)
    )
    all_levels = create_small_dataframe(
        replayed.sparkSession,
        cost_levels.items(),
        "opportunity_cost double, c_percent int",
    )
    zero_filled = all_levels.join(totals, "opportunity_cost", "left").fillna(
        0, ["n_sessions", "total_profit"]
    )
    return zero_filled.drop("opportunity_cost")
