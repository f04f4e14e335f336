"""Offline policy evaluation: simulate the cost and profit of each logged purchase under the model's routing.

The policy is allowed as many attempts as were logged, up to the attempt limit. It reuses the first attempt's
static features and tracks its own history. If it selects the logged provider for a step, the logged outcome
is used; otherwise the outcome is sampled from the model's probability with a seeded random draw.

Each session is reduced to one fixed-size row, regardless of length, in the same aggregation that computes
its logged outcome. The replay is a projection of that row, so comparing the two outcomes needs no join.

For large logs or broadcast models, a vectorized UDF simulates sessions in batches; see ``replay_steps``.
Small logs run faster as JVM expressions. These traverse the trees once per session to find the leaves reachable
given its static features, then an interpreted retry loop selects among those leaves using the history features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from payroute.functions.draws import replay_random_uniform
from payroute.functions.literals import sql_array, sql_double, sql_position, sql_texts
from payroute.operators.economics import OUTCOME_COLUMNS, outcome_aggregates, profit
from payroute.operators.features import summarize_with_first_attempt_features
from payroute.operators.replay_steps import (
    SIMULATION_RESULTS_TYPE,
    Policy,
    simulate_sessions,
)
from payroute.operators.routing import VALUE_TOLERANCE, Router
from payroute.operators.sessions import (
    Sessions,
    extract_country_and_card,
    first_attempt_value,
)
from payroute.trees.forest import Forest
from payroute.trees.model import CompiledModel, Inputs

POLICY_COLUMNS = [
    "purchase_group",
    *OUTCOME_COLUMNS,
    "expected_bv",
    "first_psp",
    "second_psp",
    "n_from_log",
]
LOGGED_COLUMNS = [f"logged_{name}" for name in OUTCOME_COLUMNS]
SEGMENT_COLUMNS = ["country", "card", "secured_3d"]

_PASSTHROUGH_COLUMNS = [
    *LOGGED_COLUMNS,
    "transaction_key",
    "country_length",
    "secured_3d",
]
_COST_LEVEL_TYPE = "struct<opportunity_cost: double, expected_bv: double>"


def replay(
    sessions: Sessions, router: Router, opportunity_costs: Sequence[float] | None = None
) -> DataFrame:
    """Simulate the policy, returning one row per session and ``opportunity_cost`` (default: the configured one).

    The result contains ``POLICY_COLUMNS``, ``LOGGED_COLUMNS`` and the first attempt's ``SEGMENT_COLUMNS``.
    ``route`` lists the providers the policy tried. ``logged_route`` lists the logged providers up to the
    attempt limit, with null for any not in the fee schedule. All cost levels use the same random draws.
    """
    settings = router.settings
    costs = (
        [settings.opportunity_cost] if opportunity_costs is None else opportunity_costs
    )
    purchases = summarize_with_first_attempt_features(
        sessions,
        _encode_logged_steps(router),
        first_attempt_value("length(country)", "country_length"),
        *outcome_aggregates(router.schedule, settings, "logged_"),
        settings=settings,
    )
    prefer_sql = (
        sessions.estimated_rows < settings.compiled_retries_min_rows
        and isinstance(router.model, CompiledModel)
    )
    provider_names = sql_texts(_order_candidates_first(router))
    simulate = (
        _simulate_in_batches
        if router.candidates and costs and not prefer_sql
        else _simulate_policy
    )
    return simulate(purchases, router, costs).selectExpr(
        "purchase_group",
        "opportunity_cost",
        "n_attempts",
        "success",
        "total_cost",
        f"{profit('success', 'total_cost', settings)} AS profit",
        "expected_bv",
        "get(route, 0) AS first_psp",
        "get(route, 1) AS second_psp",
        "n_from_log",
        "route",
        f"transform(logged_steps, logged -> get({provider_names}, int(logged div 2))) AS logged_route",
        *LOGGED_COLUMNS,
        *extract_country_and_card("country_length"),
        "secured_3d",
    )


def _order_candidates_first(router: Router) -> list[str]:
    return list(dict.fromkeys([*router.candidates, *router.schedule.providers]))


def _encode_logged_steps(router: Router) -> Column:
    """Build an aggregate that encodes each attempt, up to the limit, as ``2 * provider_index + success``."""
    limit = router.settings.max_attempts
    providers = _order_candidates_first(router)
    encoded_step = (
        f"2 * coalesce({sql_position('psp', providers)}, {len(providers)}) + success"
    )
    steps = sql_array(
        (
            f"max(IF(attempt_number = {i}, {encoded_step}, NULL))"
            for i in range(1, limit + 1)
        ),
        "int",
    )
    return F.expr(f"slice({steps}, 1, int(least(count(*), {limit}))) AS logged_steps")


def _simulate_in_batches(
    purchases: DataFrame, router: Router, costs: Sequence[float]
) -> DataFrame:
    """Run the Arrow UDF equivalent of ``_simulate_policy``. Runtime scales with actual attempts, not the limit."""
    policy = _build_policy(router)
    feature_names = router.settings.static_features
    cost_levels = np.array(costs, float)
    forest_broadcast = purchases.sparkSession.sparkContext.broadcast(
        tuple(router.model.forest)
    )

    @arrow_udf(SIMULATION_RESULTS_TYPE)
    def simulate(
        features: pa.Array, logged_steps: pa.Array, draws: pa.Array
    ) -> pa.Array:
        forest = Forest(*forest_broadcast.value)
        feature_matrix = forest.values(
            dict(zip(feature_names, features.flatten(), strict=True)), len(features)
        )
        return simulate_sessions(
            forest, policy, cost_levels, feature_matrix, logged_steps, draws
        )

    features_col = struct(
        *(col(name).cast("double").alias(name) for name in feature_names)
    )
    draws_col = F.expr(
        f"transform(logged_steps, (logged, step) -> {replay_random_uniform(router.settings.seed, 'step')})"
    )
    return purchases.withColumn(
        "plays", simulate(features_col, "logged_steps", draws_col)
    ).selectExpr("*", "inline_outer(plays)")


def _build_policy(router: Router) -> Policy:
    settings = router.settings
    features = router.model.forest.features
    history = np.zeros((len(router.candidates), len(features)))
    history[
        :,
        [features.index("n_previous_attempts"), features.index("n_previous_failures")],
    ] = 1
    for counter, candidate in _get_candidate_history_features(router).items():
        history[candidate, features.index(counter)] = 1
    fees = np.array([router.schedule.fees[psp] for psp in router.candidates], float)
    return Policy(
        router.candidates,
        *fees.T,
        history,
        settings.basket,
        settings.margin,
        VALUE_TOLERANCE,
    )


def _simulate_policy(
    purchases: DataFrame, router: Router, costs: Sequence[float]
) -> DataFrame:
    """Compute the final state (see ``_state_fields_sql``) and ``expected_bv`` per purchase and ``opportunity_cost``.

    Cost levels with the same route so far share a row, where ``value_<level>`` is non-null only for those levels.
    They share the first scoring pass and random draw, and the row splits only when they select different providers.
    """
    can_simulate = bool(router.candidates and costs)
    df = purchases.selectExpr(
        "purchase_group",
        "logged_steps",
        f"struct({', '.join(_PASSTHROUGH_COLUMNS)}) AS carried",
        # Trees compare doubles, so cast the inputs once instead of at every split.
        *(
            f"double({name}) AS {column}"
            for name, column in _get_static_inputs(router).items()
        ),
        *(
            f"{initial} AS {name}"
            for name, (initial, _) in _state_fields_sql(router).items()
        ),
        *(f"0D AS value_{level}" for level in range(len(costs))),
    )
    df = router.model.settled(df, router.candidates, _get_static_inputs(router))
    if can_simulate:
        df = _simulate_step(df, router, costs, step=0)
    structs = (
        f"CAST(struct({sql_double(cost)}, value_{level}) AS {_COST_LEVEL_TYPE})"
        for level, cost in enumerate(costs)
    )
    # With plain inline, Spark would infer a non-empty filter that re-evaluates the last step.
    df = df.selectExpr(
        "*", f"inline_outer({sql_array(structs, _COST_LEVEL_TYPE)})"
    ).where("expected_bv IS NOT NULL")
    return (_simulate_retries(df, router) if can_simulate else df).selectExpr(
        "*", "carried.*"
    )


def _simulate_step(
    df: DataFrame, router: Router, costs: Sequence[float], step: int
) -> DataFrame:
    """Simulate one attempt. Completed sessions get null ``probs`` and ``pick``, so their state is unchanged."""
    is_active = "NOT success AND n_attempts < size(logged_steps)"
    probs = router.model.rescored(
        router.candidates,
        _get_static_inputs(router),
        _build_history_inputs(router, step),
        is_active,
    )
    levels = range(len(costs))
    value_exprs = (
        f"{router.values(opportunity_cost=sql_double(costs[i]))} AS bvs_{i}"
        for i in levels
    )
    pick_exprs = (
        f"IF(value_{i} IS NULL, int(NULL), {router.best(f'bvs_{i}')}) AS pick_{i}"
        for i in levels
    )
    distinct_picks = f"array_except(array({', '.join(f'pick_{i}' for i in levels)}), array(int(NULL)))"
    # Even with one level, the generator stops Spark from collapsing the steps and duplicating their expressions.
    pick = f"explode_outer(IF(probs IS NULL, NULL, {distinct_picks}))"
    scored = (
        df.select("*", probs.alias("probs"))
        .selectExpr("*", *value_exprs)
        .selectExpr("*", *pick_exprs)
    )
    outcomes = scored.selectExpr("*", f"{pick} AS pick").selectExpr(
        "*", f"{_success_sql(router)} AS succeeds"
    )

    updates = {name: expr for name, (_, expr) in _state_fields_sql(router).items()}
    updates |= {
        f"value_{i}": f"CASE WHEN pick_{i} = pick THEN value_{i} + bvs_{i}[pick] END"
        for i in levels
    }
    return outcomes.selectExpr(
        *(
            (
                f"IF(pick IS NULL, {name}, {updates[name]}) AS {name}"
                if name in updates
                else name
            )
            for name in df.columns
        )
    )


def _simulate_retries(df: DataFrame, router: Router) -> DataFrame:
    """Simulate all attempts after the first. Expects one row per session and cost level."""
    updates = {
        name: expr for name, (_, expr) in _state_fields_sql(router, "state.").items()
    }
    updates["expected_bv"] = "state.expected_bv + bvs[pick]"
    retry = _bind_sql_variables(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in updates.items())})",
        probs=router.model.rescored_sql(
            router.candidates,
            _build_history_inputs(router, "state.n_attempts", "state."),
        ),
        bvs=router.values(opportunity_cost="opportunity_cost"),
        pick=router.best(),
        succeeds=_success_sql(router, "state."),
    )
    initial_state = f"struct({', '.join(updates)})"
    retry_steps = f"slice(logged_steps, 2, {router.settings.max_attempts})"
    retries = f"aggregate({retry_steps}, {initial_state}, (state, logged) -> IF(state.success, state, {retry}))"
    result = df.selectExpr(
        "*",
        f"IF(success OR size(logged_steps) = 1, {initial_state}, {retries}) AS ended",
    )
    return result.drop(*updates).selectExpr("*", "ended.*")


def _get_candidate_history_features(router: Router) -> dict[str, int]:
    """Map each per-provider attempt count feature to its candidate index."""
    counters = router.settings.tried_counters
    return {
        counters[psp]: index
        for index, psp in enumerate(router.candidates)
        if psp in counters
    }


def _get_static_inputs(router: Router) -> dict[str, str]:
    return {name: f"{name}_value" for name in router.settings.static_features}


def _build_history_inputs(
    router: Router, n_attempts: int | str, prefix: str = ""
) -> Inputs:
    """Build the history features after ``n_attempts``. All of these attempts failed, as a success ends the replay."""
    counters = {
        counter: prefix + counter
        for counter in _get_candidate_history_features(router)
        if n_attempts
    }
    return (
        router.no_history
        | counters
        | {"n_previous_attempts": n_attempts, "n_previous_failures": n_attempts}
    )


def _logged_step_sql(prefix: str) -> str:
    return f"get(logged_steps, int({prefix}n_attempts))"


def _success_sql(router: Router, prefix: str = "") -> str:
    logged = _logged_step_sql(prefix)
    draw = replay_random_uniform(router.settings.seed, f"{prefix}n_attempts")
    return f"CASE WHEN {logged} div 2 = pick THEN {logged} % 2 = 1 WHEN pick IS NOT NULL THEN {draw} < probs[pick] END"


def _state_fields_sql(router: Router, prefix: str = "") -> dict[str, tuple[str, str]]:
    """Return the initial and update SQL expressions for each field of the simulation state.

    Updates use ``pick`` and ``succeeds``, and qualify the previous state's fields with ``prefix``.
    """
    totals = {
        "n_attempts": ("0L", "1"),
        "total_cost": (
            "0D",
            f"IF(succeeds, {router.fees(True)}, {router.fees(False)})[pick]",
        ),
        "n_from_log": ("0L", f"int({_logged_step_sql(prefix)} div 2 = pick)"),
        **{
            name: ("0D", f"double(pick = {index})")
            for name, index in _get_candidate_history_features(router).items()
        },
    }
    return {
        "success": ("false", "succeeds"),
        "route": (
            sql_array([], "string"),
            f"array_append({prefix}route, {router.names()}[pick])",
        ),
        **{
            name: (initial, f"{prefix}{name} + {increment}")
            for name, (initial, increment) in totals.items()
        },
    }


def _bind_sql_variables(body: str, **bindings: str) -> str:
    """Wrap ``body`` so each binding is evaluated once, in order, and is in scope for later bindings and ``body``."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
