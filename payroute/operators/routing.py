"""Choose the provider with the highest expected business value.

Business value is expected revenue minus the expected fee and the share of the basket assumed lost
on failure. Routing uses only projections, so it needs no shuffle and supports streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payroute.functions.literals import (
    sql_array,
    sql_double,
    sql_element_at,
    sql_position,
    sql_texts,
)
from payroute.functions.value import expected_cost, expected_loss, expected_revenue
from payroute.operators.economics import FeeSchedule
from payroute.operators.features import parse_requests
from payroute.settings import DEFAULTS, Settings
from payroute.trees.model import AMOUNT_INPUT, Inputs, SuccessModel, with_model_inputs

# Values within this tolerance are tied. Ties go to the provider listed first in the fee schedule.
VALUE_TOLERANCE = 1e-9

OFFER_COLUMNS = ["prob", "exp_cost", "exp_revenue", "bv"]


@dataclass(frozen=True)
class Router:
    """Builds routing expressions from a model and a fee schedule. SQL arrays have one entry per candidate."""

    model: SuccessModel
    schedule: FeeSchedule
    settings: Settings = DEFAULTS

    @property
    def candidates(self) -> list[str]:
        """Providers that have both fees and a model, in tie-breaking order."""
        return [psp for psp in self.schedule.providers if psp in self.model.providers]

    @property
    def no_history(self) -> Inputs:
        """Zeroed history features for a first attempt. Tree splits on these constants are resolved before scoring."""
        return dict.fromkeys(self.settings.history_features, 0)

    def names(self) -> str:
        return sql_texts(self.candidates)

    def fees(self, success: bool) -> str:
        return sql_array(
            (self._fee(index, success) for index in range(len(self.candidates))),
            "double",
        )

    def probabilities(
        self, inputs: Inputs | None = None, condition: str = "true"
    ) -> Column:
        return self.model.probabilities(self.candidates, inputs, condition).alias(
            "probs"
        )

    def offer(
        self,
        candidate: int | str,
        basket: str | None = None,
        opportunity_cost: str | None = None,
    ) -> dict[str, str]:
        """Build SQL for a candidate's ``OFFER_COLUMNS`` from the ``probs`` array. Defaults come from the settings."""
        basket = basket or sql_double(self.settings.basket)
        prob = sql_element_at("probs", candidate)
        cost = expected_cost(
            prob, self._fee(candidate, True), self._fee(candidate, False)
        )
        revenue = expected_revenue(prob, basket, sql_double(self.settings.margin))
        loss = expected_loss(
            prob, basket, opportunity_cost or sql_double(self.settings.opportunity_cost)
        )
        return dict(
            zip(
                OFFER_COLUMNS,
                [prob, cost, revenue, f"{revenue} - {cost} - {loss}"],
                strict=True,
            )
        )

    def values(
        self, basket: str | None = None, opportunity_cost: str | None = None
    ) -> str:
        """Build SQL for all candidates' business values from the ``probs`` array."""
        offers = (
            self.offer(index, basket, opportunity_cost)
            for index in range(len(self.candidates))
        )
        return sql_array((offer["bv"] for offer in offers), "double")

    def best(self, bvs: str = "bvs") -> str:
        """Build SQL for the index of the best candidate in the ``bvs`` array, even if its value is negative."""
        threshold = f"array_max({bvs}) - {VALUE_TOLERANCE}"
        when_clauses = (
            f"WHEN get({bvs}, {i}) >= {threshold} THEN {i}"
            for i in range(len(self.candidates))
        )
        return f"CASE {' '.join(when_clauses)} END" if self.candidates else "int(NULL)"

    def _fee(self, candidate: int | str, success: bool) -> str:
        if isinstance(candidate, str):
            return sql_element_at(self.fees(success), candidate)
        fee = self.schedule.fees[self.candidates[candidate]]
        return sql_double(fee.success if success else fee.failure)


def _score_candidates(
    features: DataFrame,
    router: Router,
    basket: str | None = None,
    inputs: Inputs | None = None,
    condition: str = "true",
) -> DataFrame:
    """Add arrays of success probabilities (``probs``) and business values (``bvs``)."""
    scored = with_model_inputs(features).select(
        "*", router.probabilities(inputs, condition)
    )
    return scored.selectExpr("*", f"{router.values(basket)} AS bvs")


def _select_best_candidate(
    scored: DataFrame, router: Router, basket: str | None = None
) -> DataFrame:
    """Add the best candidate as ``rec_psp``, along with its ``OFFER_COLUMNS``."""
    offer_exprs = (
        f"{expr} AS {name}" for name, expr in router.offer("pick", basket).items()
    )
    selected = scored.selectExpr("*", f"{router.best()} AS pick")
    return selected.selectExpr(
        "*", f"get({router.names()}, pick) AS rec_psp", *offer_exprs
    )


def recommend(features: DataFrame, router: Router) -> DataFrame:
    """Add ``rec_psp`` and its ``OFFER_COLUMNS``, using the configured basket value for every row."""
    return _select_best_candidate(
        _score_candidates(features, router), router
    ).selectExpr(*features.columns, "rec_psp", *OFFER_COLUMNS)


def compute_routing_agreement(features: DataFrame, router: Router) -> DataFrame:
    """Cross-tabulate logged and recommended providers, with the mean business value of each."""
    return (
        _select_best_candidate(_score_candidates(features, router), router)
        .groupBy("psp", "rec_psp")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(success) AS success_rate"),
            F.expr(
                f"avg(get(bvs, {sql_position('psp', router.candidates)})) AS avg_logged_bv"
            ),
            F.expr("avg(bv) AS avg_rec_bv"),
        )
    )


def route_requests(requests: DataFrame, router: Router) -> DataFrame:
    """Route each raw checkout request using its own amount. Status is 'routed', or 'rejected' with null results."""
    parsed = parse_requests(requests, router.settings)
    decisions = _select_best_candidate(
        _score_candidates(
            parsed, router, AMOUNT_INPUT, router.no_history, "fault IS NULL"
        ),
        router,
        AMOUNT_INPUT,
    )
    status = "IF(fault IS NULL, 'routed', 'rejected') AS status"
    return decisions.selectExpr("request_id", status, "rec_psp", *OFFER_COLUMNS)


def rank_providers(requests: DataFrame, router: Router) -> DataFrame:
    """Return one row per request and candidate, with its ``OFFER_COLUMNS`` and 1-based rank in ``place``.

    ``requests`` is the output of ``get_valid_requests``.
    """
    outranked_by = (
        f"int(IF({other} < own, bvs[{other}] >= bvs[own] - {VALUE_TOLERANCE}, bvs[{other}] - {VALUE_TOLERANCE} > bvs[own]))"
        for other in range(len(router.candidates))
    )
    offer_exprs = (
        f"{expr} AS {name}" for name, expr in router.offer("own", AMOUNT_INPUT).items()
    )
    scored = _score_candidates(requests, router, AMOUNT_INPUT, router.no_history)
    exploded = scored.selectExpr("*", f"posexplode({router.names()}) AS (own, psp)")
    return exploded.selectExpr(
        "request_id",
        "psp",
        *offer_exprs,
        f"{' + '.join(['1', *outranked_by])} AS place",
    )
