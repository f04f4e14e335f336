"""Provider fees, and the cost and profit of purchases under the historical routing."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payroute.functions.literals import sql_double, sql_lookup, sql_position, sql_texts
from payroute.operators.sessions import NO_PRIOR_SUCCESS, Sessions, first_attempt_value
from payroute.runtime import collect_at_most
from payroute.settings import DEFAULTS, Settings

MAX_PROVIDERS = 1000

OUTCOME_COLUMNS = ["n_attempts", "success", "total_cost", "profit"]


class Fee(NamedTuple):
    success: float
    failure: float


@dataclass(frozen=True)
class FeeSchedule:
    """Fees by provider, in tie-breaking order. They are inlined as SQL literals, so no join is needed."""

    fees: dict[str, Fee]

    @classmethod
    def from_table(cls, fees: DataFrame) -> FeeSchedule:
        rows = collect_at_most(fees, MAX_PROVIDERS, "the fee schedule")
        rows.sort(key=lambda row: (row.psp_order, row.psp))
        return cls({row.psp: Fee(row.fee_success, row.fee_failure) for row in rows})

    @property
    def providers(self) -> list[str]:
        return list(self.fees)

    def total(
        self, n_success: str = "success", n_failure: str = "(1 - success)"
    ) -> str:
        """Return SQL for the total fees at ``psp`` given the outcome counts, which default to a single attempt.

        The expression is null for an unknown provider.
        """
        totals = {
            psp: f"{n_success} * {sql_double(fee.success)} + {n_failure} * {sql_double(fee.failure)}"
            for psp, fee in self.fees.items()
        }
        return sql_lookup("psp", totals, "double")


def price_attempts(attempts: DataFrame, schedule: FeeSchedule) -> DataFrame:
    """Add ``fee`` and ``status``. Attempts with an unknown provider are kept, with a null fee."""
    priced = attempts.selectExpr("*", f"{schedule.total()} AS fee")
    return priced.selectExpr(
        "*", "IF(fee IS NULL, 'unknown_provider', 'priced') AS status"
    )


def profit(success: str, cost: str, settings: Settings) -> str:
    return f"IF({success}, {sql_double(settings.revenue_per_success)}, 0D) - {cost}"


def outcome_aggregates(
    schedule: FeeSchedule, settings: Settings = DEFAULTS, prefix: str = ""
) -> list[Column]:
    """Build session aggregates for ``OUTCOME_COLUMNS`` over the attempts up to and including the first success.

    Cost and profit are null if any of those attempts used a provider missing from the fee schedule.
    """
    fee = f"IF({NO_PRIOR_SUCCESS}, {schedule.total()}, 0D)"
    success = "max(success) = 1"
    cost = f"IF(count({fee}) = count(*), sum({fee}), NULL)"
    exprs = [
        f"count_if({NO_PRIOR_SUCCESS})",
        success,
        cost,
        profit(success, cost, settings),
    ]
    return [
        F.expr(f"{expr} AS {prefix}{name}")
        for name, expr in zip(OUTCOME_COLUMNS, exprs, strict=True)
    ]


def session_outcomes(
    sessions: Sessions, schedule: FeeSchedule, settings: Settings = DEFAULTS
) -> DataFrame:
    return sessions.summarize(*outcome_aggregates(schedule, settings)).select(
        "purchase_group", *OUTCOME_COLUMNS
    )


def outcome_measures(prefix: str = "") -> dict[str, str]:
    """Return SQL aggregates that summarize ``OUTCOME_COLUMNS`` across sessions, keyed by output column name."""
    return {
        "n_sessions": "count(*)",
        "success_rate": f"avg(int({prefix}success))",
        "avg_attempts": f"avg({prefix}n_attempts)",
        "avg_cost": f"avg({prefix}total_cost)",
        "avg_profit": f"avg({prefix}profit)",
        "total_profit": f"zeroifnull(sum({prefix}profit))",
    }


def summarize_by_first_provider(
    sessions: Sessions, schedule: FeeSchedule, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize success, cost and profit by each session's first provider, excluding sessions with unknown fees."""
    first_position = first_attempt_value(
        sql_position("psp", schedule.providers), "first_position"
    )
    first_psp = F.expr(
        f"get({sql_texts(schedule.providers)}, first_position) AS first_psp"
    )
    outcomes = sessions.summarize(
        first_position, *outcome_aggregates(schedule, settings)
    )
    measures = (
        F.expr(f"{expr} AS {name}") for name, expr in outcome_measures().items()
    )
    return outcomes.where("profit IS NOT NULL").groupBy(first_psp).agg(*measures)
