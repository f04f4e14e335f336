"""Numeric SQL expressions with no built-in Spark equivalent."""

from __future__ import annotations

MIN_P_VALUE = 1e-300


def round_half_even(value: str, decimals: int) -> str:
    """Round a double half to even, avoiding the decimal conversion that ``bround`` performs."""
    return f"rint(({value}) * 1E{decimals}) / 1E{decimals}"


def is_finite(value: str) -> str:
    """Return a predicate that is false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf')) IS TRUE"


def two_sided_p_value(t: str, dof: str) -> str:
    """Return the two-sided p-value of the Student's t statistic ``t`` with ``dof`` degrees of freedom.

    Uses the regularized incomplete beta function from Commons Math, which ships with Spark. Near
    ``t`` = 0 its complement is evaluated, which stays accurate for billions of degrees of freedom.
    """

    def regularized_beta(x: str, a: str, b: str) -> str:
        return f"double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', {x}, {a}, {b}))"

    t_squared = f"({t} * {t})"
    half_dof = f"{dof} / 2D"
    central_prob = regularized_beta(
        f"{t_squared} / ({dof} + {t_squared})", "0.5D", half_dof
    )
    tail_prob = regularized_beta(f"{dof} / ({dof} + {t_squared})", half_dof, "0.5D")
    return f"""CASE
        WHEN {t} IS NULL THEN NULL
        WHEN abs({t}) < 2 THEN 1 - {central_prob}
        WHEN {tail_prob} < {MIN_P_VALUE} THEN 0D
        ELSE {tail_prob} END"""
