"""SQL expressions for the expected cost and revenue of routing a payment to a provider."""

from __future__ import annotations


def expected_cost(success_prob: str, fee_success: str, fee_failure: str) -> str:
    return f"({success_prob} * {fee_success} + (1 - {success_prob}) * {fee_failure})"


def expected_revenue(success_prob: str, basket_value: str, margin: str) -> str:
    return f"({success_prob} * {basket_value} * {margin})"


def expected_loss(success_prob: str, basket_value: str, opportunity_cost: str) -> str:
    """Return the failure probability times the portion of the basket value assumed lost on failure."""
    return f"((1 - {success_prob}) * {opportunity_cost} * {basket_value})"
