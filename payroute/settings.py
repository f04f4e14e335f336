"""Business assumptions and model settings shared by all jobs."""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

CALIBRATION_METHODS = ("isotonic", "sigmoid")


class TreeLimits(NamedTuple):
    """Stopping criteria for tree growth. Both sample limits use unweighted attempt counts."""

    max_depth: int
    min_samples_leaf: int
    min_samples_split: int

    @property
    def most_nodes(self) -> int:
        return 2 ** (self.max_depth + 1) - 1


@dataclass(frozen=True)
class Settings:
    """Job configuration. Override fields with ``dataclasses.replace``."""

    # A longer gap between attempts with the same transaction key starts a new purchase.
    session_gap_seconds: int = 600
    # Minimum row count at which a skewed key is worth splitting across tasks.
    hot_key_min_rows: int = 50_000
    # Approximate number of attempts sorted per task. Bounds memory usage without affecting results.
    rows_per_task: int = 400_000

    # Categorical values that each get a feature column, in feature order.
    countries: tuple[str, ...] = ("Germany", "Austria", "Switzerland")
    cards: tuple[str, ...] = ("Visa", "Master", "Diners")
    providers: tuple[str, ...] = ("Moneycard", "Goldcard", "UK_Card", "Simplecard")

    # Fixed basket value in euros, the fraction earned on success, and the fraction assumed lost
    # on failure. The opportunity cost affects routing but is never deducted from profit.
    basket: float = 200.0
    margin: float = 0.05
    opportunity_cost: float = 0.04
    cost_sweep_percent: tuple[int, ...] = (0, 2, 4, 6, 8, 10)
    max_attempts: int = 10
    months_in_log: float = 2.0
    # Approximate attempt count at which replay retries switch from Spark's interpreter to NumPy's compiled loops.
    compiled_retries_min_rows: int = 100_000

    # Folder of the serving model, as saved by training. Defaults to a location alongside the input tables.
    model_dir: str | None = None
    # Models up to this many nodes are compiled into the query; larger ones are broadcast. Scores are identical.
    max_compiled_nodes: int = 4_000

    seed: int = 13
    test_share: float = 0.2
    n_folds: int = 5
    min_training_rows: int = 50
    balance_classes: bool = True
    calibration: str = "isotonic"

    # Hyperparameter grid.
    max_depths: tuple[int, ...] = (3, 4, 5, 6)
    min_leaf_sizes: tuple[int, ...] = (20, 40, 80, 160)
    min_split_sizes: tuple[int, ...] = (50, 100, 200, 400)

    # Tree limits for jobs that skip tuning.
    default_limits: TreeLimits = TreeLimits(4, 160, 400)
    provider_limits: tuple[tuple[str, TreeLimits], ...] = (
        ("Goldcard", TreeLimits(4, 80, 200)),
        ("UK_Card", TreeLimits(5, 160, 400)),
    )

    def __post_init__(self) -> None:
        all_limits = [
            *self.grid,
            self.default_limits,
            *dict(self.provider_limits).values(),
        ]
        rules = {
            "session_gap_seconds must be at least 1": self.session_gap_seconds >= 1,
            "rows_per_task must be at least 1": self.rows_per_task >= 1,
            "max_attempts must be at least 1": self.max_attempts >= 1,
            "months_in_log must be positive": self.months_in_log > 0,
            "test_share must lie between 0 and 1": 0 < self.test_share < 1,
            "n_folds must be at least 2": self.n_folds >= 2,
            f"calibration must be one of {CALIBRATION_METHODS}": self.calibration
            in CALIBRATION_METHODS,
            "the tuning grid must not be empty": bool(self.grid),
            "tree depths must lie between 0 and 30": all(
                0 <= limits.max_depth <= 30 for limits in all_limits
            ),
            "leaves must hold at least one row": all(
                limits.min_samples_leaf >= 1 for limits in all_limits
            ),
            "countries, cards and providers must give distinct feature names": (
                len(set(self.features)) == len(self.features)
            ),
        }
        errors = [message for message, is_valid in rules.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, converting lists to tuples and ``TreeLimits``."""
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        if "default_limits" in fields:
            fields["default_limits"] = TreeLimits(*fields["default_limits"])
        if "provider_limits" in fields:
            fields["provider_limits"] = tuple(
                (psp, TreeLimits(*limits))
                for psp, limits in dict(fields["provider_limits"]).items()
            )
        return cls(**fields)

    @property
    def revenue_per_success(self) -> float:
        return self.basket * self.margin

    @property
    def grid(self) -> list[TreeLimits]:
        """All hyperparameter combinations, indexed by ``config_id``, with the last parameter varying fastest."""
        axes = (self.max_depths, self.min_leaf_sizes, self.min_split_sizes)
        return [TreeLimits(*values) for values in itertools.product(*axes)]

    def tasks_for(self, n_rows: int) -> int:
        return -(-n_rows // self.rows_per_task)

    def limits_for(self, psp: str) -> TreeLimits:
        return dict(self.provider_limits).get(psp, self.default_limits)

    @property
    def country_flags(self) -> dict[str, str]:
        """Mapping from country to its one-hot feature name."""
        return _build_feature_names("in", self.countries)

    @property
    def card_flags(self) -> dict[str, str]:
        """Mapping from card brand to its one-hot feature name."""
        return _build_feature_names("is", self.cards)

    @property
    def tried_counters(self) -> dict[str, str]:
        """Mapping from provider to the name of the feature that counts its previous attempts."""
        return _build_feature_names("tried", self.providers)

    @property
    def static_features(self) -> list[str]:
        """Features derived from checkout data alone."""
        calendar = ["hour", "day_of_week", "day_of_month", "is_weekend"]
        day_parts = ["is_night", "is_morning", "is_afternoon", "is_evening"]
        return [
            "amount",
            "secured_3d",
            *calendar,
            *day_parts,
            *self.country_flags.values(),
            *self.card_flags.values(),
        ]

    @property
    def history_features(self) -> list[str]:
        """Features that count previous attempts within the same purchase."""
        return [
            "n_previous_attempts",
            "n_previous_failures",
            *self.tried_counters.values(),
        ]

    @property
    def features(self) -> list[str]:
        """The model's input columns. Their order breaks ties between equally good splits."""
        return self.static_features + self.history_features


def _build_feature_names(prefix: str, values: tuple[str, ...]) -> dict[str, str]:
    return {
        value: f"{prefix}_{re.sub('[^a-z0-9]+', '_', value.lower())}"
        for value in values
    }


DEFAULTS = Settings()
