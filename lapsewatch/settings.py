"""Run configuration and production defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass, replace
from typing import Any

# Stock codes of postage, fees and manual adjustments, which are not products.
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "M",
    "BANK CHARGES",
    "AMAZONFEE",
    "C2",
    "TEST",
    "ADJUST",
)


def _dict_field(**defaults: Any) -> Any:
    return field(default_factory=defaults.copy)


@dataclass(frozen=True)
class TierSettings:
    """Minimum churn probability and discount percentage for each risk tier."""

    high_from: float = 0.7
    medium_from: float = 0.4
    high_discount: int = 20
    medium_discount: int = 10
    low_discount: int = 0

    def __post_init__(self) -> None:
        if self.medium_from > self.high_from:
            raise ValueError("the medium tier must not start above the high tier")


@dataclass(frozen=True)
class StackSettings:
    """Fold count and per-estimator MLlib parameters for the stacked classifier."""

    folds: int = 5
    boosting: Mapping[str, Any] = _dict_field(
        maxIter=20,
        maxDepth=3,
        stepSize=0.2,
        subsamplingRate=0.8,
        minInstancesPerNode=20,
    )
    forest: Mapping[str, Any] = _dict_field(
        numTrees=30, maxDepth=6, minInstancesPerNode=10
    )
    linear: Mapping[str, Any] = _dict_field(regParam=0.02, maxIter=50, tol=1e-4)


@dataclass(frozen=True)
class FactorSettings:
    """Matrix factorization iterations, and the ridge penalty and confidence weight per purchase."""

    rounds: int
    penalty: float
    confidence: float


@dataclass(frozen=True)
class CellSettings:
    """Approximate search settings. The cell ``count`` defaults to sqrt(n) for n products.

    The number of cells probed is calibrated to reach ``recall`` against exact search on a sample.
    The sample fraction is ``calibration_share``, raised if needed to target at least
    ``calibration_customers`` customers.
    """

    count: int | None = None
    recall: float = 0.95
    calibration_share: float = 0.001
    calibration_customers: int = 256


@dataclass(frozen=True)
class RetrievalSettings:
    """Candidate count and settings for embedding training and search."""

    candidates: int = 50
    recent_purchases: int = 50
    vector_width: int = 64
    factorization: FactorSettings = FactorSettings(
        rounds=4, penalty=1.0, confidence=5.0
    )
    cells: CellSettings = CellSettings()


@dataclass(frozen=True)
class PromptSettings:
    """Number of recent purchases and candidates to include in a prompt."""

    history_length: int = 30
    offer_length: int = 20


@dataclass(frozen=True)
class RankingSettings:
    """Ranker list length, features, training customer share, penalty and factor model settings."""

    list_length: int = 10
    inputs: tuple[str, ...] = (
        "retrieval_rank",
        "score",
        "log_score",
        "inv_rank",
        "p_churn",
        "recency_days",
        "frequency",
        "monetary",
        "mean_interval_days",
        "product_diversity",
        "item_log_orders",
        "item_n_customers",
        "item_avg_price",
    )
    fit_percent: int = 80
    penalty: float = 0.001
    factor_width: int = 32
    factorization: FactorSettings = FactorSettings(
        rounds=6, penalty=0.02, confidence=20.0
    )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run."""

    non_product_codes: tuple[str, ...] = NON_PRODUCT_CODES
    horizon_days: int = 90
    window_count: int = 3
    look_back_days: tuple[int, ...] = (7, 14, 30, 60, 90, 180)
    half_life_days: float = 30.0
    bgnbd_penalty: float = 0.001
    cox_penalty: float = 0.05
    thresholds: tuple[float, ...] = (0.4, 0.5, 0.7)
    seed: int = 42
    tiers: TierSettings = field(default_factory=TierSettings)
    stack: StackSettings = field(default_factory=StackSettings)
    retrieval: RetrievalSettings = field(default_factory=RetrievalSettings)
    ranking: RankingSettings = field(default_factory=RankingSettings)
    prompts: PromptSettings = field(default_factory=PromptSettings)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load a TOML file as overrides to the defaults. Unknown settings raise an error."""
        with open(path, "rb") as file:
            return _apply_overrides(cls(), tomllib.load(file))


def _apply_overrides(default: Any, overrides: Any) -> Any:
    if is_dataclass(default):
        changes = {
            name: _apply_overrides(getattr(default, name), overrides[name])
            for name in overrides
        }
        return replace(default, **changes)
    if isinstance(default, Mapping):
        return {**default, **overrides}
    return tuple(overrides) if isinstance(default, tuple) else overrides


DEFAULTS = Settings()
