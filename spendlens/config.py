"""Business assumptions and default settings for all jobs.

All dataclasses are frozen; use ``Config.changed`` to get a copy with overrides.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class AttributionConfig:
    """Settings for attributing a customer journey's value to its touchpoints."""

    decay_rate: float = 0.1
    lookback_days: int = 30
    first_touch_weight: float = 0.4
    last_touch_weight: float = 0.4
    middle_touch_weight: float = 0.2
    # Weight per touchpoint type; unlisted and null types fall back to `other_type_weight`.
    type_weights: Mapping[str, float] = field(
        default_factory=lambda: {"click": 0.5, "view": 0.3, "impression": 0.2}
    )
    other_type_weight: float = 0.25
    # Weight of each model in the ensemble.
    model_weights: Mapping[str, float] = field(
        default_factory=lambda: {
            "decay": 0.3,
            "position": 0.2,
            "equal": 0.3,
            "type": 0.2,
        }
    )
    weak_touch_quantile: float = 0.25
    # Each (platform, type) pair is a separate channel; all remaining touchpoints map to the "other" channel.
    channel_platforms: tuple[str, ...] = ("amazon", "walmart")
    channel_types: tuple[str, ...] = ("click", "view", "impression")


@dataclass(frozen=True)
class FinanceConfig:
    """Rates, fallback costs and targets for the financial analysis."""

    discount_rate: float = 0.12
    tax_rate: float = 0.25

    # Fallbacks for costs missing from the ledger.
    goods_cost_rate: float = 0.4
    platform_fee_rate: float = 0.12
    fulfillment_cost_rate: float = 0.08
    fulfillment_cost_per_order: float = 3.5
    storage_cost_per_day: float = 2.0

    # Working capital.
    carrying_cost_rate: float = 0.15
    payment_terms_days: int = 30
    inventory_days: int = 45
    payable_days: int = 30
    inventory_share_of_spend: float = 0.3

    # Fee schedules as (referral rate on sales, fulfilment fee per order, storage fee per day).
    platform_fees: Mapping[str, tuple[float, float, float]] = field(
        default_factory=lambda: {
            "amazon": (0.15, 3.5, 0.85),
            "walmart": (0.12, 3.0, 0.65),
        }
    )
    other_platform_fees: tuple[float, float, float] = (0.13, 3.25, 0.75)

    # Customer lifetime value (CLV), with fallbacks for campaign-days that have no tracked customers.
    repeat_purchase_rate: float = 0.3
    orders_per_year: float = 4.0
    retention_years: int = 3
    gross_margin_rate: float = 0.35
    untracked_lifetime_value: float = 250.0
    untracked_sales_multiple: float = 1.2

    # Risk.
    volatility_window: int = 30
    default_volatility: float = 0.1
    sharpe_premium: float = 0.1

    # Weight of each ROAS metric in the composite score.
    composite_weights: Mapping[str, float] = field(
        default_factory=lambda: {
            "true_roas": 0.3,
            "contribution_roas": 0.25,
            "clv_roas": 0.2,
            "wc_adjusted_roas": 0.15,
            "tax_adjusted_roas": 0.1,
        }
    )
    # Industry benchmarks for e-commerce advertising.
    benchmarks: Mapping[str, float] = field(
        default_factory=lambda: {
            "basic_roas": 4.0,
            "true_roas": 2.5,
            "contribution_roas": 1.8,
            "clv_roas": 3.0,
            "composite_roi_score": 2.5,
        }
    )
    # Campaign ROAS and ROI targets.
    targets: Mapping[str, float] = field(
        default_factory=lambda: {
            "true_roas": 3.0,
            "contribution_roas": 2.0,
            "clv_roas": 4.0,
            "composite_roi_score": 2.0,
        }
    )
    low_return: float = 1.5

    @property
    def daily_discount_rate(self) -> float:
        return self.discount_rate / DAYS_PER_YEAR

    @property
    def lifetime_orders(self) -> float:
        """Expected orders per customer over the retention period, discounted to present value."""
        return sum(
            self.orders_per_year
            * self.repeat_purchase_rate**year
            / (1 + self.discount_rate) ** (year + 1)
            for year in range(self.retention_years)
        )


@dataclass(frozen=True)
class AllocationConfig:
    """Campaign budget allocation settings. An N-day lookback covers the latest date and the N days before it."""

    budget: float = 100_000.0
    return_lookback_days: int = 30
    risk_lookback_days: int = 60
    spend_lookback_days: int = 7
    return_premium: float = 1.1
    idle_day_roas: float = 3.0
    risk_aversion: float = 0.5
    frontier_risk_aversions: tuple[float, ...] = (0.1, 0.3, 0.5, 0.7, 0.9)
    max_campaign_share: float = 0.4
    max_platform_share: float = 0.7
    transaction_cost_rate: float = 0.001
    reallocation_threshold: float = 0.1
    default_max_budget: float = 10_000.0
    planning_days: int = 30
    # Budget multiplier for each scenario.
    budget_scenarios: Mapping[str, float] = field(
        default_factory=lambda: {
            "Conservative": 0.8,
            "Current": 1.0,
            "Aggressive": 1.2,
            "Expansion": 1.5,
        }
    )
    # Fraction of sales retained in each stress scenario.
    stress_scenarios: Mapping[str, float] = field(
        default_factory=lambda: {
            "market_downturn": 0.8,
            "competition_increase": 0.85,
            "cost_inflation": 0.9,
            "platform_fee_increase": 0.95,
        }
    )


@dataclass(frozen=True)
class ModelConfig:
    """Feature, training and retraining settings for the regression models."""

    lags: tuple[int, ...] = (1, 3, 7)
    mean_windows: tuple[int, ...] = (7, 14, 30)
    regressors: tuple[str, ...] = (
        "gradient_boost",
        "fast_boost",
        "random_forest",
        "linear",
    )
    trees: int = 50
    boosting_depth: int = 3
    forest_depth: int = 5
    # Learning rate of each boosted regressor.
    learning_rates: Mapping[str, float] = field(
        default_factory=lambda: {"gradient_boost": 0.1, "fast_boost": 0.3}
    )
    ridge_penalty: float = 1.0
    test_fraction: float = 0.2
    seed: int = 42
    # Minimum number of training partitions; more are used as needed to keep each within `training_task_rows`.
    # Tree learners sample per partition, so these two settings affect the fitted model just as the seed does.
    training_tasks: int = 2
    training_task_rows: int = 250_000
    # Above this many training rows, trees are trained on binned data, which needs a fraction of the memory MLlib uses.
    max_unbinned_rows: int = 500_000
    min_training_rows: int = 50
    min_forecast_rows: int = 10
    retrain_after_days: int = 7
    forecast_days: int = 30
    decline_slope: float = -0.01


@dataclass(frozen=True)
class MonitoringConfig:
    """Alert thresholds for data quality and performance."""

    max_missing_rate: float = 0.3
    outlier_z_score: float = 3.0
    sales_decline: float = 0.15
    roas_decline: float = 0.2
    budget_overrun: float = 0.1
    min_model_score: float = 0.6


@dataclass(frozen=True)
class Config:
    """Top-level configuration, with one section per analysis."""

    attribution: AttributionConfig = field(default_factory=AttributionConfig)
    finance: FinanceConfig = field(default_factory=FinanceConfig)
    allocation: AllocationConfig = field(default_factory=AllocationConfig)
    models: ModelConfig = field(default_factory=ModelConfig)
    monitoring: MonitoringConfig = field(default_factory=MonitoringConfig)

    def changed(self, **overrides: Mapping[str, Any]) -> Config:
        """Return a copy with overrides applied, e.g. ``Config().changed(finance={"tax_rate": 0.3})``."""
        return _apply_overrides(self, overrides)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {setting.name for setting in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"{type(section).__name__} has no setting {', '.join(sorted(unknown_keys))}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current):
            changes[name] = _apply_overrides(current, value)
        else:
            changes[name] = tuple(value) if isinstance(current, tuple) else value
    return replace(section, **changes)


DEFAULTS = Config()
