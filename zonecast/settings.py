"""Deployment configuration: date ranges, features, model hyperparameters and policies."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import datetime
from typing import Any

from zonecast.functions.clock import SLOTS_PER_DAY, SLOTS_PER_WEEK
from zonecast.periods import Period

CALENDAR_FEATURES = ("hour", "minute", "dayofweek", "is_weekend", "time_slot_of_day")
TREND_FEATURE = "demand_trend_15m"


@dataclass(frozen=True)
class Calendar:
    """Date ranges for each stage. The first month is for model development and the next is for production."""

    first_month: str = "2025-01"
    production_month: str = "2025-02"
    train: Period = Period.days("2025-01-01", "2025-01-20")
    # Training days with a full week of history. Also the reference period for drift detection.
    fit: Period = Period.days("2025-01-08", "2025-01-20")
    validation: Period = Period.days("2025-01-21", "2025-01-25")
    test: Period = Period.days("2025-01-26", "2025-01-31")
    retrain: Period = Period.days("2025-01-08", "2025-01-25")
    retrain_holdout: Period = Period.days("2025-01-26", "2025-01-28")
    production_retrain: Period = Period.days("2025-02-01", "2025-02-15")
    production_holdout: Period = Period.days("2025-02-16", "2025-02-20")
    holiday: Period = Period.days("2025-01-01", "2025-01-01")
    regular_day: Period = Period.days("2025-01-08", "2025-01-08")

    def __post_init__(self) -> None:
        for earlier, later in (
            ("train", "validation"),
            ("fit", "validation"),
            ("validation", "test"),
            ("retrain", "retrain_holdout"),
            ("production_retrain", "production_holdout"),
        ):
            if not getattr(self, earlier).precedes(getattr(self, later)):
                raise ValueError(
                    f"calendar.{earlier} must end before calendar.{later} begins"
                )

    @property
    def production(self) -> Period:
        return Period.month(self.production_month)

    @property
    def live(self) -> Period:
        """The open-ended period from the start of production."""
        return self.production.onward()

    @property
    def all_months(self) -> Period:
        return Period.month(self.first_month).through(self.production)

    @property
    def splits(self) -> dict[str, Period]:
        return {"train": self.train, **self.unseen_splits}

    @property
    def unseen_splits(self) -> dict[str, Period]:
        return {"val": self.validation, "test": self.test}


@dataclass(frozen=True)
class FeatureSpec:
    """Feature lags and rolling window sizes, in 15-minute intervals."""

    lags: tuple[int, ...] = (1, 2, 4, 8, SLOTS_PER_DAY, SLOTS_PER_WEEK)
    rolling: tuple[int, ...] = (4, 8)

    def __post_init__(self) -> None:
        if not self.lags or min(*self.lags, *self.rolling, 1) < 1:
            raise ValueError(
                "features need a lag, and every lag and rolling length must be at least 1"
            )

    @property
    def has_trend(self) -> bool:
        return {1, 2} <= set(self.lags)

    @property
    def offsets(self) -> list[int]:
        """The sorted lookback offsets required by the lag and rolling features."""
        return sorted({*self.lags, *range(1, max(self.rolling, default=0) + 1)})

    @property
    def reach(self) -> int:
        return self.offsets[-1]

    @property
    def history_names(self) -> list[str]:
        """The names of the features derived from historical demand."""
        return [
            *(f"lag_{lag}" for lag in self.lags),
            *([TREND_FEATURE] if self.has_trend else []),
            *(
                f"rolling_{statistic}_{window_size}"
                for window_size in self.rolling
                for statistic in ("mean", "std")
            ),
        ]

    @property
    def names(self) -> list[str]:
        """The names of all model input columns, in order."""
        return ["zone_id", *CALENDAR_FEATURES, *self.history_names]


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters, shared by the champion and challengers regardless of training set size."""

    max_trees: int = 250
    max_depth: int = 8
    learning_rate: float = 0.08
    feature_share: float = 0.8
    max_leaves: int = 63
    min_leaf_rows: int = 20
    # The target is scaled by this many Poisson standard deviations at the recent demand level, so
    # one tree changes a forecast by at most learning_rate times that many standard deviations.
    unit_deviations: float = 6.0
    # Minimum fraction of the variance of a node's residual signs that a split must explain.
    min_split_gain: float = 0.002
    seed: int = 42
    patience: int = 20
    candidate_depths: tuple[int, ...] = (4, 6, 8)


@dataclass(frozen=True)
class AlertPolicy:
    """Degradation thresholds for a model's rolling error. Lengths are in logged 15-minute intervals."""

    window: int = SLOTS_PER_DAY
    long_window: int = 3 * SLOTS_PER_DAY
    min_intervals: int = 4
    warm_up: int = SLOTS_PER_DAY
    limit_factor: float = 1.15
    consecutive: int = 4
    # The model's expected MAE. Defaults to the MAE of its logged forecasts for the validation period.
    baseline_mae: float | None = None


@dataclass(frozen=True)
class DriftPolicy:
    """Monitored features and their drift thresholds."""

    # Features checked in production, checked on the test set, and reported per bin, respectively.
    monitored: tuple[str, ...] = (
        "lag_1",
        "lag_96",
        "rolling_mean_4",
        "hour",
        "dayofweek",
    )
    tested: tuple[str, ...] = ("lag_1", "lag_96", "rolling_mean_4")
    inspected: tuple[str, ...] = ("lag_1", "lag_4", "lag_96", "rolling_mean_4")
    bins: int = 10
    moderate_psi: float = 0.10
    significant_psi: float = 0.25
    ks_significance: float = 0.05
    ks_min_distance: float = 0.1


@dataclass(frozen=True)
class GatePolicy:
    """Promotion criteria for a challenger, and the zones, hours and days on which it is evaluated."""

    min_improvement_pct: float = 3.0
    max_high_regression_pct: float = 2.0
    high_zone_pct: int = 20
    peak_hours: tuple[int, ...] = (7, 8, 9, 17, 18, 19, 20)
    training_days: int = 15
    holdout_days: int = 5
    backtest_rounds: int = 7


@dataclass(frozen=True)
class ModelVersions:
    """The version names under which models are logged and registered."""

    champion: str = "model_v1"
    challenger: str = "model_v2"
    production_challenger: str = "model_v3"
    # Serving history as (start date, version) pairs, for deployments without a model registry.
    history: tuple[tuple[str, str], ...] = (
        ("2025-02-01", "model_v1"),
        ("2025-02-17", "model_v3"),
        ("2025-02-21", "model_v2"),
        ("2025-02-22", "model_v1"),
    )

    @staticmethod
    def after_trigger(triggered_at: datetime) -> str:
        """Return the version name of the challenger trained for the alert raised at ``triggered_at``."""
        return f"model_{triggered_at:%Y%m%d_%H%M}"


@dataclass(frozen=True)
class Settings:
    """Top-level deployment configuration, passed to jobs as the ``settings`` keyword argument."""

    calendar: Calendar = Calendar()
    features: FeatureSpec = FeatureSpec()
    boosting: BoostingParams = BoostingParams()
    alerts: AlertPolicy = AlertPolicy()
    drift: DriftPolicy = DriftPolicy()
    gate: GatePolicy = GatePolicy()
    versions: ModelVersions = ModelVersions()

    def watching(self, version: str, registered_mae: float | None) -> Settings:
        """Return a copy of the settings that monitors ``version``, using its registered MAE as the baseline."""
        alerts = replace(self.alerts, baseline_mae=registered_mae)
        return replace(
            self, alerts=alerts, versions=replace(self.versions, champion=version)
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse TOML overrides and apply them to the defaults. Periods are given as ``[first_day, last_day]``."""
        return _apply_override(cls(), tomllib.loads(text))


def _apply_override(default: Any, override: Any) -> Any:
    if isinstance(default, Period):
        return Period.days(*map(str, override))
    if is_dataclass(default):
        unknown_keys = set(override) - {field.name for field in fields(default)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings for {type(default).__name__}: {', '.join(sorted(unknown_keys))}"
            )
        return replace(
            default,
            **{
                name: _apply_override(getattr(default, name), override[name])
                for name in override
            },
        )
    return tuple(override) if isinstance(default, tuple) else override


DEFAULTS = Settings()
