"""Continual learning loop: forecast, monitor, retrain on alert, then evaluate and promote the challenger."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.challenge import Challenge
from zonecast.functions.clock import QUARTER_HOUR
from zonecast.operators import gate, monitoring
from zonecast.operators.audit import RECORD_SCHEMA, audit_records
from zonecast.operators.model import DemandModel
from zonecast.operators.registry import registered_mae
from zonecast.operators.series import Series
from zonecast.periods import Period
from zonecast.session import checkpointed, create_literal_df
from zonecast.settings import Settings
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.workspace import BatchTable, Workspace
from zonecast.streaming.features import FeatureJob, feature_schema
from zonecast.streaming.monitors import ErrorTotalsTable


@dataclass(frozen=True)
class LoopState:
    """The state of the continual learning loop after a micro-batch."""

    serving: str
    baseline_mae: float | None
    watched_from: datetime
    # Timestamp of the pending retraining alert, if any, while waiting for its holdout data.
    trigger: datetime | None = None

    SCHEMA = "serving string, baseline_mae double, watched_from timestamp_ntz, trigger timestamp_ntz"


class ContinualLearning(FeatureJob):
    """Serve production forecasts from a stream of grid rows, and replace the model when it degrades.

    Each micro-batch is scored by the serving model and logged. A sustained alert triggers retraining: once
    the post-alert holdout data has arrived, a challenger is trained on pre-alert data and evaluated by the
    promotion gate. The selected model serves from the end of the holdout, even mid-batch, and monitoring
    restarts there. Results are therefore independent of batch boundaries if the input is in event-time order.

    A batch depends only on its rows and the state saved by the previous batch, and challenger versions
    are derived from the alert timestamp, so replaying a batch after a restart repeats the same steps.
    """

    _BEFORE_FIRST_BATCH = -1

    def __init__(self, workspace: Workspace, settings: Settings) -> None:
        feature_period = Period(
            settings.calendar.live.start - timedelta(days=settings.gate.training_days)
        )
        super().__init__(
            workspace, "continual_learning", settings.features, feature_period
        )
        self.settings = settings
        self.production = settings.calendar.live
        self.models = ModelRegistry(workspace)
        self.features = BatchTable(self.home, "features", feature_schema(self.spec))
        self.audit = BatchTable(self.home, "audit", RECORD_SCHEMA)
        self._errors = ErrorTotalsTable(self.home)
        self._states = BatchTable(self.home, "states", LoopState.SCHEMA)
        self._loaded: dict[str, DemandModel] = {}
        if not self._states.is_complete(self._BEFORE_FIRST_BATCH):
            champion = self.models.champion()
            initial_state = LoopState(
                champion.model_version, registered_mae(champion), self.production.start
            )
            self._store(initial_state, self._BEFORE_FIRST_BATCH)

    def result(self) -> DataFrame:
        return self.audit.read()

    def take(self, features_df: DataFrame, batch_id: int) -> None:
        state = LoopState(**self._states.get(batch_id - 1).first().asDict())
        production_df = self.features.put(features_df, batch_id).where(
            self.production.contains("ts")
        )
        max_event_time = production_df.agg(F.max("ts")).first()[0]
        records_df = self._served_by(state.serving, production_df)
        while True:
            errors = self._errors.add(records_df, batch_id)
            previous_version = state.serving
            if max_event_time is not None:
                state = self._react(
                    state, errors, known_until=max_event_time + QUARTER_HOUR
                )
            if state.serving == previous_version:
                break
            serving_period = Period(state.watched_from)
            rescored_df = self._served_by(
                state.serving, production_df.where(serving_period.contains("ts"))
            )
            records_df = records_df.where(
                ~serving_period.contains(monitoring.TIME_COLUMN)
            ).unionByName(rescored_df)
        self.audit.put(records_df, batch_id)
        self._store(state, batch_id)

    def _served_by(self, version: str, features_df: DataFrame) -> DataFrame:
        return checkpointed(
            audit_records(self._model(version).forecast(features_df), version)
        )

    def _react(
        self, state: LoopState, errors: Series, known_until: datetime
    ) -> LoopState:
        """Detect alerts and evaluate a challenger for each complete holdout, stopping at the first promotion."""
        initial_version = state.serving
        while state.serving == initial_version:
            state = replace(
                state, trigger=state.trigger or self._first_alert(state, errors)
            )
            if state.trigger is None:
                break
            training_period, holdout_period = gate.train_holdout_periods(
                state.trigger, self.settings.gate
            )
            if known_until < holdout_period.end:
                break
            state = self._decide(state, training_period, holdout_period)
        return state

    def _first_alert(self, state: LoopState, errors: Series) -> datetime | None:
        monitored_errors = errors.where(
            Period(state.watched_from).contains(monitoring.TIME_COLUMN)
        )
        with_threshold = monitoring.with_fixed_limit(
            monitored_errors, state.baseline_mae, self.settings.alerts
        )
        return (
            monitoring.alert_summary(
                monitoring.with_alerts(with_threshold, self.settings.alerts)
            )
            .first()
            .first_alert
        )

    def _decide(
        self, state: LoopState, training_period: Period, holdout_period: Period
    ) -> LoopState:
        features_df = self.features.read()
        version = self.settings.versions.after_trigger(state.trigger)
        challenge = Challenge(
            version, features_df, features_df, training_period, self.settings
        )
        forecasts_df = challenge.beside(
            self._model(state.serving), features_df.where(holdout_period.contains("ts"))
        )
        context = f"triggered at {state.trigger} and tested on {holdout_period}"
        gate_result = challenge.settle(forecasts_df, self.models, context).first()
        if not gate_result.promoted:
            return LoopState(
                state.serving, state.baseline_mae, watched_from=holdout_period.end
            )
        self._loaded = {version: challenge.model}
        # Never raise the baseline. The challenger was trained on little of the data that caused the alert, so
        # adopting its higher MAE after a marginal improvement would suppress all further retraining.
        return LoopState(
            version,
            min(state.baseline_mae, gate_result.challenger_mae),
            watched_from=holdout_period.end,
        )

    def _model(self, version: str) -> DemandModel:
        if version not in self._loaded:
            self._loaded = {version: self.models.load(self.models.entry(version))}
        return self._loaded[version]

    def _store(self, state: LoopState, batch_id: int) -> None:
        self._states.put(
            create_literal_df(self.spark, [asdict(state)], LoopState.SCHEMA), batch_id
        )
