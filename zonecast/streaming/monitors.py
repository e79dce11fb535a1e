"""Streaming jobs that maintain audits, alerts, drift scores and serving models. Input may arrive out of order."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from zonecast.operators import audit, drift, monitoring, registry
from zonecast.operators.series import Series
from zonecast.operators.skew import salted_join
from zonecast.periods import Period, in_any_period
from zonecast.session import checkpointed, create_literal_df
from zonecast.settings import DriftPolicy, Settings
from zonecast.sources.workspace import ChangeTable, Workspace
from zonecast.streaming.job import StreamJob


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Streaming ``distinct`` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged.where("is_new").drop("is_new")


class ErrorTotalsTable(ChangeTable):
    """Error totals per model and 15-minute interval, updated incrementally from streaming audit records."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(
            workspace, "errors", monitoring.INTERVAL_SCHEMA, monitoring.INTERVAL_KEY
        )

    def add(self, records: DataFrame, batch_id: int) -> Series:
        """Merge a micro-batch into the totals and return the full error series for each model."""
        previous_totals = self.as_of(batch_id - 1)
        series = monitoring.merge_intervals(
            monitoring.interval_errors(records).unionByName(previous_totals)
        )
        self.put(series.rows.exceptAll(previous_totals), batch_id)
        return series


class DelayedActualsJob(StreamJob):
    """Match streaming forecasts and actuals into one audit table, regardless of arrival order.

    Expects the output of :func:`audit.union_attempts_and_actuals`. Uses a stateful aggregation because a
    stream-stream join could neither wait indefinitely for an actual nor let a higher attempt replace a row.
    """

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace, "delayed_actuals")
        self.audit = ChangeTable(
            self.home,
            "audit",
            audit.OUTCOME_SCHEMA,
            ["zone_id", "prediction_timestamp"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = audit.compute_outcomes(audit.match_latest_attempts(stream))
        return records.writeStream.outputMode("update").foreachBatch(self.audit.put)

    def result(self) -> DataFrame:
        return self.audit.read()


class DegradationMonitor(StreamJob):
    """Maintain the champion model's rolling error and alerts from a stream of audit records.

    Records are deduplicated using streaming state, then added to stored totals per 15-minute interval. A
    late record can change the alert threshold and every later window, so each micro-batch recomputes the
    alerts from those totals (only 96 rows per day) and upserts the changed rows.
    """

    def __init__(self, workspace: Workspace, settings: Settings) -> None:
        super().__init__(workspace, "degradation_monitor")
        self.settings = settings
        schema = "prediction_timestamp timestamp_ntz, zones bigint, rolling_mae double, alert boolean"
        self.monitor = ChangeTable(
            self.home, "monitor", schema, [monitoring.TIME_COLUMN]
        )
        self._errors = ErrorTotalsTable(self.home)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        calendar = self.settings.calendar
        is_scored = (col("model_version") == self.settings.versions.champion) & col(
            "actual_demand"
        ).isNotNull()
        monitored = stream.where(
            is_scored
            & in_any_period(
                [calendar.validation, calendar.live], monitoring.TIME_COLUMN
            )
        )
        new_rows = deduplicate_stream(monitored.select(*audit.FORECAST_COLUMNS))
        return new_rows.writeStream.outputMode("update").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.monitor.read()

    def _publish(self, new_rows: DataFrame, batch_id: int) -> None:
        records = new_rows.withColumn(
            "model_version", lit(self.settings.versions.champion)
        )
        series = self._errors.add(records, batch_id)
        metrics = monitoring.monitor_production(
            series, self.settings.calendar, self.settings.alerts
        )
        current = metrics.select(
            monitoring.TIME_COLUMN, col("n").alias("zones"), "rolling_mae", "alert"
        )
        self.monitor.put(current.exceptAll(self.monitor.as_of(batch_id - 1)), batch_id)


class DailyDriftMonitor(StreamJob):
    """Compute daily demand PSI for a period against a reference distribution fitted on the first run."""

    def __init__(
        self,
        workspace: Workspace,
        training_df: DataFrame,
        period: Period,
        policy: DriftPolicy,
    ) -> None:
        super().__init__(workspace, "daily_drift")
        self.period = period
        self.policy = policy
        schema = "demand_date date, current_rows bigint, psi double, psi_status string"
        self.scores = ChangeTable(self.home, "scores", schema, ["demand_date"])
        if self.home.is_complete("reference"):
            self.reference = drift.BinnedReference(
                **self.home.read("reference").first().asDict()
            )
        else:
            self.reference = drift.BinnedReference.fit(training_df, "demand", policy)
            self.home.write(
                "reference",
                create_literal_df(
                    self.spark, [asdict(self.reference)], self.reference.SCHEMA
                ),
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        daily_psi = self.reference.daily_psi(
            stream.where(self.period.contains("ts")), "demand"
        )
        return (
            drift.with_psi_verdict(daily_psi, self.policy)
            .writeStream.outputMode("update")
            .foreachBatch(self.scores.put)
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class ServingModelTracker(StreamJob):
    """Track each registry's serving model from a stream of registry events.

    A late event can alter the effect of later events, but only by changing a version's first or last registration
    or its last promotion. Events are deduplicated using streaming state. Each micro-batch stores these per-version
    summaries for its new events and recomputes the affected registries from the merged summaries, so no event is reread.
    """

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace, "serving_models")
        self._marks = ChangeTable(
            self.home,
            "marks",
            registry.VERSION_SUMMARY_SCHEMA,
            ["registry_id", "model_version"],
            registry.merged_mark,
        )
        self.champions = ChangeTable(
            self.home,
            "champions",
            "registry_id bigint, event_count bigint, last_event_at timestamp_ntz, "
            "champion_version string, artifact_path string",
            ["registry_id"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        new_events = deduplicate_stream(
            stream.select(*registry.VERSION_SUMMARY_INPUT_COLUMNS)
        )
        return new_events.writeStream.outputMode("update").foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.champions.read()

    def _update(self, new_events: DataFrame, batch_id: int) -> None:
        affected_ids = (
            self._marks.put(registry.summarize_versions(new_events), batch_id)
            .select("registry_id")
            .distinct()
        )
        summaries = salted_join(
            self._marks.changes_through(batch_id),
            affected_ids,
            ["registry_id"],
            spread_by="model_version",
        )
        self.champions.put(
            registry.serving_models(checkpointed(self._marks.combined(summaries))),
            batch_id,
        )
