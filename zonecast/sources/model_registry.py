"""A deployment's model artifacts and registry, stored in its workspace."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from zonecast.errors import MissingInputError
from zonecast.operators import registry
from zonecast.operators.model import MODEL_TYPE, DemandModel
from zonecast.periods import Period
from zonecast.session import create_literal_df
from zonecast.sources import folders
from zonecast.sources.tables import REGISTRY_EVENTS
from zonecast.sources.workspace import Workspace, parquet_writer

REVIEW = "review"
_EVENT_LOG_NAME = f"{REGISTRY_EVENTS.name}.parquet"


class ModelRegistry:
    """Model artifacts plus an append-only log of their lifecycle events.

    The log is a ``registry_events`` table, so the registry reports can use the workspace as their
    data directory. Each change appends a single file. Concurrent writers are not supported.
    """

    def __init__(self, workspace: Workspace, registry_id: int = 1) -> None:
        self.workspace = workspace
        self.registry_id = registry_id

    def events(self) -> DataFrame:
        events_df = self.workspace.read_or_empty(
            _EVENT_LOG_NAME, REGISTRY_EVENTS.schema
        )
        return events_df.where(col("registry_id") == self.registry_id)

    def entries(self) -> DataFrame:
        return registry.current_entries(self.events())

    def entry(self, version: str) -> Row:
        entry = self.entries().where(col("model_version") == version).first()
        if entry is None:
            raise MissingInputError(
                f"{version} is not registered in {self.workspace.root}; train it first"
            )
        return entry

    def champion(self) -> Row:
        """Return the registry entry of the current champion."""
        entry = (
            self.entries()
            .where(col("status") == registry.CHAMPION)
            .orderBy("entry_no")
            .first()
        )
        if entry is None:
            raise MissingInputError(
                f"the registry in {self.workspace.root} names no champion; train one first"
            )
        return entry

    def load(self, entry: Row) -> DemandModel:
        """Load the model artifact for a registry entry."""
        if not entry.artifact_path or not folders.exists(
            self.workspace.spark, entry.artifact_path
        ):
            raise MissingInputError(
                f"no stored model for {entry.model_version} at {entry.artifact_path}"
            )
        try:
            return DemandModel.load(entry.artifact_path)
        except (
            Py4JJavaError,
            PySparkException,
            LookupError,
            TypeError,
            ValueError,
        ) as error:
            raise MissingInputError(
                f"model {entry.model_version} at {entry.artifact_path} is unreadable"
            ) from error

    def past_champions(self) -> DataFrame:
        """Return the serving periods of all champions. See :func:`registry.champion_history`."""
        return registry.champion_history(self.events())

    def load_champion(self) -> tuple[str, DemandModel]:
        """Return the current champion's version and loaded model."""
        entry = self.champion()
        return entry.model_version, self.load(entry)

    def register(
        self,
        version: str,
        model: DemandModel | None,
        training_period: Period,
        metrics: Mapping[str, float | None],
        status: str,
        reason: str,
    ) -> None:
        """Save a model and upsert its registry entry. Pass None as ``model`` if it is stored externally.

        A new champion is promoted in the same write, so there is never more than one. The artifact is saved to a
        unique path before it is registered, so an interrupted run cannot leave an entry pointing to a partial model.
        """
        is_champion = status == registry.CHAMPION
        entry = {
            "model_type": MODEL_TYPE,
            "training_period": training_period.first_and_last(),
            "validation_metrics": dict(metrics),
            "status": registry.CANDIDATE if is_champion else status,
        }
        if model:
            artifact_path = self.workspace.path(f"models/{version}/{uuid.uuid4().hex}")
            model.save(artifact_path)
            entry |= {"features": model.feature_names, "artifact_path": artifact_path}
        events = [{"event_type": registry.REGISTER, **entry}]
        if is_champion:
            events.append({"event_type": registry.PROMOTE})
        self._append(version, reason, events)

    def record_verdict(
        self,
        result: Row,
        challenger: DemandModel,
        training_period: Period,
        context: str,
    ) -> None:
        """Register a challenger as champion or rejected, according to its promotion gate result."""
        status = registry.CHAMPION if result.promoted else registry.REJECTED
        reason = f"{context}: {result.decision}; {result.reason}"
        self.register(
            result.challenger_version,
            challenger,
            training_period,
            {"MAE": result.challenger_mae},
            status,
            reason,
        )

    def promote(self, version: str, reason: str) -> None:
        """Make a registered version the only champion. Promoting an archived version is a rollback."""
        self._append(
            self.entry(version).model_version,
            reason,
            [{"event_type": registry.PROMOTE}],
        )

    def reinstate_rival_of(self, challenger_version: str) -> Row:
        """Return the champion entry to evaluate a challenger against, rolling back if necessary.

        If the promotion gate is rerun after the challenger was promoted, the previous champion is restored
        first, so the challenger is compared with the same model as before rather than with itself.
        """
        champion = self.champion()
        if champion.model_version != challenger_version:
            return champion
        history_df = self.past_champions().where(
            col("model_version") != challenger_version
        )
        previous_version = history_df.agg(
            max_by("model_version", "start_event_id")
        ).first()[0]
        if previous_version is None:
            raise MissingInputError(
                f"{challenger_version} is the only champion so far and cannot challenge itself"
            )
        self.promote(
            previous_version, f"reinstated while {challenger_version} is gated again"
        )
        return self.champion()

    def note_review(
        self,
        version: str,
        reason: str,
        metrics: Mapping[str, float | None] | None = None,
    ) -> None:
        """Log a review event for a version without changing its entry."""
        self._append(
            version, reason, [{"event_type": REVIEW, "validation_metrics": metrics}]
        )

    def write_lineage(self) -> DataFrame:
        return self.workspace.write("lineage", registry.lineage(self.entries()))

    def _append(self, version: str, reason: str, events: list[dict[str, Any]]) -> None:
        last_id, last_event_at = (
            self.events().agg(F.max("event_id"), F.max("event_at")).first()
        )
        # Keep timestamps monotonic so that clock skew cannot order a new event before existing ones.
        now = max(datetime.now(UTC).replace(tzinfo=None), last_event_at or datetime.min)
        common_fields = {
            "registry_id": self.registry_id,
            "event_at": now,
            "model_version": version,
            "reason": reason,
        }
        rows = [
            common_fields | event | {"event_id": i}
            for i, event in enumerate(events, start=(last_id or 0) + 1)
        ]
        new_events_df = create_literal_df(
            self.workspace.spark, rows, REGISTRY_EVENTS.schema
        )
        parquet_writer(new_events_df, "append").save(
            self.workspace.path(_EVENT_LOG_NAME)
        )
