"""Streaming features and forecasts. Grid rows must arrive in event-time order within each zone."""

from abc import abstractmethod
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonecast.functions.clock import timestamp_to_slot, slot_start
from zonecast.operators.audit import RECORD_SCHEMA, audit_records
from zonecast.operators.features import drop_burn_in, features_from_lags, past_column
from zonecast.periods import ALL_TIME, Period
from zonecast.settings import CALENDAR_FEATURES, FeatureSpec
from zonecast.sources.model_registry import ModelRegistry
from zonecast.sources.tables import ZONE_DEMAND
from zonecast.sources.workspace import BatchTable, Workspace
from zonecast.streaming.job import StreamJob


def feature_schema(spec: FeatureSpec) -> str:
    """Return the DDL schema for the grid columns plus the feature columns."""
    fields = [f"{name} int" for name in CALENDAR_FEATURES] + [
        f"{name} double" for name in spec.history_names
    ]
    return ", ".join([ZONE_DEMAND.schema, *fields])


def with_past_demand(grid_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the lagged demand columns that the features need, and flag duplicate or late rows as ``skipped``.

    Each zone has one state entry holding its demand history up to the maximum lag. A row that is not newer
    than the zone's latest row is skipped, because it would duplicate or revise output that was already emitted.
    """
    lag_offsets = {past_column(offset): offset for offset in spec.offsets}
    max_lag = spec.reach

    def compute_lags(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_slots, state_demand = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(2, -1)
        batch_pdf = pd.concat(pdf_iter).sort_values(["_slot", "demand"])
        batch_slots = batch_pdf["_slot"].to_numpy()
        is_new = (np.diff(batch_slots, prepend=-1) > 0) & (
            batch_slots > state_slots.max(initial=-1)
        )

        slots = np.concatenate([state_slots, batch_slots[is_new]])
        demand = np.concatenate([state_demand, batch_pdf["demand"].to_numpy()[is_new]])
        in_lookback = slots > slots[-1] - max_lag
        state.update((np.stack([slots[in_lookback], demand[in_lookback]]).tobytes(),))

        lags = {}
        for name, offset in lag_offsets.items():
            indices = np.searchsorted(slots, batch_slots - offset)
            lags[name] = np.where(
                slots[indices] == batch_slots - offset, demand[indices], np.nan
            )
        yield batch_pdf.assign(skipped=~is_new, **lags)

    fields = [
        "zone_id bigint, _slot bigint, demand int, skipped boolean",
        *(f"{name} double" for name in lag_offsets),
    ]
    grouped_by_zone = grid_df.select(
        "zone_id", timestamp_to_slot("ts").alias("_slot"), "demand"
    ).groupBy("zone_id")
    lagged_df = grouped_by_zone.applyInPandasWithState(
        compute_lags,
        outputStructType=", ".join(fields),
        stateStructType="history binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return lagged_df.select(
        "zone_id",
        slot_start(col("_slot")).alias("ts"),
        "demand",
        "skipped",
        *lag_offsets,
    )


class FeatureJob(StreamJob):
    """Base class for streaming jobs that compute the same features as the batch jobs for grid rows in ``period``.

    Only the lag lookup runs in Python; the feature expressions are shared with the batch jobs. Duplicate
    and out-of-order rows are written to the ``skipped`` table.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        spec: FeatureSpec,
        period: Period = ALL_TIME,
    ) -> None:
        super().__init__(workspace, name)
        self.spec = spec
        self.period = period
        self.skipped = BatchTable(self.home, "skipped", ZONE_DEMAND.schema)

    @abstractmethod
    def take(self, features_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is replayed with the same rows on restart."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        input_df = stream_df.where(
            self.period.with_history(self.spec.reach).contains("ts")
        )
        # Rows before the period only warm up the state, so filter them out before the batch is cached.
        lagged_df = with_past_demand(input_df, self.spec).where(
            col("skipped") | self.period.contains("ts")
        )
        return lagged_df.writeStream.foreachBatch(self._sort_out)

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.skipped.put(
                batch_df.where("skipped").select(*ZONE_DEMAND.types), batch_id
            )
            valid_df = batch_df.where(~col("skipped")).drop("skipped")
            self.take(features_from_lags(valid_df, self.spec), batch_id)
        finally:
            batch_df.unpersist()


class LiveFeatures(FeatureJob):
    """Append features for each incoming 15-minute slot to a feature table."""

    def __init__(self, workspace: Workspace, spec: FeatureSpec) -> None:
        super().__init__(workspace, "live_features", spec)
        self.features = BatchTable(self.home, "features", feature_schema(spec))

    def take(self, features_df: DataFrame, batch_id: int) -> None:
        self.features.put(features_df, batch_id)

    def result(self) -> DataFrame:
        return self.features.read()


class LiveForecastAudit(FeatureJob):
    """Log the registered champion's forecast for each 15-minute slot in a period as its actual arrives."""

    def __init__(self, workspace: Workspace, spec: FeatureSpec, period: Period) -> None:
        super().__init__(workspace, "live_forecasts", spec, period)
        self.version, self.model = ModelRegistry(workspace).load_champion()
        self.audit = BatchTable(self.home, "audit", RECORD_SCHEMA)

    def take(self, features_df: DataFrame, batch_id: int) -> None:
        self.audit.put(
            audit_records(
                self.model.forecast(drop_burn_in(features_df, self.spec)), self.version
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.audit.read()
