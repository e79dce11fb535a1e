"""Streaming jobs that consume the live trip feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from zonecast.functions.clock import (
    QUARTER_HOUR,
    SLOTS_PER_DAY,
    ceil_to_quarter_hour,
    timestamp_to_slot,
    slot_start,
    timestamp_ntz_lit,
)
from zonecast.operators.audit import OUTCOME_SCHEMA, compute_outcomes
from zonecast.operators.baselines import MOVING_AVERAGE_LENGTH
from zonecast.operators.grid import count_requests, fill_grid, filter_requests
from zonecast.operators.skew import repartition_by_row_count
from zonecast.periods import Period
from zonecast.session import create_literal_df
from zonecast.sources.tables import RECEIVED_TRIPS, ZONE_DEMAND
from zonecast.sources.workspace import BatchTable, ChangeTable, Workspace
from zonecast.streaming.job import StreamJob


class LiveCounts(StreamJob):
    """Count requests per zone and 15-minute interval in a period, updating the counts as late trips arrive.

    There is no watermark, so late trips are never dropped. State size is bounded by the period instead.
    """

    def __init__(self, workspace: Workspace, period: Period) -> None:
        super().__init__(workspace, "live_counts")
        self.period = period
        self.counts = ChangeTable(
            self.home, "counts", ZONE_DEMAND.schema, ["zone_id", "ts"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = count_requests(filter_requests(stream, self.period))
        return counts.writeStream.outputMode("update").foreachBatch(self.counts.put)

    def result(self) -> DataFrame:
        return self.counts.read()


class SettledCounts(StreamJob):
    """Publish final request counts once per 15-minute interval from a potentially unbounded stream.

    Input must arrive in ``received_at`` order, since that column advances the job's watermark (stored as ``frontier``),
    the start of the earliest open interval. An interval is published and evicted from state when ``grace`` expires.

    Every trip is either counted or routed to ``late_trips`` based on its own timestamps, regardless of batching.
    It is routed there if received after the grace period, or more than ``grace`` before its request time.
    """

    NAME, TABLE = "settled_counts", "settled"
    # Sentinel batch ID used to publish intervals that are still open when the input ends.
    _CLOSING = -1

    def __init__(
        self,
        workspace: Workspace,
        period: Period,
        grace: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(workspace, self.NAME)
        self.period = period
        self.grace = grace
        self.open_for = QUARTER_HOUR + grace
        self.published = BatchTable(self.home, self.TABLE, ZONE_DEMAND.schema)
        self.late_trips = BatchTable(self.home, "late_trips", RECEIVED_TRIPS.schema)
        self._counts = BatchTable(self.home, "counts", ZONE_DEMAND.schema)
        self._frontiers = BatchTable(self.home, "frontiers", "frontier timestamp_ntz")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return filter_requests(stream, self.period).writeStream.foreachBatch(
            self._advance
        )

    def result(self) -> DataFrame:
        return self.published.read()

    def close(self) -> DataFrame:
        """Publish the period's remaining intervals after the input ends. Subsequent trips are treated as late."""
        if not self._is_closed():
            _, open_counts = self._left_open_by(
                max(self._frontiers.batch_ids(), default=0)
            )
            self.published.put(
                self._final(_sum_demand(open_counts), self.period.end), self._CLOSING
            )
        return self.result()

    def _is_untimely(self) -> Column:
        return self._is_overdue() | (
            col("request_datetime") > col("received_at") + lit(self.grace)
        )

    def _final(self, counts: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return the finalized counts to publish at the given watermark."""
        return counts.where(Period(end=watermark).contains("ts"))

    def _carried(self, counts: DataFrame, watermark: datetime) -> DataFrame:
        """Return the counts to retain as state for the next micro-batch."""
        return counts.where(Period(watermark).contains("ts"))

    def _is_overdue(self) -> Column:
        return col("received_at") > col("ts") + lit(self.open_for)

    def _is_closed(self) -> bool:
        return self.published.is_complete(self._CLOSING)

    def _left_open_by(self, batch_id: int) -> tuple[datetime, DataFrame]:
        """Load the watermark and retained counts as of the end of the given micro-batch."""
        watermark_row = self._frontiers.get(batch_id).first()
        watermark = watermark_row.frontier if watermark_row else self.period.start
        return watermark, self._carried(self._counts.get(batch_id), watermark)

    def _advance(self, requests: DataFrame, batch_id: int) -> None:
        if self._is_closed():
            self.late_trips.put(requests.select(*RECEIVED_TRIPS.types), batch_id)
            return

        previous_watermark, open_counts = self._left_open_by(batch_id - 1)
        max_received_at = (
            requests.agg(F.max("received_at")).first()[0] or previous_watermark
        )
        cutoff = (
            max(max_received_at, previous_watermark + self.open_for) - self.open_for
        )
        watermark = ceil_to_quarter_hour(min(cutoff, self.period.end or cutoff))

        # The second condition prevents out-of-order trips for already published intervals from being silently dropped.
        is_late = self._is_untimely() | (
            col("ts") < timestamp_ntz_lit(previous_watermark)
        )
        self.late_trips.put(
            requests.where(is_late).select(*RECEIVED_TRIPS.types), batch_id
        )
        counts = self._counts.put(
            _sum_demand(
                count_requests(requests.where(~is_late)).unionByName(open_counts)
            ),
            batch_id,
        )
        self.published.put(self._final(counts, watermark), batch_id)
        self._frontiers.put(
            create_literal_df(
                self.spark, [{"frontier": watermark}], self._frontiers.schema
            ),
            batch_id,
        )


class FinalizedGrid(SettledCounts):
    """Publish a bounded period's final counts as a zero-filled grid. Only overdue trips go to ``late_trips``.

    State retains a row at the watermark for every zone seen before it, so that zones with no new
    requests are still zero-filled.
    """

    NAME, TABLE = "closed_grid", "grid"

    def _is_untimely(self) -> Column:
        return self._is_overdue()

    def _final(self, counts: DataFrame, watermark: datetime | None) -> DataFrame:
        return fill_grid(counts, Period(end=watermark))

    def _carried(self, counts: DataFrame, watermark: datetime) -> DataFrame:
        cutoff = timestamp_ntz_lit(watermark)
        updates = {
            "ts": greatest("ts", cutoff),
            "demand": when(col("ts") >= cutoff, col("demand")).otherwise(0),
        }
        return counts.withColumns(updates)


def _sum_demand(counts: DataFrame) -> DataFrame:
    return counts.groupBy("zone_id", "ts").agg(
        F.sum("demand").cast("int").alias("demand")
    )


class MovingAverageAudit(StreamJob):
    """Maintain a moving-average forecast audit for each zone, from its first request through its last.

    Each micro-batch stores its counts and upserts only the affected audit rows: slots with new requests,
    slots whose moving-average window includes them, and slots that extend a zone's time range.
    """

    def __init__(
        self, workspace: Workspace, period: Period, length: int = MOVING_AVERAGE_LENGTH
    ) -> None:
        super().__init__(workspace, "moving_average_audit")
        self.period = period
        self.length = length
        self.audit = ChangeTable(
            self.home, "audit", OUTCOME_SCHEMA, ["zone_id", "prediction_timestamp"]
        )
        self._counts = ChangeTable(
            self.home,
            "counts",
            "zone_id bigint, slot bigint, demand int",
            ["zone_id", "slot"],
            combine=F.sum,
        )
        self._spans = BatchTable(
            self.home,
            "spans",
            "zone_id bigint, first bigint, last bigint, old_first bigint, old_last bigint",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return filter_requests(stream, self.period).writeStream.foreachBatch(
            self._revise
        )

    def result(self) -> DataFrame:
        return self.audit.read()

    def _revise(self, requests: DataFrame, batch_id: int) -> None:
        counts = count_requests(requests).select(
            "zone_id", timestamp_to_slot("ts").alias("slot"), "demand"
        )
        new_counts = self._counts.put(counts, batch_id)
        spans = self._spans.put(
            self._grown_spans(new_counts, self._spans.get(batch_id - 1)), batch_id
        )

        slot, first_slot = col("slot"), col("first")
        affected = self._affected_sums(new_counts, spans, batch_id).join(
            spans, "zone_id"
        )
        affected = affected.where((slot > first_slot) & (slot <= col("last")))
        forecast = col("previous") / least(slot - first_slot, lit(self.length))
        self.audit.put(
            compute_outcomes(
                affected.withColumns({"ts": slot_start(slot), "forecast": forecast})
            ),
            batch_id,
        )

    @staticmethod
    def _grown_spans(new_counts: DataFrame, old_spans: DataFrame) -> DataFrame:
        """Return each zone's first and last slot before and after this batch. A new zone's old span is its first slot."""
        return (
            new_counts.unionByName(old_spans, allowMissingColumns=True)
            .groupBy("zone_id")
            .agg(
                least(F.min("slot"), F.min("first")).alias("first"),
                greatest(F.max("slot"), F.max("last")).alias("last"),
                coalesce(F.min("first"), F.min("slot")).alias("old_first"),
                coalesce(F.max("last"), F.min("slot")).alias("old_last"),
            )
        )

    def _earlier_counts_near(
        self, changed_slots: DataFrame, batch_id: int
    ) -> DataFrame:
        """Load counts from earlier batches for the zones and days within one window length of the changed slots."""

        def day_index(offset: int) -> Column:
            return floor((col("slot") + offset) / SLOTS_PER_DAY)

        zone_days = changed_slots.select(
            "zone_id",
            explode(sequence(day_index(-self.length), day_index(self.length))).alias(
                "day"
            ),
        )
        is_recent = (
            col("slot") >= changed_slots.agg(F.min("slot") - self.length).scalar()
        )
        previous_counts = self._counts.changes_through(batch_id - 1).where(is_recent)
        return previous_counts.withColumn("day", day_index(0)).join(
            zone_days.distinct(), ["zone_id", "day"], "left_semi"
        )

    def _slots_at_most(self, new_counts: DataFrame, spans: DataFrame) -> int:
        """Estimate the maximum slots to aggregate: new slots plus the days around new counts, capped at the total."""
        span_length = col("last") - col("first") + 1
        old_span_length = col("old_last") - col("old_first")
        nearby_slots = lit(new_counts.count() * 2 * (SLOTS_PER_DAY + self.length))
        return (
            spans.agg(
                least(
                    F.sum(span_length - old_span_length) + nearby_slots,
                    F.sum(span_length),
                )
            ).first()[0]
            or 0
        )

    def _affected_sums(
        self, new_counts: DataFrame, spans: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute ``demand`` and the trailing window sum (``previous``) for each slot affected by the batch."""

        def expand_range(start_col: str, end_col: str) -> Column:
            """Return the newly added slots plus the following slots whose windows now contain more values."""
            return when(
                col(start_col) < col(end_col),
                sequence(start_col, col(end_col) + self.length),
            ).otherwise(array())

        new_slots = concat(
            expand_range("first", "old_first"), expand_range("old_last", "last")
        )
        estimated_slots = self._slots_at_most(new_counts, spans)
        # Repartition before the explode: there are few spans, but each can expand to every slot in the period.
        zone_spans = repartition_by_row_count(spans, estimated_slots, "zone_id")
        zero_counts = zone_spans.select(
            "zone_id", explode(new_slots).alias("slot"), lit(0).alias("demand")
        )
        changes = new_counts.unionByName(zero_counts).withColumn("changed", lit(True))
        counts = changes.unionByName(
            self._earlier_counts_near(changes, batch_id), allowMissingColumns=True
        )

        offset = col("ahead")
        max_offset = when(col("demand") > 0, self.length).otherwise(0)
        exploded = repartition_by_row_count(
            counts, estimated_slots, "zone_id"
        ).withColumn("ahead", explode(sequence(lit(0), max_offset)))
        sums = exploded.groupBy("zone_id", (col("slot") + offset).alias("slot")).agg(
            F.sum(when(offset == 0, col("demand")).otherwise(0))
            .cast("int")
            .alias("demand"),
            F.sum(when(offset > 0, col("demand")).otherwise(0)).alias("previous"),
            F.max("changed").alias("changed"),
        )
        return sums.where("changed")
