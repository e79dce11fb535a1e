"""Incrementally maintained tables: the demand grid, request counts and forecast audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, when

from zonecast.operators import audit
from zonecast.periods import Period
from zonecast.sources.tables import PREDICTION_LOG, ZONE_DEMAND
from zonecast.sources.workspace import MonthlyTable, Workspace


def get_grid_table(workspace: Workspace) -> MonthlyTable:
    """Return the full demand grid table. It is stored as ``zone_demand``, so its workspace can be a data directory."""
    return MonthlyTable(
        workspace, f"{ZONE_DEMAND.name}.parquet", ZONE_DEMAND.schema, "ts"
    )


class DeliveryCountsTable:
    """Request counts that are updated incrementally by late-arriving deliveries.

    Counts are partitioned by delivery and summed on read. Merging a delivery is idempotent, and
    its cost depends only on the size of that delivery.
    """

    _ON_TIME = "on_time"

    def __init__(self, workspace: Workspace, month: str) -> None:
        self.workspace = workspace
        self.name = f"delivered_counts/month={month}"

    def close(self, counts_df: DataFrame) -> None:
        """Write the on-time counts as of month end."""
        self.merge(self._ON_TIME, counts_df)

    def merge(self, delivery: str, counts_df: DataFrame) -> None:
        self.workspace.write(f"{self.name}/delivery={delivery}", counts_df)

    def read(self) -> DataFrame:
        """Return total ``demand`` and its late-arriving portion, ``late_trips``, per zone and time slot."""
        deliveries_df = self.workspace.read_or_empty(
            self.name, f"{ZONE_DEMAND.schema}, delivery string"
        )
        late_demand = when(col("delivery") != self._ON_TIME, col("demand")).otherwise(0)
        return deliveries_df.groupBy("zone_id", "ts").agg(
            F.sum("demand").cast("int").alias("demand"),
            F.sum(late_demand).cast("int").alias("late_trips"),
        )


class AuditTable:
    """A log of all forecasts with their actuals and errors, partitioned by month.

    It is a ``prediction_log`` table, so the monitoring jobs can use its workspace as their data directory.
    """

    def __init__(self, workspace: Workspace) -> None:
        schema = f"{audit.RECORD_SCHEMA}, actual_state string"
        self._table = MonthlyTable(
            workspace, f"{PREDICTION_LOG.name}.parquet", schema, "prediction_timestamp"
        )

    def exists(self) -> bool:
        return bool(self._table.months())

    def read(self, *months: str) -> DataFrame:
        return self._table.read(*months)

    def records(self, *months: str) -> DataFrame:
        return self.read(*months).select(*audit.RECORD_COLUMNS)

    def replace(self, records_df: DataFrame) -> None:
        """Overwrite the entire audit table with ``records_df``."""
        self._table.replace_months(self._completed(records_df), *self._table.months())

    def replace_month(self, month: str, version: str, records_df: DataFrame) -> None:
        """Overwrite one model version's records for a month, preserving the rows of other versions."""
        rerun_df = records_df.where(
            Period.month(month).contains("prediction_timestamp")
        )
        retained_df = self.read(month).where(col("model_version") != version)
        self._table.replace_months(
            self._completed(rerun_df).unionByName(
                retained_df, allowMissingColumns=True
            ),
            month,
        )

    def replace_from(self, month: str, records_df: DataFrame) -> None:
        """Overwrite all partitions from ``month`` onward, preserving earlier ones."""
        rerun_df = records_df.where(
            Period.month(month).onward().contains("prediction_timestamp")
        )
        stale_months = [
            stored_month
            for stored_month in self._table.months()
            if stored_month >= month
        ]
        self._table.replace_months(self._completed(rerun_df), *stale_months)

    def backfill(self, grid_df: DataFrame) -> None:
        """Backfill missing actuals from the demand grid. Months with no missing actuals are not rewritten."""
        pending_df = self._table.read_with_month().where(isnull("actual_demand"))
        months = sorted(pending_df.agg(collect_set("month")).first()[0])
        if months:
            period = Period.month(months[0]).through(Period.month(months[-1]))
            self._table.replace_months(
                audit.backfill_actuals(
                    self.read(*months), grid_df.where(period.contains("ts"))
                )
            )

    @staticmethod
    def _completed(records_df: DataFrame) -> DataFrame:
        """Add ``actual_state`` and compute the error columns if absent. A missing horizon stays null."""
        return audit.with_actual_state(
            records_df
            if "error" in records_df.columns
            else audit.with_errors(records_df)
        )
