"""The input tables and their schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
Extra columns are allowed, column names are case-insensitive, and any castable type is accepted.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_extract

from zonecast.errors import MissingInputError
from zonecast.functions.clock import parse_month_start
from zonecast.periods import Period, in_any_period
from zonecast.sources import folders
from zonecast.sources.footers import list_data_files

_MONTH_IN_FILE_NAME = r"([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$"


def _all_named_by_month(spark: SparkSession, path: str) -> bool:
    return (
        list_data_files(spark, path)
        .where(~col("file_name").rlike(_MONTH_IN_FILE_NAME))
        .isEmpty()
    )


@dataclass(frozen=True)
class Table:
    """An input table definition: its name, column types and optional event-time column."""

    name: str
    types: Mapping[str, str]
    time: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def only(self, *columns: str) -> "Table":
        """Return a copy of this table definition restricted to ``columns``."""
        return Table(
            self.name, {column: self.types[column] for column in columns}, self.time
        )

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return folders.exists(spark, self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its source schema, validating that all required columns are present."""
        path = self.path(data_dir)
        if not self.exists(spark, data_dir):
            raise MissingInputError(f"table {self.name} not found at {path}")
        raw_df = spark.read.parquet(path)
        missing_columns = set(self.types) - {
            column.lower() for column in raw_df.columns
        }
        # Monthly deliveries may encode source_month in the file name instead, e.g. rides_2025-01.parquet.
        if "source_month" in missing_columns and _all_named_by_month(spark, path):
            raw_df = raw_df.withColumn(
                "source_month",
                regexp_extract("_metadata.file_name", _MONTH_IN_FILE_NAME, 1),
            )
            missing_columns.remove("source_month")
        if missing_columns:
            raise MissingInputError(
                f"table {self.name} at {path} lacks {', '.join(sorted(missing_columns))}"
            )
        return raw_df

    def read(self, spark: SparkSession, data_dir: str, *periods: Period) -> DataFrame:
        """Read the table with exactly its declared schema, optionally filtered to ``periods``.

        Partition pruning applies if the table is partitioned by ``month=YYYY-MM``.
        """
        raw_df = self.read_as_stored(spark, data_dir)
        if not periods:
            return self._declared(raw_df)
        if dict(raw_df.dtypes).get("month") == "string":
            parsed_df = raw_df.withColumn(
                "month", parse_month_start("month").cast("timestamp_ntz")
            )
            raw_df = parsed_df.where(
                isnull("month")
                | in_any_period(map(Period.from_month_start, periods), "month")
            )
        return self._declared(raw_df).where(in_any_period(periods, self.time))

    def stream(
        self, spark: SparkSession, data_dir: str, max_batch_bytes: int = 256 * 2**30
    ) -> DataFrame:
        """Read the table as a file stream. Micro-batch size is capped so that an interruption loses little work."""
        raw_df = self.read_as_stored(spark, data_dir)
        # The file source requires a directory or a glob pattern. Use a glob so single-file tables work too.
        escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir).rstrip("/"))
        reader = spark.readStream.schema(raw_df.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return self._declared(reader.parquet(f"{escaped_dir}/{{{self.name}.parquet}}"))

    def _declared(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )


TRIPS = Table(
    "trips",
    {
        "hvfhs_license_num": "string",
        "request_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "trip_miles": "double",
        "base_passenger_fare": "double",
        "source_month": "string",
        "received_at": "timestamp_ntz",
    },
)
DELIVERED_TRIPS = TRIPS.only("request_datetime", "pulocationid", "source_month")
RECEIVED_TRIPS = TRIPS.only("request_datetime", "pulocationid", "received_at")

PROVIDERS = Table(
    "providers", {"hvfhs_license_num": "string", "provider_name": "string"}
)

ZONE_DEMAND = Table(
    "zone_demand",
    {"zone_id": "bigint", "ts": "timestamp_ntz", "demand": "int"},
    time="ts",
)

PREDICTION_LOG = Table(
    "prediction_log",
    {
        "prediction_timestamp": "timestamp_ntz",
        "zone_id": "bigint",
        "model_version": "string",
        "prediction_horizon": "string",
        "predicted_demand": "double",
        "actual_demand": "int",
    },
    time="prediction_timestamp",
)

RERUN_FORECASTS = Table(
    "rerun_forecasts",
    {
        "zone_id": "bigint",
        "ts": "timestamp_ntz",
        "attempt": "int",
        "raw_prediction": "double",
    },
    time="ts",
)

FORECAST_REQUESTS = Table(
    "forecast_requests",
    {"request_id": "bigint", "zone_id": "bigint", "ts_text": "string"},
)

REGISTRY_EVENTS = Table(
    "registry_events",
    {
        "event_id": "bigint",
        "registry_id": "bigint",
        "event_at": "timestamp_ntz",
        "event_type": "string",
        "model_version": "string",
        "model_type": "string",
        "training_period": "array<string>",
        "features": "array<string>",
        "validation_metrics": "map<string,double>",
        "status": "string",
        "reason": "string",
        "artifact_path": "string",
    },
)

REGISTRY_FILES = Table("registry_files", {"registry_id": "bigint", "body": "string"})
