"""Readers for a snapshot: a folder with one exported Parquet table per input."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.operators import dimensions
from flagfall.operators.conform import (
    to_bronze,
    conform_to_schema,
    get_non_empty_months,
)
from flagfall.operators.facts import to_facts
from flagfall.session import configure_session
from flagfall.sources.deliveries import ArchiveSource, Delivery
from flagfall.sources.storage import Location

CURRENT_LAYOUT = "raw_trips"
ALL_LAYOUTS = (CURRENT_LAYOUT, "raw_trips_legacy", "raw_trips_text")


class RepublishedFiles:
    """Delivered files transformed to bronze rows without being written to storage."""

    def __init__(self, deliveries: Sequence[Delivery]):
        self._deliveries = deliveries

    @cached_property
    def rows(self) -> DataFrame:
        return to_bronze(conform_to_schema(self._deliveries))

    @cached_property
    def months(self) -> list[str]:
        """The months that have a source file, even if all of its rows are filtered out."""
        return get_non_empty_months(self._deliveries)


class Snapshot:
    """Read-only access to the tables in ``folder``. Explicit schemas avoid a schema inference job on each read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def bronze(self) -> DataFrame:
        return self._read("bronze_trips", schemas.BRONZE)

    def bronze_bytes(self) -> int:
        return Location(self.spark, self._path("bronze_trips")).size()

    def facts(self) -> DataFrame:
        """Return the bronze rows as facts, without ``trip_id``. Unused columns are pruned from the scan."""
        return to_facts(self.bronze())

    def zones(self) -> DataFrame:
        return self._read("zone_lookup", schemas.ZONE_LOOKUP)

    def zone_editions(self) -> DataFrame:
        return self._read("zone_editions", schemas.ZONE_VERSIONS)

    def locations(self) -> DataFrame:
        """Build the location dimension from the zone lookup."""
        return dimensions.locations(self.zones())

    def code_mappings(self) -> DataFrame:
        return self._read("code_mappings", schemas.CODE_MAPPINGS)

    def thresholds(self) -> DataFrame:
        return self._read("quality_thresholds", schemas.QUALITY_THRESHOLDS)

    def requests(self) -> DataFrame:
        return self._read("run_requests", schemas.RUN_REQUESTS)

    def current_files(self) -> ArchiveSource:
        """Return the source files that use the current layout."""
        return ArchiveSource(self.spark, {CURRENT_LAYOUT: self._path(CURRENT_LAYOUT)})

    def all_files(self) -> ArchiveSource:
        """Return the source files in all layouts."""
        return ArchiveSource(
            self.spark, {table: self._path(table) for table in ALL_LAYOUTS}
        )

    def republished(self, months: Sequence[str] | None = None) -> RepublishedFiles:
        """Return the current-layout files for the given months, or for all months by default."""
        return RepublishedFiles(self.current_files().deliveries(months))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
