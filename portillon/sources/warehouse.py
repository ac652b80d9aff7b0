"""The warehouse directory and catalog database that store job outputs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from portillon.settings import Settings
from portillon.sources.atomic import Journal, MissingTableError, TableSet
from portillon.sources.files import Location
from portillon.sources.scratch import create_scratch_folder
from portillon.sources.sinks import (
    COMPACT,
    DATE_PARTITION_COLUMNS,
    PARQUET_OPTIONS,
    rebalance_by_day,
    overwrite,
)

STAGES = ("raw", "silver", "gold")


class Warehouse:
    """The configured warehouse or, for a trial run, a temporary one with its own directory and database.

    A trial run's directory is deleted on application exit, so its tables are not registered in a persistent catalog.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        if settings.warehouse_dir:
            self._root = str(settings.warehouse_dir).rstrip("/")
            database = settings.silver_database
        else:
            self._root = create_scratch_folder(spark)
            database = f"{settings.silver_database}_{uuid.uuid4().hex[:12]}"
        self._database = f"`{database}`"
        self._in_catalog = bool(settings.warehouse_dir) or not _has_persistent_catalog(
            spark
        )

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self._root, *parts))

    def finished_path(self, *parts: str) -> str:
        """Return a plain table's path, raising ``MissingTableError`` if it has no ``_SUCCESS`` marker."""
        if not Location(self.spark, self.path(*parts, "_SUCCESS")).exists():
            raise MissingTableError(f"{self.path(*parts)} has not been built")
        return self.path(*parts)

    def finished_stages(self) -> tuple[str, ...]:
        """Return the leading ``STAGES`` that are complete and consistent with their upstream stages."""
        return tuple(
            Journal(self.spark, self.path("_stages")).read().get("finished", ())
        )

    def start_stage(self, stage: str) -> None:
        """Mark a stage and all downstream stages as incomplete. Call this before writing to the stage's layer."""
        self._record(self.finished_stages()[: STAGES.index(stage)])

    def finish_stage(self, stage: str) -> None:
        """Mark a stage as complete and built from its upstream stage."""
        self._record(STAGES[: STAGES.index(stage) + 1])

    def table_set(self, name: str) -> TableSet:
        """Return the named set of tables that are replaced atomically."""
        return TableSet(self.spark, self.path(name))

    def read(self, *parts: str) -> DataFrame:
        """Read a plain Parquet table."""
        return self.spark.read.parquet(self.finished_path(*parts))

    def save_silver(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a date-partitioned silver table and read it back, through the catalog if it is in use.

        Input that already has the ``DATE_PARTITION_COLUMNS`` is assumed to have gone through ``rebalance_by_day``.
        """
        if not set(DATE_PARTITION_COLUMNS) <= set(df.columns):
            df = rebalance_by_day(df)
        if not self._in_catalog:
            return overwrite(
                df, self.path("silver", name), DATE_PARTITION_COLUMNS, COMPACT
            )
        self._create_database()
        df.write.options(**PARQUET_OPTIONS, compression=COMPACT).saveAsTable(
            f"{self._database}.{name}",
            "parquet",
            "overwrite",
            list(DATE_PARTITION_COLUMNS),
            path=self.path("silver", name),
        )
        return self.read_silver(name)

    def read_silver(self, name: str) -> DataFrame:
        """Read a silver table, re-registering it if the catalog did not persist across sessions."""
        if not self._in_catalog:
            return self.read("silver", name)
        table = f"{self._database}.{name}"
        path = self.finished_path("silver", name)
        if not self.spark.catalog.tableExists(table):
            self._create_database()
            self.spark.catalog.createTable(table, path, "parquet")
            self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    def _record(self, completed_stages: tuple[str, ...]) -> None:
        journal = Journal(self.spark, self.path("_stages"))
        if tuple(journal.read().get("finished", ())) != completed_stages:
            journal.write({"finished": completed_stages})

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {{path}}",
            path=self.path("silver"),
        )


def _has_persistent_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
