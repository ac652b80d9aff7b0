"""Parquet tables with atomic commits.

Overwriting a directory deletes the old data before the new data is written. These tables therefore keep two copies
of whatever they replace: a job overwrites the inactive copy, then commits a small metadata file that marks it as
active. A failed job leaves the metadata, and so the table, unchanged. Each table expects one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from portillon.session import run_concurrently
from portillon.sources.files import Location
from portillon.sources.sinks import overwrite


class MissingTableError(LookupError):
    """Raised when a requested table has not been written."""


class Journal:
    """A JSON document updated atomically by adding a versioned file to a directory. The latest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._number = 0

    def read(self) -> dict[str, Any]:
        """Return the latest version of the document, or an empty dict before the first write."""
        self._number = max(
            (int(name) for name in self._folder.names() if name.isdigit()), default=0
        )
        return (
            json.loads((self._folder / str(self._number)).read_text())
            if self._number
            else {}
        )

    def write(self, document: Mapping[str, Any]) -> None:
        """Commit the version after the one last read or written.

        Raises ``FileExistsError`` if another writer has already committed that version.
        """
        temp_file = self._folder / f"draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(document, indent=1, sort_keys=True))
        temp_file.rename_to(self._folder / str(self._number + 1))
        self._number += 1


class TableSet:
    """Named tables in one directory, any number of which can be replaced in a single transaction."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/_journal")

    def names(self) -> list[str]:
        """Return the sorted names of the available tables."""
        return sorted(self._journal.read())

    def read(self, name: str) -> DataFrame:
        """Read the active copy of a table."""
        tables = self._journal.read()
        if name not in tables:
            raise MissingTableError(
                f"no table {name!r} in {self._path}; available: {sorted(tables)}"
            )
        copy = tables[name]["copy"]
        paths = [] if copy is None else [self._folder(name, copy)]
        return self._spark.read.schema(tables[name]["schema"]).parquet(*paths)

    def live_folder(self, name: str) -> str | None:
        """Return the directory of a table's active copy, or None if it has not been written."""
        copy = self._journal.read().get(name, {}).get("copy")
        return None if copy is None else self._folder(name, copy)

    def create_missing(self, schemas: Mapping[str, str]) -> None:
        """Create an empty table for each entry in ``schemas`` that does not exist yet."""
        tables = self._journal.read()
        if missing := {
            name: {"copy": None, "schema": ddl}
            for name, ddl in schemas.items()
            if name not in tables
        }:
            self._journal.write(tables | missing)

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield ``stage(name, rows)``, which writes and returns a table; commit all staged tables on success."""
        active_tables = self._journal.read()
        staged_tables = {}

        def stage(name: str, rows: DataFrame) -> DataFrame:
            inactive_copy = _get_inactive_copy(active_tables.get(name, {}).get("copy"))
            staged_df = overwrite(rows, self._folder(name, inactive_copy))
            staged_tables[name] = {
                "copy": inactive_copy,
                "schema": staged_df.schema.toDDL(),
            }
            return staged_df

        yield stage
        # Re-read the journal, since another job may have committed other tables of the set in the meantime.
        self._journal.write(self._journal.read() | staged_tables)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace independent tables in one transaction and return the stored tables."""
        with self.transaction() as stage:
            staged_dfs = run_concurrently(
                self._spark, lambda name: stage(name, tables[name]), tables
            )
        return dict(zip(tables, staged_dfs, strict=True))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table and return the stored result; ``rows`` may be derived from its current contents."""
        with self.transaction() as stage:
            return stage(name, rows)

    def _folder(self, name: str, copy: int) -> str:
        return f"{self._path}/{name}/copy-{copy}"


class Changes(NamedTuple):
    """Rows to merge into an ``IncrementalTable``, with the exact set of periods they belong to."""

    rows: DataFrame
    periods: set[str]


class IncrementalTable:
    """A table partitioned by period, so that an update rewrites only the affected partitions.

    ``period`` maps a row to a calendar value such as its day or month, so the partition count stays small
    regardless of the row count. A job's ``progress`` is committed atomically with its rows, which lets a
    restarted job determine exactly what the table already contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._period = period.cast("string")
        self._sorted_by = sorted_by
        self._journal = Journal(spark, f"{path}/_journal")
        self._state = self._journal.read() or {"copies": {}, "progress": {}}

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress metadata committed so far."""
        return self._state["progress"]

    @property
    def periods(self) -> list[str]:
        """The non-empty periods, in sorted order."""
        return sorted(self._state["copies"])

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct periods in ``rows``."""
        return {period for (period,) in rows.select(self._period).distinct().collect()}

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of the given periods, or of all periods by default."""
        paths = [
            f"{self._path}/rows/copy={copy}/period={period}"
            for period, copy in self._state["copies"].items()
            if periods is None or period in periods
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def merge(
        self,
        changes: DataFrame | Changes,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, Any] | None = None,
    ) -> set[str]:
        """Upsert ``changes`` by applying ``merge_fn`` to the existing and new rows; return the affected periods.

        ``merge_fn`` reduces its input to one row per key, so no period can become empty. Finding the affected
        periods takes an extra scan of the changes, unless they are passed as ``Changes``.
        """
        rows, periods = (
            changes
            if isinstance(changes, Changes)
            else (changes, self.periods_of(changes))
        )
        self.rewrite(
            periods,
            merge_fn(self.read(periods).unionByName(rows)),
            progress,
            all_filled=True,
        )
        return periods

    def rewrite(
        self,
        periods: Set[str],
        rows: DataFrame,
        progress: Mapping[str, Any] | None = None,
        *,
        all_filled: bool = False,
    ) -> None:
        """Overwrite ``periods`` with ``rows``, which must all belong to those periods.

        ``rows`` is scanned to find the periods that become empty. Set ``all_filled`` to skip the scan when
        every period is known to have rows.
        """
        active_copies = self._state["copies"]
        non_empty_periods = periods if all_filled else self.periods_of(rows)
        if unexpected_periods := non_empty_periods - periods:
            raise ValueError(
                f"rows lie outside the rewritten periods, in {unexpected_periods}"
            )
        target_copies = {
            period: _get_inactive_copy(active_copies.get(period))
            for period in non_empty_periods
        }
        if target_copies:
            copy_1_periods = [
                period for period, copy in target_copies.items() if copy == 1
            ]
            (
                rows.withColumns(
                    {
                        "copy": self._period.isin(copy_1_periods).cast("int"),
                        "period": self._period,
                    }
                )
                .hint("rebalance", "period")
                .sortWithinPartitions("copy", "period", *self._sorted_by)
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(
                    f"{self._path}/rows",
                    mode="overwrite",
                    partitionBy=["copy", "period"],
                )
            )
        state = {
            "copies": {
                period: copy
                for period, copy in active_copies.items()
                if period not in periods
            }
            | target_copies,
            "progress": {**self.progress, **(progress or {})},
        }
        self._journal.write(state)
        self._state = state


def _get_inactive_copy(active_copy: int | None) -> int:
    return 1 if active_copy == 0 else 0
