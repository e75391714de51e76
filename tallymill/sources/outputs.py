"""A job's output folder, with atomic commits across multiple tables.

Each run writes plain Parquet to its own folders, ``<root>/<table>/<random name>``, then commits by
creating a manifest, ``<root>/_published/<version>.json``, that lists every table's folders.
Readers use the highest version. An interrupted run therefore has no visible effect, and no run
ever deletes or overwrites a file.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.errors import ConcurrentPublish, SchemaMismatch
from tallymill.session import run_concurrently
from tallymill.sources import filesystem
from tallymill.sources.scratch import scratch_folder, short_lived_tables

# Number of appended folders at one compaction level that are merged into one at the next level.
COMPACTED_FOLDERS = 16


class Output:
    """The tables published in a folder, plus this run's unpublished writes.

    If ``root`` is omitted, output goes to a scratch folder that is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or scratch_folder(spark, "output")
        self._number = self._latest_number()
        path = self._listing_path(self._number)
        manifest = json.loads(filesystem.read_text(spark, path)) if self._number else {}
        self._staged: dict[str, str] = {}
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self.last_batch: int = manifest.get("last_batch", -1)

    def __contains__(self, name: str) -> bool:
        return name in self._folders

    def paths(self, name: str) -> list[str]:
        """Return the folders that make up a table or export."""
        if name not in self:
            raise FileNotFoundError(
                f"nothing named {name!r} is published in {self.root}"
            )
        if name in self._staged:
            return [self._staged[name]]
        return [f"{self.root}/{folder}" for folder in self._folders[name]]

    def read(self, name: str) -> DataFrame:
        """Read a table from its written files."""
        return self._read(name, self.paths(name))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and read back only the appended rows."""
        expected_schema = StructType.fromJson(
            self._schemas.setdefault(name, rows.schema.jsonValue())
        )
        if expected_schema.simpleString() != rows.schema.simpleString():
            raise SchemaMismatch(
                f"rows for {name} must be a {expected_schema.simpleString()}"
            )
        path = self._add_folder(name)
        rows.write.parquet(path)
        return self._read(name, [path])

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        tasks = {
            name: partial(self.append, name, rows) for name, rows in tables.items()
        }
        run_concurrently(self.spark, tasks)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows`` and read back the result."""
        self._folders[name] = []
        self._schemas.pop(name, None)
        return self.append(name, rows)

    def replace_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently and read back the results.

        If building a table triggers Spark jobs, pass a callable so those also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            source = tables[name]
            return self.replace(
                name, source if isinstance(source, DataFrame) else source()
            )

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def replace_routed(
        self, rows: DataFrame, route: Column, table_columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Replace several tables in one partitioned write; ``route`` names each row's target table.

        ``table_columns`` gives each table's columns. Returns all written rows with all columns.
        """
        folder = f"routed/{uuid.uuid4().hex}"
        rows.withColumn("route", route).write.partitionBy("route").parquet(
            f"{self.root}/{folder}"
        )
        for name, columns in table_columns.items():
            self._folders[name] = [f"{folder}/route={name}"]
            self._schemas[name] = StructType(
                [rows.schema[c] for c in columns]
            ).jsonValue()
            filesystem.make_folder(self.spark, *self.paths(name))
        return (
            self.spark.read.schema(rows.schema)
            .parquet(f"{self.root}/{folder}")
            .drop("route")
        )

    def export_path(self, name: str) -> str:
        """Return a new folder path that replaces ``name``, for non-Parquet output."""
        self._folders[name] = []
        return self._add_folder(name)

    def fixed_export_path(self, name: str) -> str:
        """Like ``export_path``, for files that downstream systems read from ``<root>/<name>``.

        Publishing moves the staged folder there and archives the previous one under ``_earlier``.
        """
        self._folders[name] = [name]
        self._staged[name] = f"{self.root}/_staged/{uuid.uuid4().hex}"
        return self._staged[name]

    def compact(self) -> None:
        """Compact small appends so a table's folder count grows logarithmically with appends."""
        for name in self._schemas:
            while (
                len(candidates := self._folders[name][1:][-COMPACTED_FOLDERS:])
                == COMPACTED_FOLDERS
            ):
                level, *other_levels = {
                    folder.rpartition("/")[2].count("m") for folder in candidates
                }
                if other_levels:
                    break
                rows = self._read(name, self.paths(name)[-COMPACTED_FOLDERS:])
                del self._folders[name][-COMPACTED_FOLDERS:]
                rows.write.parquet(self._add_folder(name, level + 1))

    def publish(self, batch: int | None = None) -> None:
        """Atomically commit all pending writes, recording the streaming batch ID if given."""
        if batch is not None:
            self.last_batch = batch
        manifest = {
            "last_batch": self.last_batch,
            "folders": self._folders,
            "schemas": self._schemas,
        }
        path = self._listing_path(self._number + 1)
        try:
            filesystem.create_text_file(self.spark, path, json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentPublish(
                f"another run has published to {self.root}"
            ) from error
        self._number += 1
        while self._staged:
            name, staging_path = self._staged.popitem()
            final_path = f"{self.root}/{name}"
            if filesystem.exists(self.spark, final_path):
                filesystem.move(
                    self.spark,
                    final_path,
                    f"{self.root}/_earlier/{name}/{self._number}",
                )
            filesystem.move(self.spark, staging_path, final_path)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, which relies on gapless numbering."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._listing_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_published/{version:010d}.json"

    def _add_folder(self, name: str, level: int = 0) -> str:
        """Register a new folder, prefixed with one ``m`` per compaction level; return its path."""
        folder = f"{name}/{'m' * level}{uuid.uuid4().hex}"
        self._folders.setdefault(name, []).append(folder)
        return f"{self.root}/{folder}"

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self._schemas[name])).parquet(
            *paths
        )


@contextmanager
def publishing(spark: SparkSession, root: str | None) -> Iterator[Output]:
    """Yield an ``Output`` for one job run and publish it only if the block exits without error.

    Intermediate tables are deleted in either case, so results must be read from the output.
    """
    output = Output(spark, root)
    with short_lived_tables(spark):
        yield output
    output.publish()
