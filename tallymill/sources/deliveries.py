"""Readers for folders of raw files delivered by upstream systems.

Files are listed recursively, whatever their name, and identified by their path relative to the
folder. Spark's built-in readers skip some file names and load a whole file into a single value, so
the executors list and stream the files through Arrow instead, which supports mounted folders,
HDFS, S3 and GCS.
"""

import codecs
import hashlib
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.joins import join_to_parent
from tallymill.sources import filesystem, json_arrays
from tallymill.sources.json_arrays import NotAnArrayError, RangeStats, RangeState
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import literal_table

MANIFEST_SUFFIX = ".manifest.json"
# A task holds one byte range in memory at a time and reads about _TASK_BYTES in total.
RANGE_BYTES = 8 << 20
_TASK_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 20
_ELEMENTS_PER_BATCH = 500
_JSON_RANGE_SCHEMA = """
    file_name string, start bigint, fault struct<start: bigint, problem: string, detail: string>
"""

Batches = Iterator[Mapping[str, Sequence]]


class TextFiles(NamedTuple):
    """Text ``lines`` (file_name, line_no, line) and ``unreadable`` files (file_name, detail)."""

    lines: DataFrame
    unreadable: DataFrame


class JsonFiles(NamedTuple):
    """The status of each JSON file and the array elements of the valid files.

    ``files`` has columns ``(source_file, problem, detail, records)``. ``elements`` has columns
    ``(source_file, place, body)``, where ``body`` is the element's JSON text.
    """

    files: DataFrame
    elements: DataFrame


class _Folder:
    def __init__(self, uri: str) -> None:
        self._system, root = fs.FileSystem.from_uri(uri)
        self._prefix = f"{root.rstrip('/')}/"

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(self._prefix + name)

    def entries(self, name: str, recursive: bool) -> Mapping[str, Sequence]:
        """List the names and sizes of a subfolder's entries. Folders have a null size."""
        file_infos = self._system.get_file_info(
            fs.FileSelector(self._prefix + name, False, recursive)
        )
        return {
            "file_name": [
                entry.path.removeprefix(self._prefix) for entry in file_infos
            ],
            "size": [entry.size for entry in file_infos],
        }


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, size)`` for every file in a folder, listing subfolders in parallel."""

    def list_top_level(folder_fs: _Folder) -> Batches:
        yield folder_fs.entries("", recursive=False)

    def list_subfolder(folder_fs: _Folder, file_name: str) -> Batches:
        yield folder_fs.entries(file_name, recursive=True)

    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    schema = "file_name string, size bigint"
    top_level = materialize(
        _flat_map_on_executors(
            spark.range(0, 1, 1, 1), [], folder, list_top_level, schema
        )
    )
    subfolders = top_level.where(isnull("size"))
    if subfolders.isEmpty():
        return top_level
    nested = _flat_map_on_executors(
        _repartition_by_size(subfolders), ["file_name"], folder, list_subfolder, schema
    )
    return materialize(top_level.union(nested).where(isnotnull("size")))


def read_text_files(spark: SparkSession, folder: str) -> TextFiles:
    """Run ``read_lines`` on every non-manifest file in a folder, stripping byte order marks."""
    text_files = list_files(spark, folder).where(
        ~col("file_name").endswith(MANIFEST_SUFFIX)
    )
    return read_lines(text_files, folder, prefix=codecs.BOM_UTF8)


def read_lines(listing: DataFrame, folder: str, prefix: bytes = b"") -> TextFiles:
    """Read the lines of the files in ``listing``, preserving bytes that are not valid UTF-8.

    Lines are split on LF, and a leading ``prefix`` is stripped from each file. Files are read in
    byte ranges, so they can be any size; a first pass counts the newlines in each range to assign
    line numbers. An unreadable file produces no lines.
    """

    def count_newlines(
        folder_fs: _Folder, file_name: str, start: int, size: int
    ) -> Batches:
        row = {
            "file_name": file_name,
            "start": start,
            "size": size,
            "feeds": 0,
            "detail": None,
        }
        try:
            with folder_fs.open(file_name) as source:
                row["feeds"] = source.read_at(size or 1, start).count(b"\n")
        except OSError as error:
            row["detail"] = str(error)
        yield _to_single_row_batch(row)

    def read_range(
        folder_fs: _Folder, file_name: str, start: int, size: int, before: int
    ) -> Batches:
        # A range reads the line after each of its newlines; the first range also reads line 1.
        with folder_fs.open(file_name) as source:
            source.seek(start)
            data = source.read(size)
            lines = (
                data.split(b"\n")[1:]
                if start
                else data.removeprefix(prefix).split(b"\n")
            )
            while lines and (chunk := source.read(_CHUNK_BYTES)):
                remainder, newline, _ = chunk.partition(b"\n")
                lines[-1] += remainder
                if newline:
                    break
            else:
                lines = lines[:-1] if lines[-1:] == [b""] else lines
        first_line_no = before + 2 if start else 1
        line_numbers = range(first_line_no, first_line_no + len(lines))
        yield {
            "file_name": [file_name] * len(lines),
            "line_no": line_numbers,
            "line": lines,
        }

    ranges = _ranges(listing)
    schema = "file_name string, start bigint, size bigint, feeds bigint, detail string"
    newline_counts = materialize(
        _flat_map_on_executors(
            _repartition_by_size(ranges), ranges.columns, folder, count_newlines, schema
        )
    )

    file_window = Window.partitionBy("file_name")
    line_offset = F.sum("feeds").over(file_window.orderBy("start")) - col("feeds")
    range_offsets = newline_counts.withColumns(
        {"before": line_offset, "detail": F.min("detail").over(file_window)}
    )
    readable = _repartition_by_size(
        range_offsets.where(isnull("detail")), like=newline_counts
    )
    schema = "file_name string, line_no bigint, line binary"
    lines = _flat_map_on_executors(
        readable, [*ranges.columns, "before"], folder, read_range, schema
    )
    unreadable = (
        newline_counts.groupBy("file_name")
        .agg(F.min("detail").alias("detail"))
        .dropna()
    )
    return TextFiles(lines.withColumn("line", col("line").cast("string")), unreadable)


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, actual_size, actual_sha256, unreadable, manifest)`` for each file.

    Files can be any size. ``NAME`` is paired with ``NAME.manifest.json``; if either is missing or
    unreadable, its values are null.
    """

    def compute_digest(folder_fs: _Folder, file_name: str) -> Batches:
        row = dict.fromkeys(["actual_size", "actual_sha256", "unreadable", "manifest"])
        is_manifest = file_name.endswith(MANIFEST_SUFFIX)
        try:
            with folder_fs.open(file_name) as source:
                if is_manifest:
                    row["manifest"] = source.read()
                else:
                    hasher = hashlib.sha256()
                    while chunk := source.read(_CHUNK_BYTES):
                        hasher.update(chunk)
                    row |= {
                        "actual_size": source.tell(),
                        "actual_sha256": hasher.hexdigest(),
                    }
        except OSError:
            row["unreadable"] = not is_manifest
        yield _to_single_row_batch(
            row | {"file_name": file_name.removesuffix(MANIFEST_SUFFIX)}
        )

    schema = (
        "actual_size bigint, actual_sha256 string, unreadable boolean, manifest binary"
    )
    listing = _repartition_by_size(list_files(spark, folder))
    file_results = _flat_map_on_executors(
        listing, ["file_name"], folder, compute_digest, f"file_name string, {schema}"
    )
    paired = file_results.groupBy("file_name").agg(
        *(F.max(c).alias(c) for c in file_results.columns[1:])
    )
    return paired.withColumn(
        "manifest", try_validate_utf8(col("manifest").cast("string"))
    )


def inspect_text_files(
    spark: SparkSession, folder: str, expected_files: Sequence[str] = ()
) -> DataFrame:
    """Return ``(file_name, size, sha256, problem, first_bad_line, detail)`` for files of any size.

    ``problem`` is null for valid UTF-8. Otherwise it is ``undecodable`` (starting at
    ``first_bad_line``), ``unreadable``, or ``missing`` if one of ``expected_files`` is not found.
    """

    def inspect_file(folder_fs: _Folder, file_name: str) -> Batches:
        row = dict.fromkeys(["size", "sha256", "problem", "first_bad_line", "detail"])
        try:
            with folder_fs.open(file_name) as source:
                row |= _hash_and_decode(source)
        except OSError as error:
            problem = (
                "missing" if isinstance(error, FileNotFoundError) else "unreadable"
            )
            row |= {"problem": problem, "detail": str(error)}
        yield _to_single_row_batch(row | {"file_name": file_name})

    schema = """
        file_name string, size bigint, sha256 string,
        problem string, first_bad_line bigint, detail string
    """
    listing = list_files(spark, folder)
    inspected = _flat_map_on_executors(
        _repartition_by_size(listing), ["file_name"], folder, inspect_file, schema
    )
    missing = _find_missing_files(listing, expected_files).withColumn(
        "problem", lit("missing")
    )
    return materialize(inspected.unionByName(missing, allowMissingColumns=True))


def read_json_arrays(
    spark: SparkSession, folder: str, expected_files: Sequence[str] = ()
) -> JsonFiles:
    """Read the array elements of every ``*.json`` file in a folder. Arrays can be any size.

    A file produces no elements if it has a ``problem``: ``unreadable``, ``undecodable`` (not
    UTF-8), ``bad_json`` (``detail`` gives the position), ``not_array``, or ``missing`` if one of
    ``expected_files`` is not found.
    """

    def compute_stats(
        folder_fs: _Folder, file_name: str, start: int, size: int
    ) -> Batches:
        row = {"file_name": file_name, "start": start, "size": size, "fault": None}
        stats = RangeStats()
        try:
            with folder_fs.open(file_name) as source:
                stats = json_arrays.measure_range(source, start, size)
        except (OSError, UnicodeDecodeError) as error:
            row["fault"] = _build_json_error(error, start)
        yield _to_single_row_batch(row | stats._asdict())

    def parse_range(
        folder_fs: _Folder, file_name: str, start: int, size: int, **state: int
    ) -> Batches:
        # Emit the elements, then a summary row with a null body and the element count in "place".
        row = {"file_name": file_name, "start": start, "fault": None}
        count = 0
        try:
            with folder_fs.open(file_name) as source:
                elements = json_arrays.iter_range_elements(
                    source, start, size, RangeState(**state)
                )
                while bodies := list(itertools.islice(elements, _ELEMENTS_PER_BATCH)):
                    constant_columns = {
                        name: [value] * len(bodies) for name, value in row.items()
                    }
                    yield constant_columns | {
                        "place": range(count, count + len(bodies)),
                        "body": bodies,
                    }
                    count += len(bodies)
        except (OSError, ValueError) as error:
            row["fault"] = _build_json_error(error, start)
        yield _to_single_row_batch(row | {"place": count, "body": None})

    listing = list_files(spark, folder).where(lower("file_name").endswith(".json"))
    ranges = _ranges(listing)
    file_window = Window.partitionBy("file_name")
    stats_schema = ", ".join(f"{name} bigint" for name in ("size", *RangeStats._fields))
    range_stats = _flat_map_on_executors(
        _repartition_by_size(ranges),
        ranges.columns,
        folder,
        compute_stats,
        f"{_JSON_RANGE_SCHEMA}, {stats_schema}",
    )
    range_stats = materialize(range_stats)

    first_error = F.min("fault").over(file_window)
    start_states = json_arrays.with_range_states(range_stats).withColumn(
        "fault", first_error
    )
    decodable = _repartition_by_size(
        start_states.where(isnull("fault")), like=range_stats
    )
    input_columns = [*ranges.columns, *RangeState._fields]
    schema = f"{_JSON_RANGE_SCHEMA}, place bigint, body string"
    parsed = materialize(
        _flat_map_on_executors(decodable, input_columns, folder, parse_range, schema)
    )

    range_summaries = parsed.where(isnull("body")).unionByName(
        range_stats.where(isnotnull("fault")), allowMissingColumns=True
    )
    element_offset = F.sum("place").over(file_window.orderBy("start")) - col("place")
    range_summaries = materialize(
        range_summaries.withColumns({"fault": first_error, "before": element_offset})
    )
    file_summaries = range_summaries.groupBy(
        "file_name", "fault.problem", "fault.detail"
    ).agg(F.sum(when(isnull("fault"), col("place")).otherwise(0)))
    missing = _find_missing_files(listing, expected_files).select(
        "*", *map(lit, ("missing", None, 0))
    )
    valid_ranges = range_summaries.where(isnull("fault")).select(
        "file_name", "start", "before"
    )
    elements = join_to_parent(
        parsed.where(isnotnull("body")), valid_ranges, ["file_name", "start"]
    ).select(
        col("file_name").alias("source_file"),
        (col("before") + col("place")).alias("place"),
        "body",
    )
    files = file_summaries.union(missing).toDF(
        "source_file", "problem", "detail", "records"
    )
    return JsonFiles(files, elements)


def _hash_and_decode(source: pa.NativeFile) -> dict[str, object]:
    hasher = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    line_no = 1
    error_info = {}
    for chunk in itertools.chain(iter(lambda: source.read(_CHUNK_BYTES), b""), [b""]):
        hasher.update(chunk)
        if error_info:
            continue
        try:
            line_no += decoder.decode(chunk, final=not chunk).count("\n")
        except UnicodeDecodeError as error:
            line_no += error.object.count(b"\n", 0, error.start)
            error_info = {
                "problem": "undecodable",
                "first_bad_line": line_no,
                "detail": error.reason,
            }
    return {"size": source.tell(), "sha256": hasher.hexdigest(), **error_info}


def _build_json_error(error: Exception, start: int) -> dict[str, object]:
    match error:
        case NotAnArrayError():
            problem, detail = "not_array", None
        case UnicodeDecodeError():
            problem, detail = "undecodable", error.reason
        case OSError():
            problem, detail = "unreadable", str(error)
        case _:
            problem, detail = "bad_json", str(error)
    return {"start": start, "problem": problem, "detail": detail}


def _find_missing_files(listing: DataFrame, expected_files: Sequence[str]) -> DataFrame:
    names = [(name,) for name in dict.fromkeys(expected_files)]
    expected = literal_table(listing.sparkSession, names, "file_name string")
    return expected.join(listing, "file_name", "left_anti")


def _ranges(listing: DataFrame) -> DataFrame:
    """Split files into ``(file_name, start, size)`` byte ranges. An empty file gets one range."""
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(RANGE_BYTES))
    size = least(col("size") - col("start"), lit(RANGE_BYTES)).alias("size")
    return listing.withColumn("start", explode(starts)).select(
        "file_name", "start", size
    )


def _repartition_by_size(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` based on their total ``size``, or on that of ``like`` if given."""
    row_count, total_bytes = (
        (rows if like is None else like).agg(F.count("*"), F.sum("size")).first()
    )
    target_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // _TASK_BYTES,
    )
    return rows.repartition(max(1, min(row_count, target_partitions)))


def _flat_map_on_executors(
    rows: DataFrame,
    columns: Sequence[str],
    folder: str,
    func: Callable[..., Batches],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over ``rows``, passing it the folder and ``columns`` as keyword args."""
    uri = filesystem.arrow_uri(rows.sparkSession, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder_fs = _Folder(uri)
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            for output_batch in func(
                folder_fs, **{name: row[name] for name in columns}
            ):
                yield pa.RecordBatch.from_pydict(output_batch, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _to_single_row_batch(row: Mapping[str, object]) -> Mapping[str, Sequence]:
    return {name: [value] for name, value in row.items()}
