"""Document batches (bundles) of a few megabytes, the unit that text operators shuffle and process.

A batch is a range of consecutive rows, so its size is bounded regardless of skew in ids, sources
or duplicates, and each row is addressable by position even if its id is null or duplicated. Other
steps key their results by that position. Each batch is compressed as a whole before it is
cogrouped with those results, which roughly halves the shuffle size compared with individual rows.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.arrays import ArrowColumn, make_balanced_slices, from_binary
from tallymill.operators.guards import require_columns
from tallymill.operators.sizing import (
    is_evenly_split,
    source_bytes,
    repartition_across_cores,
)
from tallymill.sources.scratch import materialize

BUNDLE_BYTES = 8 << 20
# Per-row overhead added to the text size, so the row count of a batch is also bounded.
_ROW_OVERHEAD_BYTES = 64

Columns = Mapping[str, object]


class DocumentBatch(NamedTuple):
    """A batch of documents, identified by a hash of its input position and texts."""

    id: int
    rows: pa.RecordBatch

    def with_columns(self, new_columns: Columns) -> Columns:
        """Return the batch's columns plus ``new_columns``, replacing any with the same name."""
        return {
            **dict(zip(self.rows.column_names, self.rows.columns, strict=True)),
            **new_columns,
        }


class BatchedCorpus:
    """A DataFrame with a ``text`` column, split deterministically into document batches.

    Only Parquet rows have stable positions, so any other input is first materialised to the shared
    scratch directory. Smaller inputs are repartitioned across cores and sorted by position, which
    distributes rows evenly and deterministically, even duplicates. Large inputs keep their file
    splits. The job fails if the files or splits change between scans.

    Set ``one_query`` when all scans belong to one query and therefore share their splits. An input
    with at least one batch per core is then repartitioned only if its splits are skewed, which
    avoids shuffling all the text.
    """

    def __init__(self, docs: DataFrame, one_query: bool = False) -> None:
        require_columns(docs, ["text"], "the documents")
        source_df = _with_row_positions(
            docs if _is_parquet_scan(docs) else materialize(docs)
        )
        self.stored_bytes = source_bytes(source_df)
        balanced_df = repartition_across_cores(source_df, "index", "file")
        min_parallel_bytes = (
            BUNDLE_BYTES * docs.sparkSession.sparkContext.defaultParallelism
        )
        if (
            one_query
            and balanced_df is not source_df
            and self.stored_bytes >= min_parallel_bytes
        ):
            balanced_df = source_df if is_evenly_split(source_df) else balanced_df
        ordered_df = (
            source_df
            if balanced_df is source_df
            else balanced_df.sortWithinPartitions("index", "file")
        )
        self._rows = ordered_df.select("row", spark_partition_id().alias("at"))
        self._fields = docs.schema.toNullable().fields

    def schema_with(self, ddl: str) -> StructType:
        """Return the schema without ``text``, appending ``ddl`` fields in place of same-named ones."""
        new_fields = StructType.fromDDL(ddl)
        excluded = {"text", *(name.lower() for name in new_fields.names)}
        return StructType(
            [*(f for f in self._fields if f.name.lower() not in excluded), *new_fields]
        )

    def scan(self, func: Callable[[DocumentBatch], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each document batch map-side and return the resulting rows."""
        arrow_schema = _as_arrow_schema(schema)
        size = BUNDLE_BYTES

        def process_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle in _split_batches(record_batches, size):
                yield from _as_arrow_table(func(bundle), arrow_schema).to_batches()

        return self._rows.mapInArrow(process_partition, schema)

    def meet(
        self,
        results_df: DataFrame,
        func: Callable[[DocumentBatch, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the batches with ``results_df`` on ``bundle`` and apply ``func`` to each group."""
        arrow_schema = _as_arrow_schema(schema)

        def process_group(serialized: pa.Table, results: pa.Table) -> pa.Table:
            if serialized.num_rows != 1:
                raise RuntimeError(
                    "the documents, or their splits, changed between two readings; on a cluster "
                    "that grows, set spark.sql.files.minPartitionNum to keep the splits fixed"
                )
            return _as_arrow_table(
                func(_deserialize_batch(serialized), results), arrow_schema
            )

        batch_groups = self.scan(
            _serialize_batch, "bundle bigint, rows binary"
        ).groupBy("bundle")
        return batch_groups.cogroup(results_df.groupBy("bundle")).applyInArrow(
            process_group, schema
        )


def slice_texts_by_size(
    texts: ArrowColumn, size: int, row_overhead: int = _ROW_OVERHEAD_BYTES
) -> list[slice]:
    """Return row slices of up to roughly ``size`` bytes; a single text is never split."""
    return make_balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead, size
    )


def _split_batches(
    record_batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[DocumentBatch]:
    batch_number = 0
    for record_batch in record_batches:
        rows = pa.RecordBatch.from_struct_array(record_batch["row"])
        for row_slice in slice_texts_by_size(rows["text"], size):
            batch_number += 1
            hasher = xxhash.xxh3_64(
                seed=record_batch["at"][0].as_py() << 32 | batch_number
            )
            for array in from_binary(rows["text"][row_slice]):
                hasher.update(array)
            yield DocumentBatch(
                int.from_bytes(hasher.digest(), signed=True), rows[row_slice]
            )


def _serialize_batch(bundle: DocumentBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, bundle.rows.schema, options=options) as writer:
        writer.write_batch(bundle.rows)
    return {"bundle": [bundle.id], "rows": [sink.getvalue().to_pybytes()]}


def _deserialize_batch(serialized: pa.Table) -> DocumentBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    stream = pa.ipc.open_stream(serialized["rows"][0].as_buffer(), options=options)
    return DocumentBatch(serialized["bundle"][0].as_py(), stream.read_next_batch())


def _as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _as_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table(
        {name: columns[name] for name in arrow_schema.names}, schema=arrow_schema
    )


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Tag each ``row`` with a split-independent position: ``file`` path hash and row ``index``."""
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("index"),
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    try:
        _with_row_positions(df)
    except AnalysisException:
        return False
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"
