"""Skew-aware joins and aggregations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.operators.sizing import (
    fits_broadcast,
    repartition_by_keys,
    is_small,
    source_bytes,
    task_count,
)
from tallymill.sources.scratch import materialize

# Approximate row count at which a key is hot, and the sample fraction used to estimate it.
HOT_KEY_ROWS = 50_000
SAMPLE_SHARE = 0.01
# Only the most frequent keys are salted. Any other key has under 0.1% of the rows and goes
# through the same join unsalted.
_MAX_HOT_KEYS = 1000
# Minimum table-to-batch size ratio at which prefiltering is worth the cost.
_MIN_PREFILTER_RATIO = 4
# Bloom filter sizing: keys per 64-bit word, and the maximum number of words (32 MB).
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def join_to_parent(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``parent`` that has at most one row per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If either side is small, Spark
    chooses the join strategy. Otherwise hot keys, including null, are salted across all shuffle
    partitions and only their parent rows are replicated.

    Hot keys are detected by sampling, which affects partition balance but never the result. If
    ``rows`` is expensive to compute, pass its source table as ``skewed_like`` to sample instead.
    Pass a ``task_count`` as ``tasks`` to bound the rows each task sorts in a shuffle join.
    """
    if rows.isStreaming or is_small(rows):
        return rows.join(parent, list(keys), how)
    if is_small(parent) and not fits_broadcast(parent):
        # The parent is a join of small tables. Materialize it so Spark can tell if it is broadcastable.
        parent = materialize(parent)
    if fits_broadcast(parent):
        return rows.join(parent, list(keys), how)

    def shuffle_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return repartition_by_keys(left, tasks, *on).join(
            repartition_by_keys(right, tasks, *on), list(on), how
        )

    hot_hashes = _hot_key_hashes(rows if skewed_like is None else skewed_like, keys)
    if not hot_hashes:
        return shuffle_join(rows, parent, *keys)
    num_partitions = tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = when(_key_hash(keys).isin(hot_hashes), num_partitions).otherwise(1)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = parent.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return shuffle_join(salted, replicated, *keys, "_salt").drop("_salt")


def join_distinct(rows: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``rows`` and inner-join them to ``parent``, shuffling the rows once.

    Duplicates share a join key, so when both sides are large the same task deduplicates and joins
    them. Hot keys are salted by row hash to keep duplicates together. Each task builds a hash table
    of its parent partition, which stays bounded because the task count scales with both inputs.
    """
    # Count the rows twice because each task both aggregates and joins them.
    tasks = (
        task_count(rows, rows, parent)
        or rows.sparkSession.sparkContext.defaultParallelism
    )
    if is_small(rows) or is_small(parent):
        deduplicated = count_by_key(rows, rows.columns, "_copies").drop("_copies")
        return join_to_parent(deduplicated, parent, keys, "inner", rows, tasks)
    num_salts = when(
        _key_hash(keys).isin(_hot_key_hashes(rows, keys)), tasks
    ).otherwise(1)
    salted = rows.withColumn("_row_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated = parent.withColumn(
        "_row_salt", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [*keys, "_row_salt"]
    deduplicated = count_by_key(
        salted, salted.columns, "_copies", dealt_by=join_keys, tasks=tasks
    )
    build_side = repartition_by_keys(replicated, tasks, *join_keys).hint("shuffle_hash")
    return deduplicated.join(build_side, join_keys).drop("_row_salt", "_copies")


def count_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    extra_aggs: Mapping[str, Callable[[str], Column]] | None = None,
    skewed_like: DataFrame | None = None,
    dealt_by: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Count the rows per key into column ``name``. Intended for high-cardinality keys.

    Null is treated as a regular key. ``extra_aggs`` maps additional columns to aggregate functions
    that can be reapplied to their partial results, such as ``F.sum`` or ``F.min``.

    A plain ``groupBy`` holds every key of an input split in memory before the shuffle, so a large
    table is first repartitioned according to its size. Only hot keys, detected as in
    ``join_to_parent``, are pre-aggregated, per input split and with the same task count, so that
    no single task receives all their rows.

    To let a subsequent join skip its shuffle, set ``dealt_by`` to the subset of keys to partition
    by and ``tasks`` to the partition count. Those keys must distribute the rows evenly.
    """
    agg_funcs = {**(extra_aggs or {}), name: F.sum}
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    partials = rows.withColumn(name, lit(1).cast("bigint")).select(*keys, *agg_funcs)
    tasks = tasks or task_count(rows)
    sample_source = rows if skewed_like is None else skewed_like
    if tasks and (hot_hashes := _hot_key_hashes(sample_source, keys)):
        is_hot = _key_hash(keys).isin(hot_hashes)
        hot_rows = partials.filter(is_hot).withColumn("_salt", spark_partition_id())
        hot_partials = (
            repartition_by_keys(hot_rows, tasks, *keys, "_salt")
            .groupBy(*keys, "_salt")
            .agg(*agg_exprs)
        )
        partials = partials.filter(~is_hot).unionByName(hot_partials.drop("_salt"))
    return (
        repartition_by_keys(partials, tasks, *(dealt_by or keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows of ``df`` that cannot match a much smaller ``batch`` on ``keys``.

    This lets an incremental batch join a large table by scanning it instead of shuffling it. The
    batch's distinct keys are materialized to measure their size. If they are too large to
    broadcast, a bounded-size Bloom filter is used instead, which keeps a few false positives.
    """
    if is_small(df) or source_bytes(batch) * _MIN_PREFILTER_RATIO > source_bytes(df):
        return df
    batch_keys = materialize(batch.select(*keys).distinct())
    if fits_broadcast(batch_keys):
        return df.join(batch_keys, list(keys), "left_semi")
    # Casting numbers to strings costs more than hashing them, so only cast if the key types differ.
    types_match = df.select(*keys).dtypes == batch_keys.dtypes
    key_hash = xxhash64(*keys) if types_match else _key_hash(keys)
    word_index = pmod(
        "_hash", lit(min(batch_keys.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS))
    )
    # A shift uses only the low six bits of its distance, so the three bit positions are independent.
    one = lit(1).cast("bigint")
    bit_positions = (shiftright("_hash", offset).cast("int") for offset in (40, 46, 52))
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    by_word = batch_keys.withColumn("_hash", key_hash).groupBy(
        word_index.alias("_word")
    )
    bloom = by_word.agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    # Word indexes are unique, so the join cannot fan out. A semi join would rehash on every use.
    filtered = df.withColumn("_hash", key_hash).join(broadcast(bloom), may_match)
    return filtered.drop("_hash", *bloom.columns)


def anti_join(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch``, which has one row per key, whose key is not in ``existing``."""
    existing_keys = prefilter_by_keys(existing.select(*keys), batch, keys)
    return batch.join(
        existing_keys if is_small(existing) else existing_keys.distinct(),
        list(keys),
        "left_anti",
    )


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint keys get the same hash.
    return xxhash64(*(col(key).cast("string") for key in keys))


def _hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    sample = rows.select(*keys).sample(SAMPLE_SHARE, seed=0)
    counts = sample.groupBy(_key_hash(keys).alias("key_hash")).count()
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_SHARE)
    return [row.key_hash for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
