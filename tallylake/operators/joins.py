"""Skew-tolerant joins of sales lines to lookup tables, where one key may hold a third of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from operator import and_, or_
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallylake.functions.text import quoted
from tallylake.session import shuffle_partitions
from tallylake.sources.files import materialize

# Higher than Spark's default threshold, because the alternative is shuffling all sales lines.
BROADCAST_BYTES = 32 * 2**20
# The broadcast threshold applies to file size. The decoded size may exceed it by this factor.
DECODED_SIZE_FACTOR = 8
# A key outside the 256 most frequent has under 0.4% of the rows; adaptive execution handles those.
MAX_HOT_KEYS = 256
HOT_KEY_SAMPLE_FRACTION = 0.01
# Keys with fewer occurrences in the sample may be sampling noise.
HOT_KEY_MIN_SAMPLES = 4
SALTS_PER_PARTITION = 4
# Rows a task can sort or aggregate in memory. One Parquet split can hold thirty times as many.
ROWS_PER_TASK = 500_000
# A key with this many tasks' worth of rows is heavily skewed and must be reduced before a shuffle.
SKEW_THRESHOLD_TASKS = 4
# The partitioning column added by `repartition_with_salt`.
SALTED_KEY = "_lot"
# Maximum number of hot keys excluded from a bucketed join; each adds a filter to the file scan.
MAX_UNBUCKETED_KEYS = 64
# A Bloom filter has at most 2 ** 20 64-bit words, regardless of the number of keys.
BLOOM_ADDRESS_BITS = 20
# Words are broadcast in arrays of 2 ** 8, as one row per word would take several times the space.
BLOOM_ROW_BITS = 8

# Per-session cache of decoded table sizes, keyed by plan hash and size on disk.
_decoded_sizes: WeakKeyDictionary[SparkSession, dict[tuple[int, int], int]] = (
    WeakKeyDictionary()
)


class Dimension(NamedTuple):
    """A lookup table and its join key."""

    rows: DataFrame
    key: str


class KeySource:
    """Key statistics from the identifier columns of the stored table a DataFrame derives from.

    Joins read statistics from here because the derived DataFrame may be expensive to compute. If
    it has a `SALTED_KEY` column, `dealt_by` is the key from which `repartition_with_salt` built
    that column using this key source.
    """

    def __init__(self, identifiers: DataFrame, dealt_by: str | None = None):
        self.identifiers = identifiers
        self._dealt_by = dealt_by
        self._drawn: dict[tuple[str, ...], tuple[dict[int, int], int]] = {}

    @cached_property
    def tasks(self) -> int:
        """The task count, a multiple of the core count, that averages at most `ROWS_PER_TASK`."""
        cores = self.identifiers.sparkSession.sparkContext.defaultParallelism
        return cores * max(
            1, math.ceil(self.identifiers.count() / (cores * ROWS_PER_TASK))
        )

    def salts(self, *keys: str, parts: int | None = None) -> dict[int, int]:
        """Map each hot key's hash to its salt count, which is its proportional share of `parts`.

        `parts` defaults to four per shuffle partition and caps the total salt count. Frequencies
        are estimated from a sample; they affect the query plan but never the result.
        """
        sample_counts, sample_size = self._draws(keys)
        parts = parts or SALTS_PER_PARTITION * shuffle_partitions(
            self.identifiers.sparkSession
        )
        return {
            key_hash: parts * count // sample_size
            for key_hash, count in sample_counts.items()
            if count >= HOT_KEY_MIN_SAMPLES and parts * count >= 2 * sample_size
        }

    def has_crowd(self, *keys: str) -> bool:
        """Return whether any value of `keys` is too heavily skewed to shuffle to a single task."""
        max_count = max(self._draws(keys)[0].values(), default=0)
        return (
            max_count > HOT_KEY_SAMPLE_FRACTION * SKEW_THRESHOLD_TASKS * ROWS_PER_TASK
        )

    def has_dealt(self, df: DataFrame, *keys: str) -> bool:
        """Return whether `df` already has a `SALTED_KEY` column for `keys` that a join can reuse."""
        return keys == (self._dealt_by,) and SALTED_KEY in df.columns

    def counted(self, key: str, counts: DataFrame) -> KeySource:
        """Load hot key statistics from the precomputed `count` of each repeated value of `key`."""
        top_keys = counts.orderBy(F.desc("count"), key).select(F.xxhash64(key), "count")
        scaled_counts = {
            key_hash: int(count * HOT_KEY_SAMPLE_FRACTION)
            for key_hash, count in top_keys.take(MAX_HOT_KEYS)
        }
        total = counts.agg(F.sum("count")).first()[0] or 0
        self._drawn[(key,)] = scaled_counts, int(total * HOT_KEY_SAMPLE_FRACTION)
        return self

    def _draws(self, keys: tuple[str, ...]) -> tuple[dict[int, int], int]:
        """Return the sampled counts of the most frequent key hashes, and the sample size."""
        if keys not in self._drawn:
            sample = self.identifiers.select(*keys).sample(
                HOT_KEY_SAMPLE_FRACTION, seed=1
            )
            counts = (
                sample.select(F.xxhash64(*keys).alias("hash")).rollup("hash").count()
            )
            sample_counts = dict(
                counts.orderBy(F.desc("count"), "hash").take(1 + MAX_HOT_KEYS)
            )
            sample_size = sample_counts.pop(None, 0)
            self._drawn[keys] = sample_counts, sample_size
        return self._drawn[keys]


def _estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate based on file sizes; for a join this is their product."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimated_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimated_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(8),
        )
    if isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        total = F.aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimated_value_bytes(item, data_type.elementType),
        )
        return 8 + F.coalesce(total, zero)
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    return F.lit(8)


def _broadcast_limit(table: DataFrame) -> int:
    spark = table.sparkSession
    is_set = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None
    return spark._jconf.autoBroadcastJoinThreshold() if is_set else BROADCAST_BYTES


def _row_sizes(table_index: int, table: DataFrame) -> DataFrame:
    column_sizes = (
        _estimated_value_bytes(F.col(quoted(field.name)), field.dataType)
        for field in table.schema
    )
    return table.select(
        F.lit(table_index).alias("table"), sum(column_sizes, F.lit(16)).alias("size")
    )


def measure_table_sizes(tables: Sequence[DataFrame]) -> list[float]:
    """Return each table's decoded size, or infinity if its files exceed the broadcast threshold.

    Sizes are cached per session, and all uncached tables are measured in a single job.
    """
    size_cache = _decoded_sizes.setdefault(tables[0].sparkSession, {})
    limit = _broadcast_limit(tables[0])
    cache_keys = [(table.semanticHash(), _estimated_bytes(table)) for table in tables]
    uncached_indices = [
        index
        for index, key in enumerate(cache_keys)
        if key not in size_cache and key[1] <= limit
    ]
    if uncached_indices:
        row_sizes = union_all(
            _row_sizes(index, tables[index]) for index in uncached_indices
        )
        sizes = dict(row_sizes.groupBy("table").sum("size").collect())
        size_cache.update(
            {cache_keys[index]: sizes.get(index, 0) for index in uncached_indices}
        )
    return [size_cache[key] if key[1] <= limit else math.inf for key in cache_keys]


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast, using the session's threshold if set.

    File size alone is unreliable, since repeated text can compress 1000x, so tables with small
    files are scanned once to measure their decoded size.
    """
    return measure_table_sizes([table])[0] <= DECODED_SIZE_FACTOR * _broadcast_limit(
        table
    )


def is_small(branch: Sequence[Dimension]) -> bool:
    """Return whether every table in a chain of dimensions can be broadcast."""
    return all(is_broadcastable(dimension.rows) for dimension in branch)


def is_large(table: DataFrame) -> bool:
    """Return whether the table's file size exceeds the broadcast threshold, without scanning it."""
    return _estimated_bytes(table) > _broadcast_limit(table)


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], source_table: DataFrame, times: int = 1
) -> DataFrame:
    """Repartition a large `df` ahead of an aggregation by `keys`, which must not be heavily skewed.

    Otherwise Spark first sorts or hashes each file split, which spills and saves nothing when most
    keys are unique. `times` is the approximate ratio of rows in `df` to rows in `source_table`.
    """
    return (
        df.repartition(times * KeySource(source_table).tasks, *keys)
        if is_large(source_table)
        else df
    )


def repartition_by_key_range(
    df: DataFrame, key: str, hash_columns: Sequence[str], source_table: DataFrame
) -> DataFrame:
    """Range-partition `df` by the low-cardinality `key` into partitions of bounded size.

    Each key value gets partitions in proportion to its share of `source_table`. Its rows are
    distributed across them by a hash of `hash_columns`.
    """
    num_partitions = KeySource(source_table).tasks
    key_counts = source_table.groupBy(key).count()
    total = F.sum("count").over(Window.partitionBy())
    range_start = (F.sum("count").over(Window.orderBy(key)) - F.col("count")) / total
    key_ranges = key_counts.select(
        key, range_start.alias("_first"), (F.col("count") / total).alias("_share")
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*hash_columns), 32) / 2**32
    position = F.coalesce(
        F.col("_first") + hash_fraction * F.col("_share"), hash_fraction
    )
    with_ranges = df.join(F.broadcast(key_ranges), key, "left")
    with_partition_id = with_ranges.select(
        *df.columns, (position * num_partitions).cast("int").alias("_task")
    )
    return with_partition_id.repartitionById(num_partitions, "_task").drop("_task")


def repartition_with_salt(df: DataFrame, key: str, key_source: KeySource) -> DataFrame:
    """Repartition `df` into partitions of bounded size by a new `SALTED_KEY` column.

    The column equals the integer `key`, except that hot keys are salted with a hash of the
    identifier columns, so rows with equal identifiers stay in the same partition. Data that is
    already partitioned by the salted key is not shuffled again.
    """
    if key_source.has_dealt(df, key):
        return df.repartition(key_source.tasks, SALTED_KEY)
    salt = F.pmod(
        F.xxhash64(*key_source.identifiers.columns),
        _partition_salt_count(key, key_source),
    )
    return _repartition_by_salted_key(df.withColumn("_salt", salt), key, key_source)


def _partition_salt_count(key: str, key_source: KeySource) -> Column:
    """Return a finer salt count than for joins, as adaptive execution won't rebalance these tasks."""
    return _salt_count([key], key_source, SALTS_PER_PARTITION**2 * key_source.tasks)


def _repartition_by_salted_key(
    salted: DataFrame, key: str, key_source: KeySource
) -> DataFrame:
    salted_key = F.when(F.col("_salt") == 0, F.col(key)).otherwise(
        F.xxhash64(key, "_salt")
    )
    return (
        salted.withColumn(SALTED_KEY, salted_key)
        .drop("_salt")
        .repartition(key_source.tasks, SALTED_KEY)
    )


def _salt_count(
    keys: Sequence[str], key_source: KeySource, parts: int | None = None
) -> Column:
    """Return the number of salt values for each row's key, which is 1 unless the key is hot."""
    if not (hot_key_salts := key_source.salts(*keys, parts=parts)):
        return F.lit(1)
    key_hash = _hash_key(key_source.identifiers.select(*keys).schema)
    salts_by_hash = F.expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in hot_key_salts.items())})"
    )
    return F.when(
        key_hash.isin(list(hot_key_salts)), salts_by_hash[key_hash]
    ).otherwise(1)


def _hash_key(key_schema: StructType) -> Column:
    return F.xxhash64(*(F.col(field.name).cast(field.dataType) for field in key_schema))


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `table` like `split_by_keys`, also supporting key sets too large to broadcast.

    The keys are aggregated into a Bloom filter of bounded size. More keys mean more false positives
    in the first DataFrame, but a matching row never ends up in the second.
    """
    is_much_larger = is_large(table) and _estimated_bytes(table) > 4 * _estimated_bytes(
        keys_df
    )
    if not is_much_larger or _broadcast_limit(table) < 0:
        return split_by_keys(table, keys_df)
    key_hash = _hash_key(table.select(keys_df.columns).schema)
    word_index = F.shiftrightunsigned(key_hash, 64 - BLOOM_ADDRESS_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    max_index = 2**BLOOM_ROW_BITS - 1
    row_index = F.shiftright(word_index, BLOOM_ROW_BITS)
    column_index = word_index.bitwiseAND(max_index).cast("int")
    bloom_filter = F.broadcast(
        keys_df.groupBy(row_index.alias("_row"), column_index.alias("column"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .groupBy("_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column", "bits"))).alias(
                "words"
            )
        )
        # Without this step Spark would inline the map and rebuild it for each word.
        .select("_row", F.explode(F.array("words")).alias("words"))
        .selectExpr(
            "_row",
            f"transform(sequence(0, {max_index}), i -> ifnull(words[i], 0)) AS _words",
        )
    )
    missing_bits = bitmask.bitwiseAND(F.bitwise_not(F.get("_words", column_index)))
    might_contain = (row_index == F.col("_row")) & (missing_bits == 0)
    return table.join(bloom_filter, might_contain, "left_semi"), table.join(
        bloom_filter, might_contain, "left_anti"
    )


def split_by_keys(table: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows that may match `keys_df` and rows that definitely do not.

    This avoids shuffling a large table when it is joined to a small batch. At other sizes there is
    no benefit, so all rows are returned in the first DataFrame.
    """
    is_much_larger = _estimated_bytes(table) > 10 * _estimated_bytes(
        keys_df
    ) and not is_broadcastable(table)
    if not (is_much_larger and is_broadcastable(keys_df)):
        return table, table.limit(0)
    distinct_keys = F.broadcast(keys_df.distinct())
    return (
        join_null_safe(table, distinct_keys, keys_df.columns, "left_semi"),
        join_null_safe(table, distinct_keys, keys_df.columns, "left_anti"),
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    key_source: KeySource | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `table` with a broadcast join if it is small, else a shuffle join with hot keys salted.

    The salt is a hash of the identifier columns of `key_source` (all columns by default), so a
    retried task sends each row to the same partition. `how` is "inner" or one of the left joins.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if is_broadcastable(table):
        return df.join(F.broadcast(table), keys, how)
    key_source = key_source or KeySource(df)
    table, _ = split_by_keys(table, key_source.identifiers.select(keys))
    if how == "left" and key_source.has_dealt(df, *keys):
        return join_into_buckets(df, table, *keys, key_source)
    # These joins drop null keys before the shuffle, so salting is only worthwhile for hot keys.
    if how in ("inner", "left_semi") and not key_source.salts(*keys):
        return df.join(table.hint("merge"), keys, how)
    salt_count = _salt_count(keys, key_source)
    row_hash = F.xxhash64(*key_source.identifiers.columns)
    has_null_key = reduce(or_, map(F.isnull, keys))
    salted = df.withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, salt_count))
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.expr("0L"), salt_count - 1))
    )
    # Without a hint Spark picks the join strategy by file size and might still broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_into_buckets(
    df: DataFrame, table: DataFrame, key: str, key_source: KeySource
) -> DataFrame:
    """Left-join into `key_source.tasks` buckets, one per task, with hot keys salted across them."""
    salts = F.explode(
        F.sequence(F.expr("0L"), _partition_salt_count(key, key_source) - 1)
    )
    replicated = _repartition_by_salted_key(
        table.dropna(subset=key).withColumn("_salt", salts), key, key_source
    )
    lookup = replicated.withColumnsRenamed(
        {SALTED_KEY: "_its_lot", key: "_its_key"}
    ).hint("merge")
    # An equality predicate would add the key to the required partitioning and force another shuffle.
    condition = (F.col(SALTED_KEY) == F.col("_its_lot")) & F.expr(
        f"{key} <= _its_key AND {key} >= _its_key"
    )
    return (
        repartition_with_salt(df, key, key_source)
        .join(lookup, condition, "left")
        .drop(SALTED_KEY, "_its_lot", "_its_key")
    )


def join_bucketed(
    df: DataFrame, bucketed: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Left-join `lookup` (one row per key) to the stored `df`, using its buckets to avoid a shuffle.

    Hot and null keys would overload a bucket's task, so their rows are read in ordinary file splits
    and the few matching lookup rows are broadcast.
    """
    sample_counts = (
        df.select(key)
        .dropna()
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=1)
        .groupBy(key)
        .count()
    )
    frequent_keys = sample_counts.filter(
        F.col("count") > HOT_KEY_SAMPLE_FRACTION * ROWS_PER_TASK / SALTS_PER_PARTITION
    )
    hot_keys = [
        value
        for value, _ in frequent_keys.orderBy(F.desc("count"), key).take(
            MAX_UNBUCKETED_KEYS
        )
    ]
    is_hot_key = F.col(key).isin(hot_keys)
    is_regular_key = reduce(
        and_, (F.col(key) != value for value in hot_keys), F.isnotnull(key)
    )
    broadcast_joined = df.filter(is_hot_key | F.isnull(key)).join(
        F.broadcast(lookup.filter(is_hot_key)), key, "left"
    )
    bucket_joined = bucketed.filter(is_regular_key).join(
        lookup.hint("shuffle_hash"), key, "left"
    )
    return broadcast_joined.unionByName(bucket_joined)


def flatten(branch: Sequence[Dimension]) -> DataFrame:
    """Denormalize a dimension and its chain of parent dimensions into one table."""
    return reduce(
        lambda df, parent: join_lookup(df, *parent), branch[1:], branch[0].rows
    )


def snowflake_join(
    df: DataFrame,
    branches: Iterable[Sequence[Dimension]],
    key_source: KeySource | None = None,
) -> DataFrame:
    """Left-join chains of dimensions. Unmatched rows are kept, and duplicate keys fan out.

    A chain with a large table is flattened first, so it shuffles `df` at most once.
    """
    for branch in branches:
        if is_small(branch):
            for dimension in branch:
                df = df.join(F.broadcast(dimension.rows), dimension.key, "left")
        else:
            df = join_lookup(df, flatten(branch), branch[0].key, key_source)
    return df


class DuplicateKeys:
    """Reproduces the fan-out of a left join to `lookup` when none of its columns are needed.

    Only duplicate keys affect the result, and they can often be broadcast when the dimension can't.
    All keys of `lookup` occur in `dimension`, which bounds their number.
    """

    def __init__(self, lookup: DataFrame, dimension: Dimension):
        self._key = dimension.key
        self._is_bounded = is_broadcastable(dimension.rows)
        counts = (
            lookup.groupBy(self._key)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        self._counts = counts if self._is_bounded else materialize(counts)

    def multiply(self, df: DataFrame, key_source: KeySource | None = None) -> DataFrame:
        """Repeat each row once per match of its key, keeping unmatched rows once."""
        if self._is_bounded:
            with_counts = df.join(F.broadcast(self._counts), self._key, "left")
        else:
            with_counts = join_lookup(df, self._counts, self._key, key_source)
        copies = F.expr("explode(array_repeat(true, int(coalesce(_copies, 1))))")
        return with_counts.withColumn("_copy", copies).drop("_copies", "_copy")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), tables)
