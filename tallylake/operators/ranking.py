"""Exact ranks and running sums that avoid shuffling a whole table or large group to one task.

This is a sample sort. A few rows per task, sampled by hash, serve as boundaries that divide the
sort order into ranges (slices) of similar size. Each slice is ranked in its own window partition,
then offset by the counts and sums of the preceding slices. Boundaries use the full sort key, so
skewed groups and long runs of ties are split too. Hash-based sampling keeps the boundaries
deterministic across plan re-evaluation and task retries. Everything is a single lazy SQL query, so
it can be used in a catalog view.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.session import shuffle_partitions

SLICES_PER_PARTITION = 64
# Caps the number of slice boundaries, because every task holds all of them in memory.
MAX_SEARCH_STEPS = 16


def render_ranking_sql(sql: str, spark: SparkSession) -> str:
    """Render a ranking SQL template, scaling the slice count to the session's shuffle partitions."""
    num_slices = SLICES_PER_PARTITION * shuffle_partitions(spark)
    return _with_search_steps(sql, min((num_slices - 1).bit_length(), MAX_SEARCH_STEPS))


def _with_search_steps(sql: str, steps: int) -> str:
    strides = ", ".join(str(2**power) for power in reversed(range(steps)))
    return sql.replace("{cut_count}", str(2**steps - 1)).replace("{strides}", strides)


@dataclass(frozen=True)
class Ranking:
    """A ranking on the column `by`, descending with nulls last, partitioned by `within`.

    `ties` are tie-breaker columns, sorted ascending with nulls first, and must make the order
    unique. `rank`, `running` and `total` name the output columns: the 1-based rank, the running sum
    of `by`, and its group total. The sort order is divided into `2 ** search_steps` slices; by
    default this is derived from the number of shuffle partitions.
    """

    by: str
    ties: Sequence[str]
    rank: str
    within: Sequence[str] = ()
    running: str | None = None
    total: str | None = None
    search_steps: int | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ranking columns to `df`. It is scanned repeatedly, so materialize it first."""
        spark, sql = df.sparkSession, self.sql("{rows}")
        if self.search_steps is not None:
            sql = _with_search_steps(sql, self.search_steps)
        return spark.sql(render_ranking_sql(sql, spark), rows=df)

    def sql(self, source: str, keys_source: str | None = None) -> str:
        """Build a template for `render_ranking_sql` that adds the ranking columns to `source`.

        `keys_source` names a cheaper relation with the same rows in the sort key columns.
        """
        keys_source = keys_source or source
        ranking_columns = [f"ifnull(_rows_before, 0) + _row AS {self.rank}"]
        if self.running:
            ranking_columns.append(
                f"coalesce(_sum_before + _so_far, _sum_before, _so_far) AS {self.running}"
            )
        if self.total:
            ranking_columns.append(f"ifnull(_group_sum, _slice_sum) AS {self.total}")
        return f"""
            SELECT /*+ BROADCAST(offsets) */
                   numbered.* EXCEPT (_slice, _row, _so_far, _slice_sum), {", ".join(ranking_columns)}
            FROM ({self._numbered(source, keys_source)}) numbered
            LEFT JOIN ({self._offsets(keys_source)}) offsets ON _slice = _offset_slice
        """

    @property
    def _sort_key(self) -> str:
        """A struct expression that sorts in ranking order; the double resolves most comparisons."""
        value_fields = (
            f"ifnull(-double({self.by}), double('inf')) AS _rough",
            f"-{self.by} AS _exact",
        )
        return f"struct({', '.join([*self.within, *value_fields, *self.ties])})"

    def _sample(self, source: str) -> str:
        """Build a query that samples the sort keys used as slice boundaries."""
        return f"""
            SELECT xxhash64({", ".join([*self.within, *self.ties])}) AS _draw,
                   {self._sort_key} AS _key
            FROM {source} ORDER BY _draw, _key LIMIT {{cut_count}}
        """

    def _is_split(self, source: str) -> str:
        """Build a predicate for rows in large groups, meaning groups sampled more than once."""
        if not self.within:
            return "true"
        group_fields = ", ".join(f"_key.{column}" for column in self.within)
        return f"""array_contains(
            (SELECT collect_list(_group) FROM (
                SELECT xxhash64({group_fields}) AS _group FROM ({self._sample(source)})
                GROUP BY ALL HAVING count(*) > 1)),
            xxhash64({", ".join(self.within)}))
        """

    def _sliced(self, source: str, keys_source: str) -> str:
        """Build a query that assigns each row a `_slice` by binary search over the boundaries.

        A row is assigned to the next boundary in its group, or to a trailing slice after the
        group's last boundary. Small groups are not split and get a null slice. The single-element
        `transform` only binds names to the boundaries and the key. Referencing the boundaries once
        lets Spark inline them rather than copy them into each row.
        """
        boundaries = (
            f"SELECT sort_array(collect_list(_key)) FROM ({self._sample(keys_source)})"
        )
        same_group = [
            f"get(_in.cuts, _at).{column} <=> _in.key.{column}"
            for column in self.within
        ]
        next_boundary_in_group = " AND ".join(["_at < size(_in.cuts)", *same_group])
        return f"""
            SELECT * EXCEPT (_cuts, _key), if({self._is_split(keys_source)}, transform(
                array(named_struct('cuts', _cuts, 'key', _key)),
                _in -> aggregate(
                    array({{strides}}), 0,
                    (_at, _step) -> if(get(_in.cuts, _at + _step - 1) < _in.key, _at + _step, _at),
                    _at -> if({next_boundary_in_group}, 2 * _at, 2 * _at - 1)))[0], NULL) AS _slice
            FROM (SELECT *, ({boundaries}) AS _cuts, {self._sort_key} AS _key FROM {source})
        """

    def _numbered(self, source: str, keys_source: str) -> str:
        """Build a query that adds the row number, running sum and total within each slice."""
        slice_window = (
            f"PARTITION BY {', '.join([*self.within, '_slice'])}"
            f" ORDER BY {self.by} DESC NULLS LAST, {', '.join(self.ties)}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND"
        )
        return f"""
            SELECT *, row_number() OVER ({slice_window} CURRENT ROW) AS _row,
                   sum({self.by}) OVER ({slice_window} CURRENT ROW) AS _so_far,
                   sum({self.by}) OVER ({slice_window} UNBOUNDED FOLLOWING) AS _slice_sum
            FROM ({self._sliced(source, keys_source)})
        """

    def _offsets(self, source: str) -> str:
        """Build a query for the row count and sum preceding each slice in its group.

        The result has at most two rows per boundary, so it is safe to broadcast. The final GROUP BY
        merges no rows. It tells Spark that each slice is unique, so queries that use neither ranks
        nor sums can skip the join, along with the boundary sampling and the binary search.
        """
        group_key = f"struct({', '.join(self.within) or 'true'})"
        preceding_slices = (
            "ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return f"""
            SELECT _slice AS _offset_slice, max(_rows_before) AS _rows_before,
                   max(_sum_before) AS _sum_before, max(_group_sum) AS _group_sum
            FROM (
                SELECT _slice,
                       sum(_rows) OVER (PARTITION BY _group {preceding_slices}) AS _rows_before,
                       sum(_sum) OVER (PARTITION BY _group {preceding_slices}) AS _sum_before,
                       sum(_sum) OVER (PARTITION BY _group) AS _group_sum
                FROM (
                    SELECT _slice, if(_slice IS NULL, NULL, {group_key}) AS _group,
                           count(*) AS _rows, sum({self.by}) AS _sum
                    FROM ({self._sliced(source, source)})
                    GROUP BY ALL))
            GROUP BY _slice
        """


def top_n(
    df: DataFrame, order_by: Sequence[str], tie_breakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, descending with nulls last.

    `tie_breakers` are sorted ascending with nulls first.
    """
    return df.orderBy(*map(F.desc_nulls_last, order_by), *tie_breakers).limit(limit)
