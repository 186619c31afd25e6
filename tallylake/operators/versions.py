"""Build the version history (SCD Type 2) of sales lines from stored rows and the change feed.

Most lines have only a few records, which a single window can compare. A line that is resent very
often would skew that window into one task, so hot keys are ranked in slices and self-joined on
position instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.arithmetic import AMOUNT_TYPE
from tallylake.operators.cleaning import fill_nulls
from tallylake.operators.joins import MAX_HOT_KEYS, join_null_safe
from tallylake.operators.ranking import Ranking
from tallylake.sources.files import materialize
from tallylake.sources.schemas import SALES_AMOUNTS, SALES_COLUMNS, SALES_KEY

HOT_KEY_DELIVERIES = 100_000
TRACKED_VALUES = f"struct(gender, {', '.join(SALES_AMOUNTS)})"
REVENUE = f"ifnull(CAST(orderquantity * list_price AS {AMOUNT_TYPE}), 0)"
# Highest for the earliest record; the stored row has no `sentat` and ranks before any message.
AGE = "ifnull(-CAST(unix_micros(sentat) AS decimal(20)), 1E19BD)"
HISTORY_COLUMNS = (
    *SALES_COLUMNS,
    "int(version) AS version",
    "messageid",
    "sentat AS valid_from",
    "valid_to",
    f"{REVENUE} - ifnull(revenue_before, 0) AS revenue_change",
)


def line_history(
    clean_lines: DataFrame,
    change_feed: DataFrame,
    busy_deliveries: int = HOT_KEY_DELIVERIES,
) -> DataFrame:
    """Return every version of each line, with its validity interval and revenue change.

    A line's records are its clean row, if any, followed by its messages in send order. Duplicate
    deliveries and records with unchanged values do not create a version. Keys with more than
    `busy_deliveries` deliveries are spread across tasks, which doesn't change the result.
    """
    records = (
        fill_nulls(change_feed)
        .distinct()
        .unionByName(clean_lines, allowMissingColumns=True)
    )
    hot_key_counts = (
        change_feed.groupBy(*SALES_KEY).count().filter(F.col("count") > busy_deliveries)
    )
    hot_keys = materialize(
        hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).drop("count")
    )
    if hot_keys.isEmpty():
        return _history_by_window(records)
    regular_records, hot_records = (
        join_null_safe(records, F.broadcast(hot_keys), SALES_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _history_by_window(regular_records).union(_history_by_self_join(hot_records))


def _history_by_window(records: DataFrame) -> DataFrame:
    window = Window.partitionBy(*SALES_KEY).orderBy("sentat", "messageid")
    tracked_values = F.expr(TRACKED_VALUES)
    version_cols = {
        "version": F.row_number().over(window),
        "valid_to": F.lead("sentat").over(window),
        "revenue_before": F.lag(F.expr(REVENUE)).over(window),
    }
    return (
        records.withColumn(
            "is_repeat", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .filter("NOT is_repeat")
        .withColumns(version_cols)
        .selectExpr(*HISTORY_COLUMNS)
    )


def _history_by_self_join(records: DataFrame) -> DataFrame:
    ranked = _numbered(records.withColumn("age", F.expr(AGE)), "place")
    lag_exprs = f"{TRACKED_VALUES} AS values_before", f"{REVENUE} AS revenue_before"
    changed = _with_offset_values(ranked, "place", -1, *lag_exprs).filter(
        f"NOT {TRACKED_VALUES} <=> values_before"
    )
    versions = _numbered(changed.drop("place", "values_before"), "version")
    return _with_offset_values(versions, "version", 1, "sentat AS valid_to").selectExpr(
        *HISTORY_COLUMNS
    )


def _numbered(records: DataFrame, position_col: str) -> DataFrame:
    oldest_first = Ranking("age", ["messageid"], position_col, within=SALES_KEY)
    return materialize(oldest_first.apply(materialize(records)))


def _with_offset_values(
    records: DataFrame, position_col: str, offset: int, *exprs: str
) -> DataFrame:
    """Add `exprs` from the same line's record at `offset`, emulating lead/lag with a self-join."""
    shifted = records.selectExpr(
        *SALES_KEY, f"{position_col} - ({offset}) AS {position_col}", *exprs
    )
    return join_null_safe(
        records, shifted.hint("merge"), [*SALES_KEY, position_col], "left"
    )
