"""Predict the probability that a customer makes no purchase in the coming months.

To avoid leakage, training uses only data up to the cutoff: customer snapshots taken one and two
horizons earlier, each labelled with the outcome over the following horizon.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import subtract_months
from tallylake.operators.customers import dated_customer_lines
from tallylake.sources.files import materialize

TRAINING_HORIZONS = 2
# A visit is a day with a purchase. `visits_missed` is idle time in units of the typical visit gap.
FEATURES = {
    "idleness": "log1p(days_idle)",
    "years_idle": "days_idle / 365",
    "age": "log1p(days_known)",
    "frequency": "log(visits)",
    "recent_frequency": "log1p(visits_in_last_year)",
    "visits_missed": "log1p(days_idle * (visits - 1) / (days_known - days_idle + 30))",
}


def churn_risk(lines: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Return the churn probability and actual outcome for each customer known at `cutoff`."""
    visits = dated_customer_lines(lines).select("customer_key", "order_date").distinct()
    dates = [
        subtract_months(cutoff, n * horizon_months)
        for n in range(-1, TRAINING_HORIZONS + 1)
    ]
    snapshot_exprs = [
        _customer_snapshot(as_of, horizon_end)
        for horizon_end, as_of in zip(dates, dates[1:])
    ]
    snapshots = materialize(
        visits.groupBy("customer_key")
        .agg(F.array(*snapshot_exprs).alias("standings"))
        .select("customer_key", F.inline("standings"))
        .filter("visits > 0")
        .withColumns(
            {name: F.expr(expression) for name, expression in FEATURES.items()}
        )
    )
    scored = _fit_and_score(
        training=snapshots.filter(F.col("as_of") < cutoff),
        current=snapshots.filter(F.col("as_of") == cutoff),
    )
    return scored.select("customer_key", "days_idle", "lapsed", "churn_probability")


def _customer_snapshot(as_of: date, horizon_end: date) -> Column:
    """Aggregate a customer's visits up to `as_of`, flagging churn if none follow by `horizon_end`."""
    visit_date = F.col("order_date")
    days_ago = F.when(visit_date <= as_of, F.datediff(F.lit(as_of), visit_date))
    return F.struct(
        F.lit(as_of).alias("as_of"),
        F.min(days_ago).alias("days_idle"),
        F.max(days_ago).alias("days_known"),
        F.count(days_ago).alias("visits"),
        F.count_if(days_ago < 365).alias("visits_in_last_year"),
        (F.count_if((visit_date > as_of) & (visit_date <= horizon_end)) == 0).alias(
            "lapsed"
        ),
    )


def _fit_and_score(training: DataFrame, current: DataFrame) -> DataFrame:
    """Score with logistic regression, or a smoothed base rate if `training` has only one class."""
    num_examples, num_lapsed = training.agg(F.count("*"), F.count_if("lapsed")).first()
    if num_lapsed in (0, num_examples):
        return current.withColumn(
            "churn_probability", F.lit((num_lapsed + 1) / (num_examples + 2))
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4),
    ]
    labelled = training.withColumn("label", F.col("lapsed").cast("double"))
    model = Pipeline(stages=stages).fit(labelled)
    return model.transform(current).withColumn(
        "churn_probability", vector_to_array(F.col("probability"))[1]
    )
