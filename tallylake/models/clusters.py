"""K-means customer clustering, as a counterpart to the rule-based segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.sources.files import materialize

# Log-transform long-tailed counts and amounts so a few large accounts don't dominate the clusters.
RFM_FEATURES = {
    "recency": "double(days_since_last_purchase)",
    "frequency": "log1p(total_orders)",
    "money": "log1p(greatest(lifetime_value, 0))",
}


def customer_clusters(
    customers: DataFrame, num_clusters: int = 9, seed: int = 1
) -> DataFrame:
    """Return the segment and an RFM-based `cluster_id` for each customer with a purchase date."""
    features = materialize(
        customers.filter(
            "customer_key IS NOT NULL AND last_purchase_date IS NOT NULL"
        ).selectExpr(
            "customer_key",
            "customer_segment",
            *(f"{expression} AS {name}" for name, expression in RFM_FEATURES.items()),
        )
    )
    if features.isEmpty():
        return features.select(
            "customer_key", "customer_segment", F.lit(0).alias("cluster_id")
        )
    stages = [
        VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select(
        "customer_key", "customer_segment", "cluster_id"
    )
