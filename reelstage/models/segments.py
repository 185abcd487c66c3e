"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from reelstage.analytics.inputs import get_dated_sales
from reelstage.functions.money import line_amount, money_sum
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure

_RFM_COLUMNS = ["recency_days", "purchase_days", "spend"]


def segment_customers(
    purchases: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's recency, number of purchase days, spend and zero-based ``segment``.

    Features are log-transformed and standardized so that a few very large buyers don't dominate
    the clustering.
    """
    daily_spend = (
        get_dated_sales(purchases)
        .groupBy("customer_id", "day")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    totals = measure(
        daily_spend.groupBy("customer_id").agg(
            unix_date(F.max("day")).alias("last_day"),
            count("*").alias("purchase_days"),
            money_sum("amount").alias("spend"),
        ),
        end=F.max("last_day"),
    )
    recency = lit(totals.metrics["end"] or 0) - col("last_day")
    rfm_df = totals.frame.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )
    if not totals.rows:
        return rfm_df.withColumn("segment", lit(0))

    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    feature_stats = rfm_df.agg(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    scaled_features = array(
        *(_standardize(x, *stats) for x, stats in zip(log_features, feature_stats))
    )
    features_df = rfm_df.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(read_table(spark, data_dir, "user_purchase"))


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > 1e-12 else lit(0.0)
