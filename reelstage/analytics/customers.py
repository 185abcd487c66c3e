"""Customer analytics: RFM scores, cohort retention and running spend."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    months_between,
    to_date,
    trunc,
    unix_date,
)

from reelstage import schemas
from reelstage.analytics.inputs import get_dated_sales
from reelstage.functions.money import line_amount, to_money, money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.operators.ordered import exact_quantiles, with_running_aggregates
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure

_QUINTILES = {f"fifth_{k}": Fraction(k, 5) for k in range(1, 5)}


def compute_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value, with quintile scores (1-5).

    A score is ``1 + floor(5w/n)``, where ``w`` of the ``n`` customers are strictly worse. This
    equals 1 plus the number of exact quintile cutoffs the value exceeds, so no global ranking is
    needed.
    """
    invoices = (
        get_dated_sales(purchases)
        .groupBy("customer_id", "invoice_number")
        .agg(F.max("day").alias("day"), F.sum(line_amount()).alias("amount"))
    )
    customers = measure(
        invoices.groupBy("customer_id").agg(
            unix_date(F.max("day")).alias("last_day"),
            count("invoice_number").alias("frequency"),
            money_sum("amount").alias("monetary"),
        ),
        end=F.max("last_day"),
    )
    rfm_cols = ["last_day", "frequency", "monetary"]
    rfm_values = customers.frame.select(
        *(col(name).cast(schemas.MONEY) for name in rfm_cols)
    )
    quintiles = exact_quantiles(
        rfm_values.unpivot([], rfm_cols, "measure", "value"),
        ["measure"],
        "value",
        _QUINTILES,
    )
    cutoffs = {
        row.measure: [row[name] for name in _QUINTILES] for row in quintiles.collect()
    }

    def score_by_quintile(name: str) -> Column:
        return sum(
            ((col(name) > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            lit(1),
        )

    return customers.frame.select(
        "customer_id",
        (lit(customers.metrics["end"] or 0) - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        score_by_quintile("last_day").alias("r_score"),
        score_by_quintile("frequency").alias("f_score"),
        score_by_quintile("monetary").alias("m_score"),
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's recency, frequency and monetary (RFM) scores."""
    return compute_rfm_scores(read_table(spark, data_dir, "user_purchase"))


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    customer_months = (
        get_dated_sales(purchases)
        .select("customer_id", trunc("day", "month").alias("month"))
        .distinct()
    )
    # Partitions of both windows have at most one row per month, which bounds their size.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    active_counts = (
        customer_months.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention by cohort."""
    return compute_cohort_retention(read_table(spark, data_dir, "user_purchase"))


def compute_running_spend(purchases: DataFrame) -> DataFrame:
    """Compute each invoice's amount, customer running total and days since the previous invoice."""
    invoices = (
        purchases.filter(all_not_null("customer_id", "invoice_number", "invoice_date"))
        .groupBy("customer_id", "invoice_number")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            coalesce(F.sum(line_amount()), lit(0)).alias("amount"),
        )
    )
    running_totals = with_running_aggregates(
        invoices,
        ["customer_id"],
        ["invoice_date", "invoice_number"],
        sum_before={"earlier": lit(1), "spent": col("amount")},
        max_before={"previous": to_date("invoice_date")},
    )
    return running_totals.select(
        "customer_id",
        "invoice_number",
        "invoice_date",
        to_money("amount").alias("amount"),
        (col("earlier") + 1).alias("invoice_index"),
        to_money(col("spent") + col("amount")).alias("running_amount"),
        datediff(to_date("invoice_date"), "previous").alias("days_since_previous"),
    )


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's invoice sequence with cumulative spend."""
    return compute_running_spend(read_table(spark, data_dir, "user_purchase"))
