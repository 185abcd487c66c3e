"""Profiling of the raw purchase feed and outlier detection on the loaded table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from reelstage.functions import values
from reelstage.functions.money import money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.operators.cleaning import infer_types, missing_to_null
from reelstage.operators.columns import with_placeholder_row
from reelstage.operators.joins import lookup_join
from reelstage.operators.ordered import exact_quantiles
from reelstage.plans.purchases import build_purchase_converters
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.datasets import read_table


def purchase_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each source file from all of its values."""
    raw_df = read_table(spark, data_dir, "purchase_raw")
    return infer_types(raw_df, PURCHASE_COLUMNS, by=["source_file"])


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the missing, distinct and invalid value counts and the maximum length per column.

    Values are pre-aggregated, so each distinct string is converted only once.
    """
    column_name = col("column_name")
    raw_value = col("text")
    count = col("count")
    padded_df = with_placeholder_row(
        raw_df.select(*PURCHASE_COLUMNS, lit(1).alias("count")), count=lit(0)
    )
    counts_df = (
        padded_df.unpivot(["count"], PURCHASE_COLUMNS, "column_name", "text")
        .groupBy(column_name, raw_value)
        .agg(F.sum(count).alias("count"))
        .withColumn("text", values.null_if_missing(raw_value))
    )
    is_invalid = coalesce(
        *(
            when(column_name == column, convert(raw_value).isNull())
            for column, convert in build_purchase_converters().items()
        )
    )
    return counts_df.groupBy(column_name).agg(
        F.sum(when(raw_value.isNull(), count).otherwise(0)).alias("missing_count"),
        F.count(raw_value).alias("distinct_count"),
        F.max(length(raw_value)).alias("max_length"),
        F.sum(when(raw_value.isNotNull() & is_invalid, count).otherwise(0)).alias(
            "misfit_count"
        ),
    )


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw purchase columns, including rows without a customer."""
    return profile_columns(read_table(spark, data_dir, "purchase_raw"))


def summarize_dropped_amounts(raw_df: DataFrame) -> DataFrame:
    """Return line counts and amounts per country, overall and for lines without a customer.

    A line with an invalid quantity or price has a null amount.
    """
    cleaned_df = missing_to_null(raw_df, ["country", "customer_id"])
    lines_df = cleaned_df.select(
        "country",
        col("customer_id").isNull().alias("dropped"),
        (
            values.to_integer(col("quantity")) * values.to_decimal(col("unit_price"))
        ).alias("amount"),
    )
    return lines_df.groupBy("country").agg(
        F.count("*").alias("line_count"),
        money_sum("amount").alias("total_amount"),
        count_if("dropped").alias("dropped_lines"),
        money_sum(when(col("dropped"), col("amount"))).alias("dropped_amount"),
    )


def dropped_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of lines the load drops because the customer id is missing."""
    return summarize_dropped_amounts(read_table(spark, data_dir, "purchase_raw"))


def find_price_outliers(
    purchases_df: DataFrame, factor: int = 10, min_samples: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median.

    The median uses only positive prices; products with fewer than ``min_samples`` are skipped.
    """
    price = col("unit_price")
    median = col("median_price")
    lines_df = purchases_df.select("invoice_number", "stock_code", price).filter(
        all_not_null("stock_code", "unit_price")
    )
    medians_df = exact_quantiles(
        lines_df.filter(price > 0),
        ["stock_code"],
        "unit_price",
        {"median_price": Fraction(1, 2)},
    )
    eligible_medians_df = medians_df.filter(col("n") >= min_samples).drop("n")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(lines_df, eligible_medians_df, ["stock_code"], "inner")
        .select(
            "invoice_number", "stock_code", price, median, direction.alias("direction")
        )
        .filter(all_not_null("direction"))
    )


def purchase_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers in the purchase table, such as those from a misplaced decimal point."""
    return find_price_outliers(read_table(spark, data_dir, "user_purchase"))
