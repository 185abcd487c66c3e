"""Revenue, top product and returns reports built from the purchase table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    grouping,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from reelstage.functions.money import line_amount, to_money, money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.operators.columns import with_placeholder_row
from reelstage.operators.joins import lookup_join
from reelstage.operators.ordered import as_of_join
from reelstage.sources.datasets import read_table


def rollup_revenue(purchases: DataFrame) -> DataFrame:
    """Roll up sales, returns and exact invoice and customer counts by country and month.

    ``level`` distinguishes subtotals and the grand total from rows with a null country or date.
    """
    quantity = col("quantity")
    # Pre-aggregate by invoice, since the rollup and its two distinct counts expand each row 9x.
    invoices = purchases.groupBy(
        "country",
        trunc(to_date("invoice_date"), "month").alias("invoice_month"),
        "invoice_number",
        "customer_id",
    ).agg(
        F.sum(when(quantity > 0, line_amount())).alias("sales"),
        F.sum(when(quantity < 0, line_amount())).alias("returns"),
    )
    level = when(grouping("country") == 1, "total").when(
        grouping("invoice_month") == 1, "country"
    )
    rollup_input = with_placeholder_row(
        invoices.withColumn("real", lit(True)), real=lit(False)
    )
    rolled_up = rollup_input.rollup("country", "invoice_month").agg(
        level.otherwise("month").alias("level"),
        bool_or("real").alias("real"),
        money_sum("sales").alias("sales_amount"),
        money_sum("returns").alias("returns_amount"),
        count_distinct("invoice_number").alias("invoices"),
        count_distinct("customer_id").alias("customers"),
    )
    return rolled_up.filter("real OR level = 'total'").select(
        "level",
        "country",
        "invoice_month",
        "sales_amount",
        "returns_amount",
        to_money(col("sales_amount") + col("returns_amount")).alias("net_amount"),
        "invoices",
        "customers",
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by country and month."""
    return rollup_revenue(read_table(spark, data_dir, "user_purchase"))


def rank_top_products(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top products by revenue net of returns, breaking ties by stock code."""
    totals = (
        purchases.filter(all_not_null("stock_code", "quantity", "unit_price"))
        .groupBy("country", "stock_code")
        .agg(
            money_sum(line_amount()).alias("net_amount"),
            F.sum("quantity").alias("net_units"),
        )
    )
    # Spark also applies the rank limit map-side, so no task receives all of a country's products.
    rank_window = Window.partitionBy("country").orderBy(
        desc("net_amount"), "stock_code"
    )
    ranked = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select("country", "place", "stock_code", "net_amount", "net_units")


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products in each country."""
    return rank_top_products(read_table(spark, data_dir, "user_purchase"))


def match_returns(purchases: DataFrame) -> DataFrame:
    """As-of join each return line to the customer's latest sale of that product, if any.

    Ties are broken by highest invoice number, then price. One sale may match several returns.
    """
    join_keys = ["customer_id", "stock_code"]
    returns = purchases.filter(col("quantity") < 0).select(
        "invoice_number", *join_keys, "invoice_date", "quantity"
    )
    sales = purchases.filter(col("quantity") > 0).select(
        *join_keys,
        "invoice_date",
        struct("invoice_date", "invoice_number", "unit_price").alias("sale"),
    )
    # Few sales are returned, so semi-join first to reduce the number of rows to sort.
    candidates = lookup_join(
        sales, returns.select(*join_keys).distinct(), join_keys, "semi"
    )
    return as_of_join(returns, candidates, join_keys, "invoice_date", "sale").select(
        *returns.columns,
        col("sale.invoice_number").alias("sale_invoice_number"),
        col("sale.invoice_date").alias("sale_date"),
        col("sale.unit_price").alias("sale_price"),
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns with their matching sales, including unmatched returns."""
    return match_returns(read_table(spark, data_dir, "user_purchase"))
