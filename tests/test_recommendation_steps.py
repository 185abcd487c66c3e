"""Tests for the intermediate DataFrames of the recommendation pipeline."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql.types import IntegerType

from reelstage import schemas
from reelstage.models import recommendations
from tests.support import to_multiset, frame


def test_intermediates_use_integer_product_ids_and_omit_per_basket_cluster_columns(
    spark, monkeypatch
):
    written_schemas = []
    original_write = DataFrameWriter.parquet

    def record_schema_and_write(writer, path):
        written_schemas.append(
            {field.name: field.dataType for field in writer._df.schema}
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_schema_and_write)
    codes_by_customer = {1: ["9", "10", "A", "010"], 2: ["z"]}
    invoice_date = datetime(2021, 1, 4)
    price = Decimal(1)
    rows = [
        (str(customer_id), code, "", 1, invoice_date, price, customer_id, "")
        for customer_id, codes in codes_by_customer.items()
        for code in codes
    ]
    predictions = recommendations.recommend_products(
        frame(spark, rows, schemas.PURCHASES)
    ).predictions

    # The four products in the same basket tie, so they are sorted lexicographically by stock code.
    assert sorted(
        map(tuple, predictions["customer_id", "place", "stock_code"].collect())
    ) == [
        (1, 1, "z"),
        (2, 1, "010"),
        (2, 2, "10"),
        (2, 3, "9"),
        (2, 4, "A"),
    ]
    id_columns = ("product", "product_a", "product_b", "own")
    assert {
        schema[name]
        for schema in written_schemas
        for name in id_columns
        if name in schema
    } == {IntegerType()}
    assert not [
        schema for schema in written_schemas if {"basket", "with_1"} <= schema.keys()
    ]


def test_cluster_cooccurrence_counts_other_products_in_each_basket(spark):
    basket_rows = [([0, 1, 2, 3],), ([0, 2],), ([1],), ([4],)]
    baskets_df = spark.createDataFrame(basket_rows, "products array<int>")
    cluster_rows = [(3, 0), (1, 1), (4, 2), (0, 1), (2, 32)]
    clusters_df = spark.createDataFrame(cluster_rows, "product int, taste int")
    cooccurrence = recommendations._compute_cluster_cooccurrence(
        baskets_df, clusters_df
    )
    expected = [
        (0, 333333, 1333333),
        (1, 333333, 333333),
        (2, 1666666, 0),
        (3, 666666, 333333),
    ]
    actual = cooccurrence.frame["product", "with_1", "with_32"]
    assert to_multiset(actual) == to_multiset(
        spark.createDataFrame(expected, actual.schema)
    )
    assert {name: total for name, total in cooccurrence.metrics.items() if total} == {
        "with_1": 2999998,
        "with_32": 1999999,
    }
