"""Compare estimates with exact results on the archive and on inputs exceeding sketch capacity."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, when

from reelstage import schemas
from reelstage.analytics import estimates
from reelstage.functions.stop_words import ENGLISH_STOP_WORDS
from reelstage.functions.text import WHITE_SPACE
from reelstage.plans.logs import parse_logs
from reelstage.sources.datasets import read_table


@pytest.fixture(params=["archive", "awkward", "generated"])
def table(request, spark):
    """Return a function that reads an archive table or generates a high-cardinality one."""
    if request.param != "generated":
        return lambda name: read_table(
            spark, request.getfixturevalue(request.param), name
        )
    row_id = col("id")
    log_template = (
        "<r><log><logDate>0%d-01-2021</logDate><ipAddress>a%d</ipAddress></log></r>"
    )
    review_text = format_string(
        "rare%d a%d b%d c%d", row_id, row_id % 7, row_id % 200, row_id % 600
    )
    columns = {
        "id_review": row_id.cast("string"),
        "log": format_string(log_template, row_id % 3 + 1, row_id % 70_001),
        "review_str": review_text,
        "invoice_number": row_id.cast("string"),
        "quantity": (pmod(F.hash(row_id), lit(5000)) + 1),
        "unit_price": ((row_id % 97) / 8).cast(schemas.PRICE),
        "country": when(row_id % 3 > 0, "X"),
    }
    return lambda name: spark.range(0, 150_000, numPartitions=3).withColumns(columns)


def test_distinct_ip_estimates_are_within_tolerance(table):
    logs_df = table("log_reviews")
    ips_by_group = defaultdict(list)
    for location, day, ip in (
        parse_logs(logs_df).select("location", "log_date", "ip").collect()
    ):
        if day and ip:
            ips_by_group[location, day.replace(day=1)].append(ip)
            ips_by_group[location, None].append(ip)
    actual = estimates.estimate_distinct_ips(logs_df).collect()
    assert Counter(row[:2] for row in actual) == Counter(ips_by_group.keys())
    for location, month, row_count, distinct_ips in actual:
        assert row_count == len(ips_by_group[location, month])
        assert distinct_ips == pytest.approx(
            len(set(ips_by_group[location, month])), rel=0.05, abs=2
        )


def test_invoice_quantile_estimates_are_within_tolerance(table):
    purchases_df = table("user_purchase")
    invoice_totals = defaultdict(Counter)
    for country, invoice, quantity, price in purchases_df[
        "country", "invoice_number", "quantity", "unit_price"
    ].collect():
        if invoice is not None and price is not None and (quantity or 0) > 0:
            invoice_totals[country][invoice] += quantity * price
    actual = estimates.estimate_invoice_quantiles(purchases_df).collect()
    assert Counter(row.country for row in actual) == Counter(invoice_totals.keys())
    for country, n, *quantiles in actual:
        totals = sorted(invoice_totals[country].values())
        assert n == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_frequent_word_estimates_are_within_tolerance(table):
    reviews_df = table("movie_reviews")
    stop_words = {"", *ENGLISH_STOP_WORDS}
    counts = Counter(
        word
        for (text,) in reviews_df.select("review_str").dropna().collect()
        for word in re.split(f"[{WHITE_SPACE}]", text.lower())
        if word not in stop_words
    )
    total = counts.total()
    actual = estimates.estimate_frequent_words(reviews_df).collect()
    assert {row.word for row in actual} >= {
        word for word, n in counts.items() if n >= 0.001 * total
    }
    for word, occurrences, total_tokens in actual:
        assert total_tokens == total and counts[word] >= 0.0005 * total
        assert abs(occurrences - counts[word]) <= 0.0005 * total
