"""Report tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reelstage.analytics.accounts import linked_accounts
from reelstage.analytics.sales import revenue_rollup
from reelstage.analytics.sentiment import spend_around_review
from reelstage.analytics.warehouse import customer_device_history
from reelstage.quality.purchases import purchase_price_outliers
from reelstage.sources.datasets import TABLE_SCHEMAS
from tests.support import to_multiset

DAY = datetime(2021, 6, 15)
DELIVERY_METADATA = {"source_file": "week.csv", "arrived_at": DAY}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return to_multiset(query(spark, str(tmp_path)))

    return run_report


def make_purchase_line(price, quantity=1, **columns) -> dict:
    return {"unit_price": price and Decimal(price), "quantity": quantity, **columns}


def make_review(id_review, cid, text="dull") -> dict:
    return {"id_review": id_review, "cid": cid, "review_str": text, **DELIVERY_METADATA}


def log(id_review, **fields) -> dict:
    elements = "".join(f"<{name}>{text}</{name}>" for name, text in fields.items())
    return {
        "id_review": id_review,
        "log": f"<r><log>{elements}</log></r>",
        **DELIVERY_METADATA,
    }


def test_revenue_rollup_distinguishes_null_groups_from_subtotals(report):
    june = datetime(2021, 6, 30, 23, 59)
    july = datetime(2021, 7, 1)
    sale = make_purchase_line(
        "1.5", 2, invoice_number="1", customer_id=7, country="X", invoice_date=june
    )
    lines = [
        sale,
        sale,
        make_purchase_line(
            "1.5",
            -1,
            invoice_number="R1",
            customer_id=7,
            country="X",
            invoice_date=july,
        ),
        make_purchase_line(None, 5, invoice_number="1", country="X"),
        make_purchase_line("4", customer_id=8, invoice_date=june),
    ]
    assert report(revenue_rollup, user_purchase=lines) == to_multiset(
        [
            ("month", "X", date(2021, 6, 1), 6, 0, 6, 1, 1),
            ("month", "X", date(2021, 7, 1), 0, -1.5, -1.5, 1, 1),
            ("month", "X", None, 0, 0, 0, 1, 0),
            ("month", None, date(2021, 6, 1), 4, 0, 4, 0, 1),
            ("country", "X", None, 6, -1.5, 4.5, 2, 1),
            ("country", None, None, 4, 0, 4, 0, 1),
            ("total", None, None, 10, -1.5, 8.5, 2, 2),
        ]
    )


def test_spend_window_spans_thirty_calendar_days_each_side_excluding_review_date(
    report,
):
    prices_by_offset = {
        -31: "1",
        -30: "2",
        -1: "4",
        0: "8",
        1: "16",
        30: "32",
        31: "64",
    }
    lines = [
        make_purchase_line(
            price,
            customer_id=7,
            invoice_date=DAY + timedelta(days, hours=23, minutes=59),
        )
        for days, price in prices_by_offset.items()
    ]
    actual = report(
        spend_around_review,
        user_purchase=[*lines, make_purchase_line("128", customer_id=7)],
        movie_reviews=[
            make_review("1", "7"),
            make_review("1", "7", "good"),
            make_review("2", "07"),
        ]
        + [make_review("3", ""), make_review("4", "7")],
        log_reviews=[
            *(log(n, logDate="06-15-2021") for n in "123"),
            log("4", logDate="6-15-21"),
        ],
    )
    assert actual == to_multiset(
        [("1", "7", DAY.date(), 1, 6, 48), ("2", "07", DAY.date(), 0, 0, 0)]
    )


def test_device_history_breaks_ties_by_lexicographic_max_id_and_allows_recurring_devices(
    report,
):
    logs = [
        log("10", logDate="06-01-2021", device="Phone"),
        log("9", logDate="06-01-2021", device="TV"),
        log("11", logDate="06-02-2021", device="TV"),
        log("12", logDate="06-03-2021", device="TV", os="X"),
        log("13", logDate="06-04-2021", os="Y"),
        log("14", logDate="06-05-2021", device="TV"),
    ]
    reviews = [make_review(entry["id_review"], "7") for entry in logs]
    june_1, june_3, june_5 = (date(2021, 6, day) for day in (1, 3, 5))
    assert report(
        customer_device_history, movie_reviews=reviews, log_reviews=logs
    ) == to_multiset(
        [
            ("7", june_1, june_3, "TV", None),
            ("7", june_3, june_5, "TV", "X"),
            ("7", june_5, None, "TV", None),
        ]
    )


def test_accounts_link_transitively_and_ignore_placeholder_phone_numbers(report):
    account_phones = [
        ("9", "555-0100"),
        ("10", "(555) 0100"),
        ("10", "555 0101"),
        ("8", "5550101"),
    ]
    account_phones += [
        ("1", "000-0000"),
        ("2", "000-0000"),
        ("3", "unknown"),
        ("", "555-0100"),
    ]
    actual = report(
        linked_accounts,
        movie_reviews=[
            make_review(str(n), cid) for n, (cid, _) in enumerate(account_phones)
        ]
        * 2,
        log_reviews=[
            log(str(n), phoneNumber=phone)
            for n, (_, phone) in enumerate(account_phones)
        ],
    )
    linked = [(cid, "10", 3) for cid in ("8", "9", "10")]
    unlinked = [(n, n, 1) for n in "123"]
    assert actual == to_multiset(linked + unlinked)


def test_price_outliers_differ_from_lower_median_by_more_than_tenfold(report):
    prices_by_code = {
        "A": ["0.999", "1", "10", "20", "100", "100.001", "0", "0", None],
        "too few": ["1", "1", "1", "500", "0"],
    }
    lines = [
        make_purchase_line(price, stock_code=code)
        for code, prices in prices_by_code.items()
        for price in prices
    ]
    outliers = [("0.999", "low"), ("0", "low"), ("0", "low"), ("100.001", "high")]
    assert report(purchase_price_outliers, user_purchase=lines) == to_multiset(
        (None, "A", Decimal(price), 10, direction) for price, direction in outliers
    )
