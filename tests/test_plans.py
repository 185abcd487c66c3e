"""Tests for physical plans: column pruning, predicate pushdown, shuffles and codegen size."""

import re

import pytest

from reelstage.analytics import estimates, sales
from reelstage.analytics.inputs import read_reviews_with_logs
from reelstage.plans import log_fields, purchase_steps, review_text
from reelstage.plans.purchases import validate_purchases
from reelstage.quality import logs
from reelstage.sources.datasets import read_table
from tests.support import physical_plan

# Methods above this bytecode size are not JIT-compiled by the JVM and run several times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def session(spark):
    """Return a session whose plans are final before execution (no AQE) and print untruncated."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_row_level_transforms_do_not_shuffle(session, archive):
    sentiment_plan = physical_plan(review_text.review_sentiment(session, archive))
    purchases_plan = physical_plan(
        validate_purchases(read_table(session, archive, "purchase_raw"))
    )
    logs_plan = physical_plan(log_fields.review_logs(session, archive))
    assert not any(
        "Exchange" in plan for plan in (sentiment_plan, purchases_plan, logs_plan)
    )
    assert (
        "Python" not in sentiment_plan + purchases_plan
        and "BatchEvalPython" not in logs_plan
    )


def test_review_log_join_shuffles_each_side_once(session, archive):
    assert (
        physical_plan(read_reviews_with_logs(session, archive)).count("Exchange") == 2
    )


def test_scans_prune_columns_and_push_down_filters(session, archive):
    reconciliation_plan = physical_plan(
        logs.review_log_reconciliation(session, archive)
    )
    assert (
        re.findall("ReadSchema: (.*)", reconciliation_plan)
        == ["struct<id_review:string>"] * 2
    )
    top_products_plan = physical_plan(sales.top_products_by_country(session, archive))
    assert (
        "detail" not in top_products_plan
        and "IsNotNull(stock_code)" in top_products_plan
    )
    assert re.search("WindowGroupLimit .* Partial", top_products_plan)


@pytest.mark.parametrize(
    "query",
    [
        logs.log_arrival_delay,
        estimates.approx_distinct_addresses,
        purchase_steps.typed_purchases,
    ],
    ids=lambda query: query.__name__,
)
def test_generated_methods_stay_below_jit_limit(session, archive, query, capsys):
    query(session, archive).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
