"""Tests that reports on an empty archive return empty results instead of failing."""

import pytest

from reelstage.reports import REPORTS
from tests import awkward_archive
from tests.support import Prefetched

# Reports that return a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "keyword_rule_accuracy": 1,
    "revenue_rollup": 1,
    "purchase_column_profile": 8,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_archive = awkward_archive.write_empty_archive(
        tmp_path_factory.mktemp("empty")
    )
    with Prefetched(
        request, lambda name: REPORTS[name](spark, empty_archive).collect()
    ) as prefetched:
        yield prefetched


@pytest.mark.parametrize("name", REPORTS)
def test_report_row_count_on_empty_archive(results, name):
    assert len(results.get(name=name)) == FIXED_ROW_COUNTS.get(name, 0)
