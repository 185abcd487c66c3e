"""End-to-end ingestion tests for raw purchase files. All are synthetic, many deliberately malformed."""

from decimal import Decimal

import pytest

from reelstage import schemas
from reelstage.plans import purchases
from reelstage.plans.purchase_intake import UPLOAD_REPORT, ingest_uploads
from reelstage.sources.catalog import CatalogTable, trial_table
from reelstage.sources.versioned import TableFolder
from tests.sample_files import HEADER
from tests.support import to_multiset

TOP = ",".join(HEADER)
LINE = '1,A,"two\nlines",2,,1.5,7,X'
VALID_CSV = f"{TOP}\n{LINE}\n{LINE}\n1,A,no customer,2,,1.5,,X\n"
LOADED = ("loaded", 1, 2, Decimal(6), None)
NOTHING = (0, 0, Decimal(0))
UPLOADS = {
    "lf": (VALID_CSV, LOADED),
    "cr": (VALID_CSV.replace("\n", "\r"), LOADED),
    "crlf": (VALID_CSV.replace("\n", "\r\n"), LOADED),
    "bom": (f"\ufeff{VALID_CSV}", LOADED),
    "header only": (TOP, ("loaded", *NOTHING, None)),
    "headerless": (f"{LINE}\n{LINE}\n", ("header", *NOTHING, "wrong header")),
    "renamed": (
        VALID_CSV.replace("CustomerID", "Buyer") + '"',
        ("header", *NOTHING, "wrong header"),
    ),
    "empty": ("", ("header", *NOTHING, "empty file")),
    "open quote": (f'{VALID_CSV}1,"A', ("syntax", *NOTHING, "broken quoting")),
    "wide": (
        f"{TOP}\n1,A,,two,,1,7,X\n{LINE},9",
        ("syntax", *NOTHING, "too many fields"),
    ),
    "misfit": (
        f"{VALID_CSV}1,A,,two,,1,7,X",
        ("value", *NOTHING, "misfit in quantity"),
    ),
}
EXPECTED_DETAILS = {("two\nlines",): 4, ("two\rlines",): 2, ("two\r\nlines",): 2}


@pytest.fixture
def uploads(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    for name, (text, _) in UPLOADS.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


@pytest.fixture
def table(spark):
    with trial_table(spark, schemas.PURCHASE_TABLE) as table:
        yield table


def test_ingestion_reports_every_file_with_its_first_error(
    spark, uploads, table, tmp_path
):
    export_path = str(tmp_path / "export")
    report_path = str(tmp_path / "report")
    ingest_uploads(spark, uploads, table, export_path, report_path=report_path)
    report = TableFolder(spark, report_path).read(UPLOAD_REPORT)
    assert to_multiset(report) == to_multiset(
        (name, *outcome) for name, (_, outcome) in UPLOADS.items()
    )
    assert to_multiset(table.read().select("detail")) == EXPECTED_DETAILS
    assert to_multiset(purchases.read_export(spark, export_path)) == {
        (7, 2, Decimal("1.5")): 8
    }


def test_purchase_job_fully_loads_or_rejects_same_files_as_ingestion(
    spark, uploads, table
):
    report = purchases.load_purchase_files(spark, uploads, table)
    assert to_multiset(
        report.select("source_file", "status", "rows_added")
    ) == to_multiset(
        (name, "done" if outcome[0] == "loaded" else "refused", outcome[2])
        for name, (_, outcome) in UPLOADS.items()
    )
    assert to_multiset(table.read().select("detail")) == EXPECTED_DETAILS


def test_row_count_mismatch_prevents_export(
    spark, uploads, table, tmp_path, monkeypatch
):
    original_append = CatalogTable.append
    monkeypatch.setattr(
        CatalogTable, "append", lambda self, df: original_append(self, df.limit(7))
    )
    with pytest.raises(
        RuntimeError, match="8 rows are reported as loaded, but the table gained 7"
    ):
        ingest_uploads(
            spark, uploads, table, str(tmp_path / "out"), report_path=tmp_path / "r"
        )
    assert not (tmp_path / "out").exists()
