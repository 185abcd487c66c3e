"""Synthetic CSV input files, some intentionally malformed, and their expected output rows."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import write_csv_file

REVIEW_FILE = [
    ["review_str", "id_review", "stars", "cid"],
    ['A "GOOD",\nreally good film', "01", "5", " 7"],
    ["good.", "2", "1", ""],
    ["good.", "2", "1", ""],
    ["", "", "", "9"],
]
EXPECTED_LABELS = [(" 7", "01", 1), (None, "2", 0), (None, "2", 0), ("9", None, 0)]

DOCUMENT = (
    "<r>\n<log><logDate>04-25-2021</logDate><device>TV</device><location>A &amp; B</location>"
    '<os v="1"> X </os><ipAddress>192.0.2.1</ipAddress>'
    "<phoneNumber>555-0100</phoneNumber></log></r>"
)
LOG_FILES = {
    "good.csv": [["log", "id_review"], [DOCUMENT, " 1"], ["<r/>", ""]],
    "cut.csv": [["id_review", "log"], ["2", DOCUMENT], ["3", DOCUMENT[:-1]]],
    "null.csv": [["id_review", "log"], ["4", ""]],
}
EXPECTED_LOGS = [
    (" 1", date(2021, 4, 25), "TV", "A & B", " X ", "192.0.2.1", "555-0100"),
    (None,) * 7,
]

HEADER = ["Invoice", "Code", "Detail", "Qty", "Date", "Price", "CustomerID", "Country"]
LINE = [
    "1",
    "A",
    'mug, "big"\nblue',
    "-2",
    "3/14/2021 2:30",
    "2.5555",
    "17850.9",
    "N/A",
]
PURCHASE_FILES = {
    "good.csv": [
        HEADER,
        LINE,
        LINE,
        ["x" * 11, "A", "", "six", "never", "free", "NA", ""],
    ],
    "misfit.csv": [HEADER, LINE, [*LINE[:5], "99999.9995", *LINE[6:]]],
    "long.csv": [HEADER, LINE, [*LINE, "surplus"]],
}
LOADED_ROW = (
    "1",
    "A",
    'mug, "big"\nblue',
    -2,
    datetime(2021, 3, 14, 2, 30),
    Decimal("2.556"),
    17850,
    None,
)
EXPORTED_ROW = (17850, -2, Decimal("2.556"))


def write_input_files(input_dir, files) -> str:
    for filename, rows in files.items():
        write_csv_file(input_dir / filename, rows)
    return str(input_dir)
