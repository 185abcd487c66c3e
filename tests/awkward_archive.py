"""A small synthetic archive of edge cases: nulls, duplicates, ties and malformed text.

Each table is skewed: one hot key and one group of duplicates make up a large share of its rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from reelstage.sources.datasets import TABLE_SCHEMAS
from tests.support import arrow_table

TEXTS = [
    None,
    "",
    "   ",
    "good",
    "GOOD film",
    "not good good",
    " good\tgood\n",
    "good. goodness very  great",
    "so\x0bGood\fthe\rend",
    'a "good", C:\\films\\ b\r\nSuperb',
    "good<br /> the, don’t don't",
    "good\u00a0one ÉTÉ 🎬 good\u2003",
    "dull and far too long",
]

DOCUMENTS = [
    None,
    "",
    "upstream timed out",
    "<r><log><device>A</device></log></r>junk",
    "<r><log><device>A</device></log></r><r/>",
    "<r><log><device>A</Device></log></r>",
    "<r>R & D<log/></r>",
    "<r><log><device>A",
    "<r><log/></r>",
    "<log><device>root</device></log>",
    "<r><log><Device>case</Device><os> padded </os><trace>a<b/>c</trace></log></r>",
    "<r><log><device/><device>second</device><logDate>4-5-2021</logDate></log></r>",
    "<r><log/><log><device id='1'>A&amp;B<![CDATA[<c>]]>&#65;</device></log></r>\n",
    '<?xml version="1.0"?><r><!-- <os>no</os> --><log><os>O<!-- c -->S</os></log></r>',
    "<r><log><session/><session><channel>late</channel></session>"
    "<logDate>02-30-2021</logDate></log></r>",
    "<r><log><proxy><ipAddress>192.0.2.9</ipAddress></proxy>"
    "<logDate>12-31-2099</logDate></log></r>",
]

REVIEW_LINES = {
    "usual.csv": [
        "cid,review_str,id_review",
        '1,"a, \\"b\\" \\\\ \\n",10',
        "",
        "  ",
        '2,"unclosed,11',
        '3,str"ay,12',
        '4,"dou""bled",13',
        ',"",',
        "5",
        "6, padded ,14,extra",
    ],
    "shuffled.csv": ['"id_review",cid,cid,text', "20,first,second,words"],
    "broken_header.csv": ['cid,"review_str', "7,words"],
    "header_only.csv": ["cid,review_str,id_review"],
}

_HEADER = "a,b,c,d,e,f,CustomerID,h"
PURCHASE_LINES = {
    "usual.csv": [
        "",
        _HEADER,
        '1,A,"two',
        "",
        'lines ""here""",2,NA,"N/A",7.0,X',
        "",
        '2,B,"',
        '",1,,,8,"',
        '"',
        '3,5" disc,back\\slash',
        " ",
        '""',
    ],
    "wrong_header.csv": ["a,b,c,d,e,f,Customer ID,h", "1,2,3,4,5,6,7,8"],
    "too_long.csv": [_HEADER, "1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7,8,"],
    "unclosed.csv": [_HEADER, '1,2,"open', "1,2,3,4,5,6,7,8"],
    "stray.csv": [_HEADER, '1,"closed"text,3'],
    "quoted_header.csv": ['a,"b', 'b",c,d,e,f,"CustomerID",h', "1,2"],
}

_VALID_VALUES = [
    ["1001", "1002", "R1003", "1004" + " " * 9, "NA", None],
    ["A", "B", "007", "a", ""],
    ['mug, "large"\nblue', " pad ", "N/A", "None", "back\\"],
    ["1", " +2 ", "-3", "0", "nan", "-2147483648"],
    ["2021-03-14 02:30:00", " 1/2/2022 3:04 ", "12/31/2021 23:59", "NULL"],
    ["2.5555", "-2.5555", ".5", "7.", " 99999.9994", "1e2", "#N/A"],
    ["1", "1.0", " 2.9 ", "-0.9", "+3", "2147483647.9", "NaN", "", None],
    ["X", "X" * 20 + "   ", "Côte", "null"],
]
_INVALID_VALUES = [
    "x" * 11,
    "y" * 21,
    "z" * 1001,
    "6.0",
    "2/30/2022 1:00",
    "99999.9995",
    "2147483648",
    "w" * 21,
]


def write(output_dir: Path) -> str:
    rng = random.Random(5)
    tables = {
        "movie_reviews": _generate_reviews(rng),
        "log_reviews": _generate_logs(rng),
        "purchase_raw": _generate_raw_purchases(rng),
        "user_purchase": _generate_purchases(rng),
        "review_labels": [
            (_generate_review_id(rng), rng.choice([0, 1, 1, 1, 2, None]))
            for _ in range(120)
        ],
        "review_csv_lines": _generate_file_lines(REVIEW_LINES, rng),
        "purchase_csv_lines": _generate_file_lines(PURCHASE_LINES, rng),
    }
    tables["review_torn_lines"] = list(tables["review_csv_lines"])
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_archive(output_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(arrow_table([], schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_review_id(rng: random.Random) -> str | None:
    return rng.choice(
        [None, "", "01", " 1", "1", "1", "1"] + [str(rng.randrange(130))] * 14
    )


def _generate_delivery(rng: random.Random, file_prefix: str) -> tuple[str, datetime]:
    week = rng.choice([0, 1, 2, 18, 19, 20, 38, 39, 40])
    arrived_at = datetime(2021, 1, 3, 2, 30) + timedelta(
        weeks=week, seconds=rng.choice([0, 0, 0, 1])
    )
    return f"{file_prefix} {week}+%.csv", arrived_at


def _generate_reviews(rng: random.Random) -> list[tuple]:
    customer_ids = [
        None,
        "",
        "guest",
        "01",
        "1.0",
        "1",
        "1",
        "1",
        "1",
        *map(str, range(2, 14)),
    ]
    rows = [
        (
            _generate_review_id(rng),
            rng.choice(customer_ids),
            rng.choice(TEXTS),
            *_generate_delivery(rng, "reviews"),
        )
        for _ in range(300)
    ]
    return rows + [("1", "1", "good", *rows[0][3:])] * 60


def _generate_logs(rng: random.Random) -> list[tuple]:
    def generate_log_xml() -> str:
        log_date = datetime(2021, 3, 1) + timedelta(
            days=rng.choice([0, 0, 0, 1, 6, 7, 30, 31, 200])
        )
        suffix = rng.randrange(150)
        # Use the fictional 555 prefix to avoid real phone numbers.
        phone = rng.choice(
            [f"555-{suffix:04}", f"(555) {suffix:04}", "000-000", "withheld", ""]
        )
        return (
            f"<r><log><logDate>{log_date:%m-%d-%Y}</logDate><device>{rng.choice(['TV', 'TV', 'tv', ''])}"
            f"</device><location>{rng.choice(['A &amp; B', 'Lörr', ''])}</location>"
            f"{rng.choice(['<os>X</os>', '<os/>'])}<ipAddress>192.0.2.{rng.choice([1, 1, 2])}"
            f"</ipAddress><phoneNumber>{phone}</phoneNumber></log></r>"
        )

    rows = [
        (_generate_review_id(rng), generate_log_xml(), *_generate_delivery(rng, "logs"))
        for _ in range(300)
    ]
    edge_case_rows = [
        (
            _generate_review_id(rng),
            document,
            f"odd {i % 12}.csv",
            _generate_delivery(rng, "logs")[1],
        )
        for i, document in enumerate(DOCUMENTS * 2)
    ]
    return rows + edge_case_rows + [("1", *rows[0][1:])] * 60


def _generate_raw_purchases(rng: random.Random) -> list[tuple]:
    def add_file_metadata(file_name: str, day_offset: int, rows: list) -> list[tuple]:
        return [
            (*row, file_name, datetime(2022, 1, 1) + timedelta(days=day_offset))
            for row in rows
        ]

    def generate_valid_rows(count: int) -> list[list]:
        return [[rng.choice(values) for values in _VALID_VALUES] for _ in range(count)]

    initial_rows = generate_valid_rows(60)
    base_row = ["1001", "A", "d", "1", "1/2/2022 3:04", "1", "1", "X"]
    invalid_rows = [
        base_row[:i] + [value] + base_row[i + 1 :]
        for i, value in enumerate(_INVALID_VALUES)
    ]
    return [
        *add_file_metadata("first.csv", 1, initial_rows),
        *add_file_metadata("again.csv", 70, initial_rows),
        *add_file_metadata("one more.csv", 70, initial_rows + initial_rows[:1]),
        *add_file_metadata("copies.csv", 40, [base_row] * 80 + generate_valid_rows(20)),
        *add_file_metadata("spread.csv", 2, generate_valid_rows(10)),
        *add_file_metadata("spread.csv", 80, generate_valid_rows(10)),
        *add_file_metadata(
            "bad.csv", 5, generate_valid_rows(10) + invalid_rows + [_INVALID_VALUES]
        ),
        *add_file_metadata(
            "bad without customer.csv", 6, [_INVALID_VALUES[:6] + ["NA", "X"]]
        ),
        *add_file_metadata("", 8, [base_row, invalid_rows[0]]),
        *add_file_metadata("_a/b=c.csv", 8, [base_row]),
        *add_file_metadata("null a.csv", 7, [[None, "A", *base_row[2:]]]),
        *add_file_metadata("null b.csv", 7, [["A", None, *base_row[2:]]]),
    ]


def _generate_purchases(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def generate_line_item(
        invoice_number: str, customer_id: int, invoice_date: datetime, stock_code: str
    ) -> tuple:
        quantity = rng.choice([1, 1, 2, 5, 0, -1])
        price = Decimal(
            rng.choice(["1.5", "1.5", "2", "15", "15.001", "0.149", "0", "-1"])
        )
        values = (
            invoice_number,
            stock_code,
            "d",
            quantity,
            invoice_date,
            price,
            customer_id,
            rng.choice(["X", "X", "x", "Y "]),
        )
        return tuple(map(maybe_null, values))

    rows = []
    for invoice_number in range(1001, 1121):
        invoice_date = datetime(2021, 3, 14, 2, 30) + timedelta(
            days=rng.choice([-44, -43, -13, -12, 17, 18, 220])
        )
        customer_id = rng.choice([1] * 8 + list(range(-1, 18)))
        line_count = 45 if invoice_number < 1007 else rng.randrange(1, 6)
        stock_codes = [
            "A",
            "A",
            "B",
            "007",
            "a",
            *(f"P{n}" for n in range(60 if line_count > 5 else 6)),
        ]
        rows += [
            generate_line_item(
                str(invoice_number), customer_id, invoice_date, rng.choice(stock_codes)
            )
            for _ in range(line_count)
        ]
    duplicate_row = (
        "R1001",
        "A",
        "d",
        -1,
        datetime(2021, 4, 1),
        Decimal("1.5"),
        1,
        "X",
    )
    return (
        rows
        + [duplicate_row] * 150
        + [(None,) * 8] * 2
        + [("9", "alone", "", 1, *duplicate_row[4:])]
    )


def _generate_file_lines(
    files: dict[str, list[str]], rng: random.Random
) -> list[tuple]:
    """Assign non-contiguous line numbers so that each file spans read block boundaries."""
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in zip(
            sorted(rng.sample(range(300_000), len(lines))), lines
        )
    ]
