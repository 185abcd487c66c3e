"""Tests for parsing and repairing raw uploads. The split and misquoted records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, floor, trim

from reelstage import schemas
from reelstage.operators.records import assemble_records
from reelstage.plans import refusals, upload_repair, uploads
from reelstage.sources.datasets import read_table
from reelstage.sources.versioned import TableFolder
from tests.support import to_multiset, frame


def make_file_lines_df(spark, files: dict[str, list[str]]):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    return frame(spark, rows, schemas.FILE_LINES)


@pytest.mark.parametrize("block_lines", [1, 3, 100])
def test_assembled_records_match_python_csv_reader(spark, block_lines):
    rng = random.Random(block_lines)
    fragments = ['"', '"', '""', ",", ",", ',"', '",', "\n", "\n", "a"]
    texts = {
        f"f{n}": "".join(rng.choices(fragments, k=rng.randrange(1, 16)))
        for n in range(2000)
    }
    lines_df = make_file_lines_df(
        spark, {name: text.split("\n") for name, text in texts.items()}
    )
    assembled = assemble_records(
        lines_df.withColumn("block", floor(col("line_no") / block_lines))
    )

    def parse_csv(text):
        return [
            record for record in csv.reader(io.StringIO(text), strict=True) if record
        ]

    expected, malformed_files = {}, set()
    for name, text in texts.items():
        try:
            expected |= {
                (name, record_no): record
                for record_no, record in enumerate(parse_csv(text))
            }
        except csv.Error:
            malformed_files.add(name)
    actual = {
        (name, record_no): parse_csv(text)[0]
        for name, record_no, text in assembled.records.collect()
    }
    assert 200 < len(malformed_files) < 1800
    assert actual == expected
    assert {
        row.source_file for row in assembled.files.dropna().collect()
    } == malformed_files


def test_rejected_purchase_files_are_reported_with_a_reason(spark, awkward, tmp_path):
    findings_store = TableFolder(spark, tmp_path)
    uploads.scan_purchase_lines(
        read_table(spark, awkward, "purchase_csv_lines"), findings_store
    )
    assert dict(findings_store.read(uploads.INVALID_FILES).collect()) == {
        "wrong_header.csv": "wrong header",
        "too_long.csv": "too many fields",
        "unclosed.csv": "unclosed quote",
        "stray.csv": "text after a closing quote",
    }


def test_review_scan_reports_invalid_files_and_malformed_lines(
    spark, awkward, tmp_path
):
    findings_store = TableFolder(spark, tmp_path)
    uploads.scan_review_lines(
        read_table(spark, awkward, "review_csv_lines"), findings_store
    )
    assert dict(findings_store.read(uploads.INVALID_FILES).collect()) == {
        "shuffled.csv": "header lacks review_str",
        "broken_header.csv": "header lacks cid,id_review,review_str",
    }
    assert to_multiset(
        findings_store.read(uploads.MALFORMED_LINES).select("line_text")
    ) == to_multiset([('2,"unclosed,11',), ('3,str"ay,12',), ('4,"dou""bled",13',)])


def test_repair_reports_repair_type_per_record(spark):
    lines = [
        "cid,text,id_review",
        '1,"fine, \\"really\\"",10,extra',
        "stray words",
        'guest,"cut off',
        "",
        'of it",11',
        "",
        '2,"a ""so-called"" comedy",12',
        "3,slow, long, dull,13",
        "4",
        '5,"never closed',
        "6,next,15",
    ]
    repaired_df = upload_repair.repair_review_lines(
        make_file_lines_df(spark, {"f": lines})
    ).drop("source_file")
    assert to_multiset(repaired_df) == to_multiset(
        [
            (2, 1, "1", "10", 'fine, "really"', "intact"),
            (3, 1, None, None, "stray words", "unrecovered"),
            (4, 3, "guest", "11", "cut off\n\nof it", "line_breaks"),
            (8, 1, "2", "12", 'a "so-called" comedy', "quotes"),
            (9, 1, "3", "13", "slow, long, dull", "commas"),
            (10, 1, None, None, "4", "unrecovered"),
            (11, 1, None, None, '5,"never closed', "unrecovered"),
            (12, 1, "6", "15", "next", "intact"),
        ]
    )


def test_repair_recovers_records_written_without_escaping(strained):
    rng = random.Random(4)
    words = ["plot", "was", "thin,", '5"', "tall\nand", "it's", "é"]
    files, expected = {}, []
    for header in (
        ["cid", "review_str", "id_review"],
        ["id_review", "cid", "review_str"],
    ):
        rows = []
        for review_id in range(150):
            text = " ".join(["A", *rng.choices(words, k=rng.randrange(5)), "the end"])
            record = {
                "cid": str(rng.randrange(9)),
                "id_review": str(review_id),
                "review_str": text,
            }
            expected.append(tuple(record.values()))
            record["review_str"] = rng.choice([text, f'"{text}"'])
            rows.append(",".join(record[column] for column in header))
        files[header[0]] = "\n".join([",".join(header), *rows]).split("\n")
    repaired_df = upload_repair.repair_review_lines(make_file_lines_df(strained, files))
    assert to_multiset(
        repaired_df.select("cid", "id_review", "review_str")
    ) == to_multiset(expected)


def test_repair_preserves_review_text_resembling_csv_fields(spark):
    texts = [
        "Fine\n7/10, no more",
        "Slow, dull\nand long",
        '"Wow", I said',
        '"A\nb", I said',
        "Ok",
    ]
    files = {
        "middle": [
            "cid,review_str,id_review",
            *(f"5,{text},{n}" for n, text in enumerate(texts)),
        ],
        "last": [
            "id_review,cid,review_str",
            *(f"{n},5,{text}" for n, text in enumerate(texts)),
        ],
    }
    lines_by_file = {
        name: "\n".join(records).split("\n") for name, records in files.items()
    }
    repaired_df = upload_repair.repair_review_lines(
        make_file_lines_df(spark, lines_by_file)
    )
    assert to_multiset(
        repaired_df.select("source_file", "cid", "id_review", "review_str")
    ) == to_multiset(
        [(name, "5", str(n), text) for name in files for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    ("table", "repair"),
    [
        ("review_csv_lines", upload_repair.review_csv_repair),
        ("review_torn_lines", upload_repair.torn_review_repair),
    ],
)
def test_repair_covers_every_data_line_exactly_once(spark, archive, table, repair):
    lines_df = read_table(spark, archive, table).filter(trim("line_text") != "")
    repaired_rows = repair(spark, archive).collect()
    covered_lines = [
        (row.source_file, row.line_no + n)
        for row in repaired_rows
        for n in range(row.line_count)
    ]
    assert len(covered_lines) == len(set(covered_lines))
    assert set(covered_lines) >= set(
        to_multiset(lines_df.filter("line_no > 1").select("source_file", "line_no"))
    )
    assert {"intact", "line_breaks"} <= {row.repair for row in repaired_rows}


def test_repair_reassembles_long_multiline_record(spark):
    body_lines = ["word"] * 10_001
    lines = [
        "cid,review_str,id_review",
        '1,"An essay',
        *body_lines,
        'ends here",10',
        "2,next,11",
    ]
    repaired_df = upload_repair.repair_review_lines(
        make_file_lines_df(spark, {"f": lines})
    )
    assert to_multiset(repaired_df.select("id_review", "review_str")) == to_multiset(
        [("10", "\n".join(["An essay", *body_lines, "ends here"])), ("11", "next")]
    )


def test_rejected_file_report_lists_first_failure_reason(spark, awkward):
    report_rows = refusals.refused_file_report(spark, awkward).collect()
    rejections = {
        (row.source_table, row.source_file): (row.reason, row.bad_rows)
        for row in report_rows
    }
    assert len(rejections) == len(report_rows)
    assert rejections["review_csv_lines", "shuffled.csv"] == ("header", None)
    assert rejections["purchase_csv_lines", "wrong_header.csv"] == ("header", None)
    for name in ("too_long.csv", "unclosed.csv", "stray.csv"):
        assert rejections["purchase_csv_lines", name] == ("syntax", None)
    assert {"document", "value"} <= {row.reason for row in report_rows}
