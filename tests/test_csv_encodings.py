"""Tests for non-UTF-8 CSV files. All test data, including corrupt input, is synthetic."""

import csv
import io
import random
from dataclasses import replace

import pytest

from reelstage import cli, settings
from reelstage.plans.purchases import screen_purchases
from reelstage.sources import files
from reelstage.sources.csv_text import split_records
from reelstage.sources.deliveries import Deliveries
from tests.sample_files import HEADER, LINE
from tests.support import to_multiset

CP1252_DIALECT = replace(files.STANDARD, encoding="cp1252")


def csv_bytes(rows, encoding: str) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode(encoding)


def purchase_csv_bytes(details, encoding: str) -> bytes:
    return csv_bytes(
        [HEADER, *([*LINE[:2], detail, *LINE[3:]] for detail in details)], encoding
    )


def is_decodable(value: bytes, encoding: str) -> bool:
    return value.decode(encoding, "ignore") == value.decode(encoding, "replace")


@pytest.mark.parametrize("dialect", [files.STANDARD, files.SINGLE_LINE])
@pytest.mark.parametrize("encoding", ["UTF8", "cp1252", "latin-1", "koi8-r", "ascii"])
def test_parsed_values_match_per_field_decoding(dialect, encoding):
    rng = random.Random(1)
    dialect = replace(dialect, encoding=encoding)
    fragments = [
        b"a",
        b'"',
        b",",
        b"\x80",
        b"\x81",
        b"\xa3",
        b"\xc3",
        b"\xa9",
        "\ufffd".encode(),
    ]

    def random_field() -> bytes:
        return b"".join(rng.choices(fragments, k=rng.randrange(3)))

    for _ in range(200):
        rows = [[random_field(), random_field()] for _ in range(rng.randrange(4))]
        content = csv_bytes(
            [[raw.decode("latin-1") for raw in row] for row in rows], "latin-1"
        )
        records = split_records(content + b"\n", dialect)
        for col_index in (0, 1):
            expected = [
                row[col_index].decode(encoding, "replace") or None for row in rows
            ]
            assert records.column(col_index).to_pylist() == expected
        is_valid = [all(is_decodable(raw, encoding) for raw in row) for row in rows]
        assert (~records.is_garbled).tolist() == is_valid


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_non_splittable_encodings_are_rejected(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        replace(files.STANDARD, encoding=encoding)


@pytest.mark.parametrize("large_file_bytes", [30, 1 << 20])
def test_purchase_files_are_decoded_correctly_or_rejected(
    spark, tmp_path, large_file_bytes
):
    session = spark.newSession()
    session.conf.set(settings.LARGE_FILE_BYTES_KEY, large_file_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    cp1252_details = [f'café "£{n}",\n€' for n in range(9)]
    utf8_details = ["Á \ufffd"]
    (tmp_path / "old").write_bytes(purchase_csv_bytes(cp1252_details, "cp1252"))
    (tmp_path / "new").write_bytes(purchase_csv_bytes(utf8_details, "utf-8"))
    cases = (files.STANDARD, utf8_details, ("old", len(cp1252_details))), (
        CP1252_DIALECT,
        cp1252_details,
        ("new", len(utf8_details)),
    )
    for dialect, expected_details, expected_rejection in cases:
        result = screen_purchases(Deliveries(session, tmp_path, dialect))
        assert to_multiset(result.rows.select("detail")) == to_multiset(
            (detail,) for detail in expected_details
        )
        rejected_df = result.report.filter("status = 'refused'")
        actual_df = rejected_df.select("source_file", "faulty_rows", "fault")
        assert to_multiset(actual_df) == to_multiset(
            [(*expected_rejection, "wrong encoding")]
        )


@pytest.mark.parametrize("encoding, label", [("cp1252", 1), ("utf-8", 0)])
def test_reviews_are_staged_even_with_wrong_encoding(spark, tmp_path, encoding, label):
    input_path = tmp_path / "reviews.csv"
    output_path = str(tmp_path / "labels")
    rows = [["cid", "id_review", "review_str"], ["7", "1", "un film génial"]]
    input_path.write_bytes(csv_bytes(rows, "cp1252"))
    flags = dict(
        input_file=input_path,
        output_path=output_path,
        keywords="génial",
        encoding=encoding,
    )
    assert (
        cli.main(["reviews", *(f"--{name}={value}" for name, value in flags.items())])
        == 0
    )
    assert to_multiset(files.read_avro(spark, output_path)) == to_multiset(
        [("7", "1", label)]
    )


def test_write_csv_rejects_non_utf8_encoding(spark, tmp_path):
    with pytest.raises(ValueError, match="UTF-8"):
        files.write_csv(spark.range(1), str(tmp_path / "out"), dialect=CP1252_DIALECT)
