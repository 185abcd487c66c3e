"""Tests for the CSV scan. All test data, including corrupt input, is synthetic."""

import gzip
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from reelstage import schemas, settings
from reelstage.plans.logs import screen_logs
from reelstage.plans.purchases import screen_purchases
from reelstage.plans.reviews import screen_reviews
from reelstage.sources import csv_scan, csv_tasks, files
from reelstage.sources.csv_layout import NamedLayout, PositionalLayout
from reelstage.sources.csv_text import outline, split_records
from reelstage.sources.deliveries import Deliveries
from tests import sample_files
from tests.plain_csv import reference_records
from tests.support import to_multiset, physical_plan, write_csv_file

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    ',"',
    '",',
    "\n",
    "\r\n",
    "\r",
    '"\n',
    "\\",
    "a",
    "é",
    "\ufeff",
]
DIALECTS = [files.STANDARD, files.SINGLE_LINE, files.BACKSLASH]


def expected_records(text: str, dialect: files.Dialect) -> list[list[str] | None]:
    lines = [text] if dialect.multiline else re.split("[\r\n]", text)
    return [
        record for line in lines for record in reference_records(line, dialect.escape)
    ]


def read_once(deliveries: Deliveries, layout):
    return deliveries.read_once(
        layout, lambda df: df.withColumnRenamed("record_fault", "fault")
    )


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that treats files of a few hundred bytes as large and splits them."""
    session = spark.newSession()
    session.conf.set(settings.LARGE_FILE_BYTES_KEY, "30")
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.mark.parametrize("dialect", DIALECTS)
def test_records_match_reference_parser(dialect):
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 9))) + "\n"
        records, expected = split_records(text.encode(), dialect), expected_records(
            text, dialect
        )
        values = records.values.to_pylist()
        actual = [
            None if is_malformed else values[offset : offset + width]
            for offset, width, is_malformed in zip(
                records.firsts, records.widths, records.is_broken
            )
        ] + [None] * bool(records.rest)
        if dialect.multiline and None in actual:
            actual = actual[: actual.index(None) + 1]
        assert actual == expected, repr(text)
        record_ends, ends_in_quotes, _ = outline(text.encode(), dialect)
        assert (len(record_ends), ends_in_quotes) == (len(records), bool(records.rest))


@pytest.mark.parametrize(
    "large, line_end", [(False, "\n"), (False, "\r\n"), (True, "\n")]
)
def test_positional_layout_flags_extra_fields(
    spark, splitting, tmp_path, large, line_end
):
    rows = [
        ["first", "second"],
        ["1", "a,\nb"],
        ["2,"],
        ["3", "c", ""],
        ["4", "d", "e\nf"],
    ]
    path = write_csv_file(tmp_path / "f.csv", rows, line_end)
    df = Deliveries(splitting if large else spark, path).read(
        PositionalLayout(["a", "b"])
    )
    error = "too many fields"
    assert to_multiset(df.drop("source_file")) == to_multiset(
        [("1", "a,\nb", None), ("2,", None, None), ("3", "c", error), ("4", "d", error)]
    )


@pytest.mark.parametrize("edge_bytes", [1 << 20, 16])
def test_records_can_span_multiple_splits(splitting, tmp_path, monkeypatch, edge_bytes):
    monkeypatch.setattr(csv_scan, "_EDGE_BYTES", edge_bytes)
    rng, expected = random.Random(2), [("80", "x", "y", "small.csv")]
    write_csv_file(tmp_path / "small.csv", [("n", "a", "b"), ("80", "x", "y")])
    for name, line_end in {"lf": "\n", "crlf": "\r\n", "cr": "\r"}.items():
        values = [
            None,
            "plain",
            '"',
            '",',
            "\n",
            'a\r\n\n"b"\n',
            ',"\n',
            f"1,2,3{line_end}" * 90,
        ]
        rows = [
            (str(row_id), rng.choice(values), rng.choice(values))
            for row_id in range(30)
        ]
        write_csv_file(
            tmp_path / name, [("n", "a", "b", f"long{line_end}" * 99), *rows], line_end
        )
        expected += [(*row, name) for row in rows]
    df = Deliveries(splitting, tmp_path).read(NamedLayout(["n", "a", "b"]))
    assert to_multiset(df) == to_multiset((*row, None) for row in expected)
    single_pass = read_once(
        Deliveries(splitting, tmp_path), NamedLayout(["n", "a", "b"])
    )
    assert to_multiset(single_pass.rows) == to_multiset(
        (*row, None) for row in expected
    )


def test_typical_files_are_read_in_one_pass_even_if_splits_start_mid_field(
    splitting, tmp_path, monkeypatch
):
    monkeypatch.delattr(csv_tasks, "survey_splits")
    monkeypatch.delattr(csv_tasks, "read_splits")
    rows = [(str(row_id), f"one, two\n{row_id}\nthree\nfour") for row_id in range(60)]
    write_csv_file(tmp_path / "f", [("n", "text"), *rows])
    result = read_once(Deliveries(splitting, tmp_path), NamedLayout(["text", "n"]))
    assert to_multiset(result.rows) == to_multiset(
        (text, row_id, "f", None) for row_id, text in rows
    )
    assert not result.may_have_faults


@pytest.mark.parametrize(
    "screen, delivered",
    [
        (
            screen_reviews,
            {
                "a": sample_files.REVIEW_FILE,
                "b": [row[::-1] for row in sample_files.REVIEW_FILE],
            },
        ),
        (screen_logs, sample_files.LOG_FILES),
        (screen_purchases, sample_files.PURCHASE_FILES),
    ],
)
def test_jobs_validate_large_and_small_files_identically(
    spark, splitting, tmp_path, screen, delivered
):
    enlarged_files = {
        name: [header, *rows * 9] for name, (header, *rows) in delivered.items()
    }
    input_path = sample_files.write_input_files(tmp_path, enlarged_files)
    unsplit_result, split_result = (
        screen(Deliveries(session, input_path)) for session in (spark, splitting)
    )
    assert to_multiset(split_result.rows) == to_multiset(unsplit_result.rows) != {}
    assert to_multiset(split_result.report) == to_multiset(unsplit_result.report)


@pytest.mark.parametrize("dialect", DIALECTS)
def test_rows_and_errors_do_not_depend_on_file_size(
    spark, splitting, tmp_path, dialect
):
    rng, filler = random.Random(3), "2,x\n" * 48
    contents = {
        f"f{n}": "a,b\n" + filler + "".join(rng.choices(CSV_FRAGMENTS, k=9))
        for n in range(40)
    }
    contents |= {
        "good": f"\ufeff\na,b\r\n{filler}",
        "open": f'a,b\n1,"open\n{filler}',
        "stray": f'a,b\n1,"big" mug\n{filler}',
        "lacking": f'a,c\n{filler}"',
        "open header": f'a,"b\n{filler}',
        "blank": "\n" * 300,
        "late header": "\n" * 300 + "b,a",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    unsplit_rows, split_rows = (
        to_multiset(
            Deliveries(session, tmp_path, dialect).read(NamedLayout(["a", "b"]))
        )
        for session in (spark, splitting)
    )
    assert unsplit_rows == split_rows
    single_pass = read_once(
        Deliveries(splitting, tmp_path, dialect), NamedLayout(["a", "b"])
    )
    assert unsplit_rows == to_multiset(single_pass.rows)
    assert unsplit_rows["2", "x", "good", None] == 48
    expected_errors = {
        "open": "broken quoting",
        "stray": "broken quoting",
        "lacking": "header lacks b",
        "open header": "broken header",
        "blank": "no header",
        "late header": "no records",
    }
    assert all(
        unsplit_rows[None, None, name, error] == 1
        for name, error in expected_errors.items()
    )


@pytest.mark.parametrize("value, line_end", [('a "b"\nc', "\n"), ("no quotes", "\r")])
def test_large_file_is_read_in_parallel_without_shuffle_or_materialization(
    spark, tmp_path, value, line_end
):
    session = spark.newSession()
    session.conf.set(settings.LARGE_FILE_BYTES_KEY, 1 << 20)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    rng = random.Random(4)
    rows = [(row_id, rng.randbytes(20).hex() + value) for row_id in range(100_000)]
    path = write_csv_file(tmp_path / "large.csv", [("n", "text"), *rows], line_end)
    checkpoint_dir = csv_scan.Location(spark, spark.conf.get("spark.checkpoint.dir"))
    size_before = checkpoint_dir.total_size()
    df = files.read_csv(session, path)
    assert checkpoint_dir.total_size() - size_before < 100_000
    assert not re.search(r"\bExchange", physical_plan(df))

    # Change the split boundaries Spark would choose, as happens when executors are lost.
    session.conf.set("spark.sql.files.maxPartitionBytes", 700_000)
    by_partition = df.filter(col("text").endswith(value)).groupBy(spark_partition_id())
    task_totals = by_partition.agg(count("*"), F.sum(col("n").cast("long"))).collect()
    assert [sum(task[n] for task in task_totals) for n in (1, 2)] == [
        len(rows),
        sum(range(len(rows))),
    ]
    assert max(task[1] for task in task_totals) < len(rows) / 4


def test_read_fails_if_file_changes_after_prescan(splitting, tmp_path):
    (tmp_path / "f.csv").write_text("a\n" + "1\n2\n" * 90)
    df = files.read_csv(splitting, str(tmp_path))
    (tmp_path / "f.csv").write_text("a\n" + "123\n" * 90)
    with pytest.raises(Exception, match="has changed"):
        df.count()


@pytest.mark.parametrize(
    "other, fault",
    [
        ('a,b\n1,"open\n' + "2,x\n" * 99, "broken quoting"),
        ("a,b\n1,2,3\n", "too many fields"),
        ("b,a\n1,2\n", "wrong header"),
    ],
    ids=["quote", "fields", "header"],
)
def test_read_fails_instead_of_dropping_rows(spark, tmp_path, other, fault):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text(other)
    with pytest.raises(Exception, match=rf"Cannot read \w+.csv: {fault}"):
        files.read_csv(spark, str(tmp_path)).count()


def test_column_naming_projection_types_and_encodings(spark, tmp_path):
    gzip_path = str(tmp_path / "f.csv.gz")
    with gzip.open(gzip_path, "wb") as file:
        file.write(b"\xef\xbb\xbfn,,x,X,a.b\r1,,NA,2.5,\xff\r2\r")
    df = files.read_csv_inferred(spark, gzip_path)
    expected_dtypes = {
        "n": "bigint",
        "_c1": "double",
        "x2": "double",
        "X3": "double",
        "a.b": "string",
    }
    assert dict(df.dtypes) == expected_dtypes
    assert to_multiset(df) == to_multiset(
        [(1, None, None, 2.5, "\ufffd"), (2, None, None, None, None)]
    )

    plain_path = write_csv_file(tmp_path / "plain.csv", [["a", "b"], ["1", "x"]])
    assert to_multiset(files.read_csv(spark, plain_path, columns=["b"])) == {("x",): 1}
    assert files.read_csv(spark, plain_path, header=False).columns == ["_c0", "_c1"]
    with pytest.raises(Exception, match="does not fit column b"):
        files.read_csv(
            spark, plain_path, schemas.schema(a=schemas.INT, b=schemas.INT)
        ).collect()
