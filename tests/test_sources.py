"""Tests for readers and writers. All test data, including the corrupt files, is synthetic."""

import csv
import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstage import schemas, settings
from reelstage.sources import files, scratch
from reelstage.sources.catalog import get_external_location
from reelstage.sources.csv_layout import NamedLayout
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.versioned import Table, TableFolder
from tests.support import to_multiset, frame, snapshot, write_csv_file

field = st.one_of(st.none(), st.text('ab ,"\\\n\r\t\x00#é🎬', min_size=1, max_size=6))
LINES = [
    (
        "1",
        "A",
        'a, "b"\n ',
        -2,
        datetime(2021, 3, 14, 2, 30),
        Decimal("-99999.999"),
        7,
        "Côte ",
    ),
    ("", "", "", 0, datetime(1970, 1, 1), Decimal(0), 0, ""),
    (None,) * 8,
    (None,) * 8,
]
NUMBERS = Table("numbers", schemas.schema(n=schemas.COUNT))


@given(st.lists(st.tuples(field, field, field), min_size=150, max_size=150))
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    tmp_dir = tmp_path_factory.mktemp("csv")
    files.write_csv(
        frame(spark, rows, "a string, b string, c string"), str(tmp_dir / "out")
    )
    assert to_multiset(files.read_csv(spark, str(tmp_dir / "out"))) == to_multiset(rows)
    parsed = []
    for part in (tmp_dir / "out").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            parsed += [[value or None for value in row] for row in csv.reader(file)][1:]
    assert to_multiset(parsed) == to_multiset(rows)


def test_headerless_csv_writes_null_as_empty_field_and_doubles_quotes(spark, tmp_path):
    df = frame(spark, [(' a "b"', None, 1)], "a string, b string, c int")
    files.write_csv(df, str(tmp_path / "out"), header=False)
    assert (
        "".join(part.read_text() for part in (tmp_path / "out").glob("*.csv"))
        == '" a ""b""",,1\n'
    )


@pytest.mark.parametrize("line_break", ["\r", "\r\n"])
def test_headerless_csv_preserves_line_break_in_first_field(
    spark, tmp_path, line_break
):
    rows = [(f"a{line_break}b", "c\r")] * 30
    schema = schemas.string_schema(["a", "b"])
    files.write_csv(frame(spark, rows, schema), str(tmp_path / "out"), header=False)
    assert to_multiset(
        files.read_csv(spark, str(tmp_path / "out"), schema, header=False)
    ) == to_multiset(rows)


def test_backslash_dialect(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n"x, \\"y\\"",007\n')
    df = files.read_csv(spark, str(tmp_path / "in.csv"), dialect=files.BACKSLASH)
    assert to_multiset(df) == {('x, "y"', "007"): 1}


def test_avro_preserves_types_and_never_overwrites(spark, tmp_path):
    schema = schemas.schema(schemas.PURCHASES, day=schemas.DATE)
    rows = [(*line, date(1, 1, 1)) for line in LINES]
    files.write_avro(frame(spark, rows, schema), str(tmp_path / "out"))
    before = snapshot(tmp_path)
    with pytest.raises(Exception, match="already exists"):
        files.write_avro(frame(spark, [], schema), str(tmp_path / "out"))
    assert snapshot(tmp_path) == before
    assert all(
        part.read_bytes().startswith(b"Obj\x01") for part in tmp_path.glob("out/*.avro")
    )
    assert to_multiset(files.read_avro(spark, str(tmp_path / "out"))) == to_multiset(
        rows
    )


@pytest.mark.parametrize("in_parts", [False, True])
def test_deliveries_preserve_source_file_names(spark, tmp_path, in_parts):
    names = ["007", "a b+c%20.csv", "é[1].csv"]
    for name in names:
        escaped = name.replace("%", "%25").replace("[", "%5B").replace("]", "%5D")
        relative_path = f"source_file={escaped}/part.csv" if in_parts else name
        write_csv_file(tmp_path / relative_path, [["x", "y"], [name, "1"]], "\r\n")
    deliveries = Deliveries(spark, tmp_path)
    assert to_multiset(deliveries.listing) == to_multiset(zip(names))
    assert to_multiset(deliveries.read(NamedLayout(["x"]))) == to_multiset(
        (n, n, None) for n in names
    )
    batches = deliveries.not_in(
        frame(spark, [(names[0],)], "source_file string"), at_once=1
    )
    assert [to_multiset(batch.read(NamedLayout(["y"]))) for batch in batches] == [
        {("1", name, None): 1} for name in names[1:]
    ]


def test_deliveries_support_globs_and_reject_missing_paths_and_unexpected_subdirectories(
    spark, tmp_path
):
    for name in ("a.csv", "b.txt", "_hidden/c.csv"):
        write_csv_file(tmp_path / name, [["x"], [name]])
    deliveries = Deliveries(spark, tmp_path / "*.csv")
    write_csv_file(tmp_path / "landed later.csv", [["y"], ["1"]])
    assert to_multiset(deliveries.read(NamedLayout(["x"]))) == {
        ("a.csv", "a.csv", None): 1
    }
    names = ["a.csv", "b.txt", "landed later.csv"]
    assert to_multiset(Deliveries(spark, tmp_path).listing) == to_multiset(zip(names))
    with pytest.raises(FileNotFoundError):
        Deliveries(spark, tmp_path / "absent")
    write_csv_file(tmp_path / "older/d.csv", [["x"]])
    with pytest.raises(ValueError, match="only files"):
        Deliveries(spark, tmp_path)


@pytest.mark.parametrize("place", ["{}.csv.gz", "source_file={}.csv.gz/part.csv.gz"])
def test_skipped_deliveries_are_not_opened(spark, tmp_path, place):
    # The old file is corrupt on purpose: reading it would fail the job.
    for name, content in (
        ("old one", b"not gzip"),
        ("new one", gzip.compress(b"x\n1\n")),
    ):
        path = tmp_path / place.format(name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
    ledger_df = frame(spark, [("old one.csv.gz",)], "source_file string")
    (df,) = (
        batch.read(NamedLayout(["x"]))
        for batch in Deliveries(spark, tmp_path).not_in(ledger_df, 9)
    )
    assert to_multiset(df) == {("1", "new one.csv.gz", None): 1}


def test_deliveries_resolve_columns_from_each_file_header(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", [["\ufeffx", "y"], ["x1", "y1"]])
    write_csv_file(tmp_path / "b.csv", [["w" * 10_000, "y", "x"], ["", "y2", "x2"]])
    write_csv_file(
        tmp_path / "d.csv",
        [["", "x", "X", "y", "source_file"], ["", "x4", "no", "y4", "no"]],
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"y,x\ny3,x3\n"))
    (tmp_path / "empty.csv").write_text("")
    df = Deliveries(spark, tmp_path).read(NamedLayout(["x", "y"])).select("x", "y")
    assert to_multiset(df) == to_multiset(
        [("x1", "y1"), ("x2", "y2"), ("x3", "y3"), ("x4", "y4")]
    )
    errors_df = (
        Deliveries(spark, tmp_path).read(NamedLayout(["z"])).select("record_fault")
    )
    assert to_multiset(errors_df) == {("header lacks z",): 4}


def test_local_warehouse_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(settings, "is_single_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="warehouse"):
        get_external_location(spark, "purchases")


def make_numbers_df(spark, *range_args):
    return spark.range(*range_args).toDF("n")


def test_store_exposes_only_committed_changes(spark, tmp_path):
    store = TableFolder(spark, tmp_path)
    other_table = Table("other", NUMBERS.schema)
    assert store.read(NUMBERS).collect() == []
    store.replace(NUMBERS, make_numbers_df(spark, 2))
    old_snapshot_df = store.read(NUMBERS)
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace(NUMBERS, make_numbers_df(spark, 5))
        txn.append(other_table, make_numbers_df(spark, 5))
        txn.marks["done"] = True
        raise InterruptedError
    assert (store.read(NUMBERS).count(), store.read(other_table).count()) == (2, 0)
    assert store.current().marks == {}

    store.replace(NUMBERS, store.read(NUMBERS).withColumn("n", col("n") + 10))
    assert to_multiset(store.read(NUMBERS)) == to_multiset([(10,), (11,)])
    assert to_multiset(old_snapshot_df) == to_multiset([(0,), (1,)])


def test_retired_files_are_excluded_and_compaction_preserves_active_rows(
    spark, tmp_path
):
    store = TableFolder(spark, tmp_path)
    with store.change() as txn:
        one_file_df = txn.append(NUMBERS, make_numbers_df(spark, 0, 2, 1, 1))
        two_file_df = txn.append(NUMBERS, make_numbers_df(spark, 2, 4, 1, 2))
    with store.change() as txn:
        retired_files_df = one_file_df.select("_metadata.file_name").union(
            two_file_df.filter("n = 2").select("_metadata.file_name")
        )
        txn.retire(NUMBERS, [row.file_name for row in retired_files_df.collect()])
    assert to_multiset(spark.read.parquet(*store.current().paths("numbers"))) == {
        (3,): 1
    }
    assert to_multiset(store.read(NUMBERS)) == {(3,): 1}
    store.compact(NUMBERS)
    assert (
        to_multiset(store.read(NUMBERS)) == {(3,): 1} and store.current().retired == {}
    )


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    store = TableFolder(spark, tmp_path)
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.append(NUMBERS, make_numbers_df(spark, 1))
        store.replace(NUMBERS, make_numbers_df(spark, 3))
    assert store.read(NUMBERS).count() == 3


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        materialized = scratch.measure(spark.range(4), top=F.max("id"))
        scoped_paths = get_input_paths(materialized.frame)
        assert (materialized.rows, materialized.metrics) == (4, {"top": 3})
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in outer_paths + scoped_paths
    )
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in scoped_paths
    )
