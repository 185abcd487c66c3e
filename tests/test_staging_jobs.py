"""End-to-end tests of the three staging jobs, from CSV to staged output, using synthetic data."""

import pytest

from reelstage import cli, schemas
from reelstage.plans import purchase_steps, purchases
from reelstage.plans.logs import LOG_QUARANTINE, stage_logs, stage_logs_with_quarantine
from reelstage.plans.reviews import stage_reviews
from reelstage.plans.screening import FILE_REPORTS
from reelstage.sources.catalog import trial_table
from reelstage.sources.files import read_avro, read_csv
from reelstage.sources.versioned import TableFolder
from tests.sample_files import (
    DOCUMENT,
    EXPORTED_ROW,
    HEADER,
    EXPECTED_LABELS,
    LINE,
    LOADED_ROW,
    LOG_FILES,
    EXPECTED_LOGS,
    PURCHASE_FILES,
    REVIEW_FILE,
    write_input_files,
)
from tests.support import to_multiset, frame, snapshot, write_csv_file


def test_review_job(spark, tmp_path):
    source = write_csv_file(tmp_path / "in.csv", REVIEW_FILE)
    output = str(tmp_path / "out")
    stage_reviews(spark, source, output)
    assert read_avro(spark, output).schema == schemas.REVIEW_LABELS
    assert to_multiset(read_avro(spark, output)) == to_multiset(EXPECTED_LABELS)
    before = snapshot(tmp_path)
    with pytest.raises(Exception, match="already exists"):
        stage_reviews(spark, source, output)
    assert snapshot(tmp_path) == before


def test_each_rejected_file_is_reported_once(spark, tmp_path):
    source = write_input_files(
        tmp_path / "in", {"good.csv": REVIEW_FILE, "lacking.csv": [["cid"], ["1"]]}
    )
    for i in range(130):
        (tmp_path / f"in/{i}.csv").write_text(
            'cid,id_review,review_str\n1,2,"open\n3,4,good\n'
        )
    for output in ("first", "second"):
        stage_reviews(
            spark, source, str(tmp_path / output), report_path=str(tmp_path / "report")
        )
    assert to_multiset(read_avro(spark, str(tmp_path / "first"))) == to_multiset(
        EXPECTED_LABELS
    )
    assert to_multiset(
        TableFolder(spark, tmp_path / "report")
        .read(FILE_REPORTS)
        .select("status", "fault")
    ) == {
        ("done", None): 1,
        ("refused", "header lacks id_review, review_str"): 1,
        ("refused", "broken quoting"): 130,
    }


def test_log_job_rejects_and_reports_malformed_files(spark, tmp_path, caplog):
    source = write_input_files(tmp_path / "in", LOG_FILES)
    output = str(tmp_path / "out")
    report_df = stage_logs(spark, source, output)
    assert read_avro(spark, output).schema == schemas.STAGED_LOGS
    assert to_multiset(read_avro(spark, output)) == to_multiset(EXPECTED_LOGS)
    assert to_multiset(
        report_df.select("source_file", "status", "rows_read", "rows_added")
    ) == to_multiset(
        [
            ("good.csv", "done", 2, 2),
            ("cut.csv", "refused", 2, 0),
            ("null.csv", "refused", 1, 0),
        ]
    )
    assert "cut.csv" in caplog.text and "null.csv" in caplog.text
    before = snapshot(tmp_path)
    with pytest.raises(FileExistsError):
        stage_logs(spark, source, output)
    assert snapshot(tmp_path) == before


def test_log_quarantine_preserves_raw_text(spark, tmp_path):
    rows = [
        ("1", DOCUMENT, "f", None),
        ("2", " <cut", "f", None),
        ("3", None, "g", None),
    ]
    store = TableFolder(spark, tmp_path)
    stage_logs_with_quarantine(frame(spark, rows, schemas.LOG_FEED), store)
    assert to_multiset(store.read(LOG_QUARANTINE)) == to_multiset(
        [("2", "f", " <cut"), ("3", "g", None)]
    )
    assert list(tmp_path.glob("logs/*/*.avro"))


def test_purchase_job_loads_files_all_or_nothing_and_overwrites_export(spark, tmp_path):
    source = write_input_files(tmp_path / "in", PURCHASE_FILES)
    export_path = str(tmp_path / "export")
    with trial_table(spark, schemas.PURCHASE_TABLE) as table:
        report_df = purchases.stage_purchases(spark, source, table, export_path)
        outcomes_df = report_df.select(
            "source_file", "status", "rows_dropped", "rows_added", "fault"
        )
        assert to_multiset(outcomes_df) == to_multiset(
            [
                ("good.csv", "done", 1, 2, None),
                ("misfit.csv", "refused", 0, 0, "misfit in unit_price"),
                ("long.csv", "refused", 0, 0, "too many fields"),
            ]
        )
        assert to_multiset(table.read()) == {LOADED_ROW: 2}

        purchases.stage_purchases(spark, f"{source}/good.csv", table, export_path)
        assert to_multiset(purchases.read_export(spark, export_path)) == {
            EXPORTED_ROW: 4
        }
        assert to_multiset(
            read_csv(spark, export_path).select(*schemas.PURCHASE_EXPORT.names)
        ) == {("17850", "-2", "2.556"): 4}


@pytest.mark.parametrize("later_detail", ["plain", '"quoted, too"'])
@pytest.mark.parametrize(
    "broken", ['1,A,"never closed,1,,1,7,X', '1,A,no customer,1,,1,,"open']
)
def test_unclosed_quote_rejects_file_instead_of_silently_dropping_rows(
    spark, tmp_path, broken, later_detail
):
    lines = [
        "1,A,fine,1,,1,7,X",
        broken,
        f"1,A,{later_detail},1,,1,7,X",
        "1,A,last,1,,1,7,X",
    ]
    (tmp_path / "in.csv").write_text("\n".join([",".join(HEADER), *lines]) + "\n")
    with trial_table(spark, schemas.PURCHASE_TABLE) as table:
        report_df = purchases.load_purchase_files(
            spark, str(tmp_path / "in.csv"), table
        )
        assert to_multiset(report_df.select("status", "fault")) == {
            ("refused", "broken quoting"): 1
        }
        assert table.read().isEmpty()


def test_write_load_file_rejects_invalid_customer_ids(spark, tmp_path):
    rows = [
        (*LINE[:6], customer_id, "X", "f", None)
        for customer_id in ("7.9", "abc", "NULL", "3000000000")
    ]
    output = str(tmp_path / "out")
    rejects_path = str(tmp_path / "rejects")
    purchase_steps.write_load_file(
        frame(spark, rows, schemas.PURCHASE_FEED), output, rejects_path
    )
    csv_text = "".join(
        part_file.read_text() for part_file in tmp_path.glob("out/*.csv")
    )
    assert csv_text == '1,A,"mug, ""big""\nblue",-2,3/14/2021 2:30,2.5555,7,X\n'
    assert to_multiset(
        read_csv(spark, rejects_path).select("given_customer_id")
    ) == to_multiset([("abc",), ("3000000000",)])


def test_cli_commands(spark, archive, tmp_path, capsys):
    def run_cli(command, *args, **options):
        return cli.main(
            [command, *args, *(f"--{name}={value}" for name, value in options.items())]
        )

    reviews_path = write_csv_file(tmp_path / "in.csv", REVIEW_FILE)
    assert (
        run_cli(
            "reviews",
            input_file=reviews_path,
            output_path=tmp_path / "labels",
            keywords="good.",
        )
        == 0
    )
    assert (
        read_avro(spark, str(tmp_path / "labels")).filter("positive_review = 1").count()
        == 2
    )

    logs_path = write_input_files(tmp_path / "logs", LOG_FILES)
    assert (
        run_cli("logs", input_file=logs_path, output_path=tmp_path / "typed")
        == cli.SOME_FILES_REFUSED
    )
    assert "null or malformed document" in capsys.readouterr().out

    source = write_input_files(tmp_path / "purchases", PURCHASE_FILES)
    export_path = str(tmp_path / "export")
    run_cli(
        "purchases",
        input_file=source,
        export_path=export_path,
        table="by_cli",
        table_path=tmp_path / "t",
    )
    assert to_multiset(purchases.read_export(spark, export_path)) == {EXPORTED_ROW: 2}

    for load_count in (1, 2):
        run_cli(
            "purchases", input_file=source, export_path=export_path, table="forgotten"
        )
        assert to_multiset(purchases.read_export(spark, export_path)) == {
            EXPORTED_ROW: 2 * load_count
        }
        # Simulate a new session without a metastore, where the table is missing from the catalog.
        spark.sql("DROP TABLE forgotten")

    run_cli("stream", "purchases", input_path=source, output_path=tmp_path / "stream")
    assert to_multiset(
        TableFolder(spark, tmp_path / "stream").read(purchases.PURCHASES)
    ) == {LOADED_ROW: 1}
    quarantined_df = spark.read.parquet(str(tmp_path / "stream_report"))
    assert to_multiset(quarantined_df.select("source_file", "record_fault")) == {
        ("long.csv", "too many fields"): 1
    }

    run_cli(
        "report", "review_csv_scan", data_dir=archive, output_path=tmp_path / "scan"
    )
    assert list(tmp_path.glob("scan_findings/malformed_lines/*/*.parquet"))
    run_cli(
        "report",
        "keyword_rule_accuracy",
        data_dir=archive,
        output_path=tmp_path / "report",
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1
