import pytest

from reelstage.plans import purchases
from reelstage.plans.purchases import PURCHASES
from reelstage.plans.workflow import OUTPUTS, Workflow, WorkflowError
from reelstage.sources.versioned import Version
from tests.sample_files import (
    EXPORTED_ROW,
    EXPECTED_LABELS,
    LOADED_ROW,
    LOG_FILES,
    EXPECTED_LOGS,
    PURCHASE_FILES,
    REVIEW_FILE,
    write_input_files,
)
from tests.support import to_multiset, frame, snapshot, write_csv_file

EXPECTED_AUDIT_ROWS = [
    ("reviews", 4, 0, 0, 4, 4),
    ("logs", 5, 3, 0, 2, 2),
    ("purchases", 7, 4, 1, 2, 3),
]


@pytest.fixture
def workflow(spark, tmp_path) -> Workflow:
    write_input_files(
        tmp_path / "raw/reviews",
        {"week1.csv": REVIEW_FILE, "header only.csv": REVIEW_FILE[:1]},
    )
    write_input_files(tmp_path / "raw/logs", LOG_FILES)
    write_input_files(tmp_path / "raw/purchases", PURCHASE_FILES)
    workflow = Workflow(spark, tmp_path / "raw", tmp_path / "staging", retry_delay=0)
    workflow.folders["purchases"].replace(
        PURCHASES, frame(spark, [LOADED_ROW], PURCHASES.schema)
    )
    return workflow


def fail_after_writing(monkeypatch, remaining_failures: dict[str, int]) -> None:
    """Fail appends to each named table the given number of times, after the files are written."""
    original_append = Version.append

    def append_then_fail(self, table, rows):
        written_df = original_append(self, table, rows)
        if remaining_failures.get(table.name, 0):
            remaining_failures[table.name] -= 1
            raise InterruptedError(table.name)
        return written_df

    monkeypatch.setattr(Version, "append", append_then_fail)


def assert_complete(workflow: Workflow) -> None:
    outputs = [to_multiset(workflow.read_output(dataset)) for dataset in OUTPUTS]
    assert outputs == [
        to_multiset(EXPECTED_LABELS),
        to_multiset(EXPECTED_LOGS),
        {EXPORTED_ROW: 3},
    ]


def test_failed_steps_are_retried_once_without_duplicating_rows(workflow, monkeypatch):
    fail_after_writing(
        monkeypatch, {"labels": 1, "logs": 1, "purchases": 1, "export": 1}
    )
    assert to_multiset(workflow.run()) == to_multiset(EXPECTED_AUDIT_ROWS)
    assert_complete(workflow)


def test_restart_completes_failed_steps_and_is_idempotent(
    workflow, monkeypatch, tmp_path
):
    fail_after_writing(monkeypatch, {"logs": 2, "export": 2})
    with pytest.raises(WorkflowError) as exc_info:
        workflow.run()
    assert set(exc_info.value.errors) == {"logs", "purchases"}
    assert [workflow.read_output(dataset).count() for dataset in OUTPUTS] == [4, 0, 0]

    rows_added = {row.dataset: row.rows_added for row in workflow.run().collect()}
    assert rows_added == {"reviews": 0, "logs": 2, "purchases": 0}
    assert_complete(workflow)
    assert to_multiset(
        workflow.ledger().select("dataset", "source_file", "status", "rows_added")
    ) == to_multiset(
        [
            ("reviews", "week1.csv", "done", 4),
            ("reviews", "header only.csv", "done", 0),
            ("logs", "good.csv", "done", 2),
            ("logs", "cut.csv", "refused", 0),
            ("logs", "null.csv", "refused", 0),
            ("purchases", "good.csv", "done", 2),
            ("purchases", "misfit.csv", "refused", 0),
            ("purchases", "long.csv", "refused", 0),
        ]
    )

    before = snapshot(tmp_path)
    workflow.run()
    assert snapshot(tmp_path) == before

    write_csv_file(tmp_path / "raw/purchases/again.csv", PURCHASE_FILES["good.csv"])
    assert ("purchases", 3, 0, 1, 2, 5) in to_multiset(workflow.run())


def test_incomplete_write_is_not_published(workflow, monkeypatch):
    original_append = Version.append
    monkeypatch.setattr(
        Version,
        "append",
        lambda self, table, rows: original_append(self, table, rows.limit(1)),
    )
    with pytest.raises(RuntimeError, match="1 rows are stored for reviews, but 4"):
        workflow.stage_reviews()
    assert workflow.read_output("reviews").count() == 0


def test_first_run_creates_table_and_rerun_detects_missing_files(
    spark, workflow, tmp_path
):
    new_workflow = Workflow(spark, tmp_path / "raw", tmp_path / "fresh", retry_delay=0)
    assert ("purchases", 7, 4, 1, 2, 2) in to_multiset(new_workflow.run())
    for part_file in tmp_path.glob("fresh/logs/logs/*/*.avro"):
        part_file.unlink()
    with pytest.raises(WorkflowError, match="0 rows are stored for logs, but 2"):
        new_workflow.run()


def test_concurrent_runs_load_each_file_once(spark, workflow, tmp_path, monkeypatch):
    original_screen = purchases.screen_purchases

    def screen_after_concurrent_load(raw, **options):
        monkeypatch.undo()
        Workflow(spark, tmp_path / "raw", tmp_path / "staging").load_purchases()
        return original_screen(raw, **options)

    monkeypatch.setattr(purchases, "screen_purchases", screen_after_concurrent_load)
    with pytest.raises(FileExistsError):
        workflow.load_purchases()
    assert workflow.folders["purchases"].read(PURCHASES).count() == 3


def test_backlog_is_published_in_batches_and_empty_file_is_deferred(workflow, tmp_path):
    def read_ledger():
        return to_multiset(workflow.ledger().select("source_file", "fault"))

    workflow.files_at_once = 3
    (tmp_path / "raw/purchases/begun.csv").touch()
    write_csv_file(
        tmp_path / "raw/purchases/headerless.csv", PURCHASE_FILES["good.csv"][1:]
    )
    workflow.load_purchases()
    assert workflow.folders["purchases"].current().number == 3
    assert (
        len(read_ledger()) == 4 and ("headerless.csv", "wrong header") in read_ledger()
    )

    write_csv_file(
        tmp_path / "raw/purchases/begun.csv", PURCHASE_FILES["good.csv"], "\r"
    )
    workflow.load_purchases()
    assert workflow.folders["purchases"].read(PURCHASES).count() == 5


def test_run_without_new_files_does_not_read_staged_data(workflow, tmp_path):
    workflow.run()
    # Corrupt the staged files so that any attempt to read them fails the run.
    for name in ("labels", "logs", "purchases", "export"):
        for part_file in tmp_path.glob(f"staging/*/{name}/*/part-*"):
            part_file.write_bytes(b"?" * part_file.stat().st_size)
    totals_df = workflow.run().select("rows_read", "rows_in_output")
    assert to_multiset(totals_df) == to_multiset([(0, 4), (0, 2), (0, 3)])
