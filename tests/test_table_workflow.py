import pytest

from reelstage import cli, schemas
from reelstage.plans.table_workflow import TableWorkflow
from reelstage.plans.workflow import WorkflowError
from reelstage.sources.catalog import CatalogTable, trial_table
from tests.sample_files import (
    EXPORTED_ROW,
    LOADED_ROW,
    LOG_FILES,
    PURCHASE_FILES,
    REVIEW_FILE,
    write_input_files,
)
from tests.support import to_multiset, frame

OTHER_ROW = ("2", *LOADED_ROW[1:])


@pytest.fixture
def workflow(spark, tmp_path):
    write_input_files(tmp_path / "raw/reviews", {"week1.csv": REVIEW_FILE})
    write_input_files(tmp_path / "raw/logs", LOG_FILES)
    write_input_files(tmp_path / "raw/purchases", PURCHASE_FILES)
    with trial_table(spark, schemas.PURCHASE_TABLE) as table:
        table.create()
        table.append(frame(spark, [LOADED_ROW], schemas.PURCHASES))
        yield TableWorkflow(
            spark, tmp_path / "raw", tmp_path / "staging", table, retry_delay=0
        )


def interrupt_after_append(monkeypatch, row_count: int) -> None:
    original_append = CatalogTable.append

    def append_then_fail(self, rows):
        monkeypatch.undo()
        original_append(self, rows.limit(row_count))
        raise InterruptedError

    monkeypatch.setattr(CatalogTable, "append", append_then_fail)


@pytest.mark.parametrize("appended", [0, 2])
def test_restart_loads_file_once_with_concurrent_writers(
    spark, workflow, monkeypatch, appended
):
    interrupt_after_append(monkeypatch, appended)
    with pytest.raises(InterruptedError):
        workflow.load_purchases()
    workflow.table.append(frame(spark, [OTHER_ROW, OTHER_ROW], schemas.PURCHASES))

    workflow.load_purchases()
    workflow.load_purchases()
    workflow.export_purchases()
    assert workflow.table.read().columns == schemas.PURCHASE_COLUMNS
    assert to_multiset(workflow.table.read()) == {LOADED_ROW: 3, OTHER_ROW: 2}
    assert to_multiset(workflow.read_output("purchases")) == {EXPORTED_ROW: 5}


def test_partial_append_fails_only_the_purchase_job(workflow, monkeypatch):
    interrupt_after_append(monkeypatch, 1)
    with pytest.raises(WorkflowError, match="gained 1 of the 2 rows") as exc_info:
        workflow.run()
    assert set(exc_info.value.errors) == {"purchases"}
    assert [workflow.read_output(name).count() for name in ("reviews", "logs")] == [
        4,
        2,
    ]


def test_cli_accepts_table_name(workflow, tmp_path, capsys):
    options = {
        "raw_path": workflow.raw_path,
        "staging_path": tmp_path / "staging",
        "retry_delay": 0,
    }
    args = [f"--{name}={value}" for name, value in options.items()]
    assert cli.main(["workflow", f"--table={workflow.table.name}", *args]) == 3
    assert (
        f"The current export is {tmp_path}/staging/purchase_export\n"
        in capsys.readouterr().out
    )
    assert to_multiset(workflow.table.read()) == {LOADED_ROW: 3}
