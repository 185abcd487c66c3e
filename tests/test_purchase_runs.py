"""Tests for rolling back a purchase table load. All rows are synthetic."""

import pytest

from reelstage import cli, schemas
from reelstage.plans import purchase_runs
from reelstage.plans.purchase_runs import RUNS, PurchaseRun, roll_back_run
from reelstage.plans.purchases import PURCHASES, read_export
from reelstage.plans.upserts import merge_purchases, deduplicate_purchases
from reelstage.sources.versioned import TableFolder
from tests.sample_files import (
    EXPORTED_ROW,
    LINE,
    LOADED_ROW,
    PURCHASE_FILES,
    write_input_files,
)
from tests.support import to_multiset, frame

BLANK, OTHER = (None,) * 8, ("2", *LOADED_ROW[1:])
LOADS = {
    "first": [LOADED_ROW] * 40 + [BLANK],
    "mistake": [LOADED_ROW, BLANK, OTHER],
    "last": [LOADED_ROW],
}


@pytest.fixture
def folder(strained, tmp_path) -> TableFolder:
    store = TableFolder(strained, tmp_path / "table")
    for run_id, rows in LOADS.items():
        PurchaseRun(store, run_id).append(
            frame(strained, rows, schemas.PURCHASES).coalesce(1)
        )
    return store


@pytest.mark.parametrize("compacted", [False, True])
def test_rollback_removes_only_target_run_rows_and_is_idempotent(
    folder, tmp_path, compacted
):
    if compacted:
        folder.compact(PURCHASES)
    export_path = str(tmp_path / "export")
    paths_before = set(tmp_path.glob("table/purchases/*"))
    assert [roll_back_run(folder, "mistake", export_path) for _ in range(2)] == [3, 0]
    assert to_multiset(folder.read(PURCHASES)) == {LOADED_ROW: 41, BLANK: 1}
    assert to_multiset(read_export(folder.spark, export_path)) == {
        EXPORTED_ROW: 41,
        (None,) * 3: 1,
    }
    assert to_multiset(
        folder.read(RUNS).filter("run_id = 'mistake'").select("event", "rows")
    ) == to_multiset([("loaded", 3), ("rolled_back", 3)])
    assert (set(tmp_path.glob("table/purchases/*")) != paths_before) == compacted


def test_interrupted_or_ambiguous_rollback_leaves_table_unchanged(
    folder, tmp_path, monkeypatch
):
    def assert_rollback_fails(run_id: str, error_type: type, message: str) -> None:
        version = folder.current().number
        with pytest.raises(error_type, match=message):
            roll_back_run(folder, run_id, str(tmp_path / "export"))
        assert folder.current().number == version

    def raise_interrupted(*_):
        raise InterruptedError("stopped")

    assert_rollback_fails("unknown", ValueError, "No run")
    with pytest.raises(ValueError, match="used before"):
        PurchaseRun(folder, "first").append(folder.read(PURCHASES))
    with monkeypatch.context() as patch:
        patch.setattr(purchase_runs, "_record", raise_interrupted)
        assert_rollback_fails("mistake", InterruptedError, "stopped")

    correction = ("2", "A", "corrected", *LINE[3:], "f", LOADED_ROW[4])
    merge_purchases(frame(folder.spark, [correction], schemas.PURCHASE_FEED), folder)
    assert_rollback_fails("mistake", RuntimeError, "Only 2 of the 3 rows")
    deduplicate_purchases(folder)
    assert_rollback_fails("last", RuntimeError, "deduplicated")


def test_cli_intake_and_rollback(spark, tmp_path):
    upload_arg = f"--upload_path={write_input_files(tmp_path / 'in', PURCHASE_FILES)}"
    path_args = [f"--table_path={tmp_path}/table", f"--export_path={tmp_path}/export"]
    assert (
        cli.main(["intake", upload_arg, "--run_id=a", *path_args])
        == cli.SOME_FILES_REFUSED
    )
    assert to_multiset(read_export(spark, f"{tmp_path}/export")) == {EXPORTED_ROW: 2}
    assert cli.main(["rollback", "--run_id=a", *path_args]) == cli.SUCCESS
    assert read_export(spark, f"{tmp_path}/export").isEmpty()
