"""Tests for schema evolution of staged logs. All logs are synthetic."""

import pytest

from reelstage import schemas
from reelstage.plans.log_schemas import (
    BASIC_FIELDS,
    SESSION_FIELDS,
    EvolvingLogs,
    LogField,
    SchemaError,
)
from reelstage.plans.logs import LOG_QUARANTINE, stage_logs
from reelstage.sources.files import read_avro
from tests.sample_files import LOG_FILES, EXPECTED_LOGS, write_input_files
from tests.support import to_multiset, frame, snapshot

SECONDS = {"042": 42, "-1": None, "1234567890": None}
NEW_SCHEMA_TEMPLATE = "<r><log><appVersion>2</appVersion><session><seconds>{}</seconds></session></log></r>"
NEW_SCHEMA_LOGS = [
    (text, *[None] * 6, "2", seconds) for text, seconds in SECONDS.items()
]


@pytest.fixture
def feed(spark):
    rows = [(text, NEW_SCHEMA_TEMPLATE.format(text)) for text in SECONDS] + [
        ("cut", "<r>"),
        ("none", None),
    ]
    return frame(spark, [(*row, "f", None) for row in rows], schemas.LOG_FEED)


@pytest.fixture
def staged(spark, tmp_path) -> EvolvingLogs:
    return EvolvingLogs(spark, str(tmp_path / "logs"), str(tmp_path / "quarantine"))


def test_adding_fields_to_staged_logs_keeps_readers_compatible(
    spark, staged, feed, tmp_path
):
    stage_logs(
        spark, write_input_files(tmp_path / "in", LOG_FILES), str(tmp_path / "logs")
    )
    before = snapshot(tmp_path / "logs")
    assert (
        staged.append(feed, SESSION_FIELDS)
        == staged.append(feed, SESSION_FIELDS[::-1])
        == 2
    )
    assert before.items() < snapshot(tmp_path / "logs").items()
    assert staged.schemas() == [BASIC_FIELDS, SESSION_FIELDS]

    v1_rows = [(*log, None, None, 1) for log in EXPECTED_LOGS]
    v2_rows = [(*log, 2) for log in NEW_SCHEMA_LOGS] * 2
    assert to_multiset(staged.read()) == to_multiset(v1_rows + v2_rows)
    old_schema_df = read_avro(spark, str(tmp_path / "logs"), schemas.STAGED_LOGS)
    assert to_multiset(old_schema_df) == to_multiset(
        row[:7] for row in v1_rows + v2_rows
    )
    staged.check_readers()
    quarantined_df = staged.quarantine.read(LOG_QUARANTINE)
    assert to_multiset(quarantined_df) == {
        ("cut", "f", "<r>"): 2,
        ("none", "f", None): 2,
    }


def test_breaking_schema_changes_are_rejected(staged, feed, tmp_path):
    staged.append(feed, SESSION_FIELDS)
    before, (*other_fields, last_field) = snapshot(tmp_path), SESSION_FIELDS
    for fields in (
        BASIC_FIELDS,
        [*other_fields, last_field._replace(kind="string")],
        [*other_fields, last_field._replace(path="log/seconds")],
        [*SESSION_FIELDS, LogField("Device", "log/model")],
        [*SESSION_FIELDS, LogField("load", "log/load", "float")],
    ):
        with pytest.raises(SchemaError):
            staged.append(feed, fields)
    with pytest.raises(SchemaError):
        staged.read(2)
    assert snapshot(tmp_path) == before
