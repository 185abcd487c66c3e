"""Schema evolution for staged logs stored in a single directory of Avro files.

::

    <path>/schema-1-*.avro
    <path>/schema-2-*.avro
    <path>/_schemas/0002.avsc     all fields nullable, annotated with their source XML paths

A new schema may only add fields. Avro schema resolution then lets a reader use any schema version
to read all files, so no file is ever rewritten. Concurrent appends are not supported.
"""

import json
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from reelstage import schemas
from reelstage.functions import values
from reelstage.functions.fingerprints import fingerprint, row_hashes
from reelstage.operators.xml import xml_to_struct
from reelstage.plans.logs import LOG_PATHS, LOG_QUARANTINE
from reelstage.sources.datasets import read_table
from reelstage.sources.files import AVRO_FORMAT, FILE_PREFIX_KEY, read_avro
from reelstage.sources.scratch import scratch_path, scratch_scope, materialize
from reelstage.sources.storage import Location
from reelstage.sources.versioned import TableFolder

_AVRO_TYPES = {
    "string": "string",
    "int": "int",
    "date": {"type": "int", "logicalType": "date"},
}
_VERSION_KEY = "schema_version"


class LogField(NamedTuple):
    """A staged column, extracted from an XML ``path`` as a ``string``, ``int`` or ``date``."""

    name: str
    path: str
    kind: str = "string"

    def value(self, text: Column) -> Column:
        """Cast text to the field's type, returning null if it is invalid.

        An ``int`` must have one to nine digits, and a ``date`` must be a valid month-first date.
        """
        if self.kind == "int":
            return when(text.rlike(r"\A[0-9]{1,9}\z"), text.cast("int"))
        return (
            values.to_date(text, values.LOG_DATE_FORMAT)
            if self.kind == "date"
            else text
        )


# Fields staged by the log job.
BASIC_FIELDS = tuple(
    LogField(field.name, LOG_PATHS[field.name], field.dataType.simpleString())
    for field in schemas.LOG_FIELDS
)
SESSION_FIELDS = (
    *BASIC_FIELDS,
    LogField("app_version", "log/appVersion"),
    LogField("session_seconds", "log/session/seconds", "int"),
)


class SchemaError(ValueError):
    """Raised when a schema is invalid, unknown or incompatible with existing readers."""


class EvolvingLogs:
    """Staged logs with versioned schemas. Existing log job output is treated as version 1."""

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str):
        self.spark = spark
        self.quarantine = TableFolder(spark, quarantine_path)
        self._folder = Location(spark, path)
        self._registry = self._folder / "_schemas"

    def schemas(self) -> list[tuple[LogField, ...]]:
        """Return the fields of each schema, excluding ``id_review``, starting with version 1."""
        avro_schemas = [
            (self._registry / name).read_text() for name in self._registry.names()
        ]
        if avro_schemas or not self._folder.names():
            return [
                _fields_from_avro_schema(avro_schema) for avro_schema in avro_schemas
            ]
        if read_avro(self.spark, self._folder.uri).schema != schemas.STAGED_LOGS:
            raise SchemaError(
                f"{self._folder.uri} holds something other than staged logs."
            )
        return [BASIC_FIELDS]

    def append(self, logs: DataFrame, fields: Sequence[LogField] = BASIC_FIELDS) -> int:
        """Append logs using the schema defined by ``fields``, and return its version.

        Null and malformed documents are quarantined with their raw text. If a field of the latest
        schema is missing or has a different type or path, :class:`SchemaError` is raised and
        nothing changes. Files become visible as Spark commits them, after all have been written.
        """
        versions = self.schemas()
        _check_schema_compatibility(fields, versions[-1] if versions else ())
        if not versions or set(fields) != set(versions[-1]):
            versions.append(tuple(fields))
        with scratch_scope(self.spark), self.quarantine.change() as draft:
            parsed = materialize(_parse(logs, versions[-1]))
            draft.append(
                LOG_QUARANTINE, parsed.filter("staged IS NULL").select("given.*")
            )
            for index in range(len(self._registry.names()), len(versions)):
                self._registry.publish_text(
                    f"{index + 1:04d}.avsc", _to_avro_schema(versions[index])
                )
            options = {
                "avroSchema": _to_avro_schema(versions[-1]),
                FILE_PREFIX_KEY: f"schema-{len(versions)}",
            }
            staged = parsed.filter("staged IS NOT NULL").select("staged.*")
            staged.write.save(self._folder.uri, AVRO_FORMAT, "append", **options)
        return len(versions)

    def read(self, version: int | None = None) -> DataFrame:
        """Read all rows using the given reader schema version, defaulting to the latest.

        ``schema_version`` identifies each row's writer schema, which shows whether a null means
        the field was missing from the log or was not yet part of the schema.
        """
        versions = dict(enumerate(self.schemas(), 1))
        fields = versions.get(len(versions) if version is None else version)
        if fields is None:
            raise SchemaError(
                f"{self._folder.uri} has only the schemas {list(versions)}."
            )
        df = self.spark.read.load(
            self._folder.uri, AVRO_FORMAT, avroSchema=_to_avro_schema(fields)
        )
        writer_version = regexp_extract("_metadata.file_name", r"\Aschema-([0-9]+)-", 1)
        return df.withColumn(
            _VERSION_KEY, coalesce(writer_version.try_cast("int"), lit(1))
        )

    def check_readers(self) -> None:
        """Verify that each older schema reads the same rows as the latest on shared columns."""
        latest = self.read()
        for version in range(1, len(self.schemas())):
            older = self.read(version)
            hashed_dfs = (
                df.withColumns(row_hashes(older.columns)) for df in (older, latest)
            )
            if len({df.agg(fingerprint()).first()[0] for df in hashed_dfs}) > 1:
                raise SchemaError(
                    f"Readers of schema {version} see other rows than newer ones."
                )


def log_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    quarantine_path: str | None = None,
    change_day: datetime = datetime(2021, 10, 1),
) -> DataFrame:
    """Stage and return the log feed, adding the session fields from ``change_day`` onward."""
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    table = EvolvingLogs(spark, scratch_path(spark, "logs"), quarantine_path)
    logs = read_table(spark, data_dir, "log_reviews")
    is_before_change = col("arrived_at") < values.time_literal(change_day)
    table.append(logs.filter(is_before_change), BASIC_FIELDS)
    table.append(logs.filter(~is_before_change), SESSION_FIELDS)
    table.check_readers()
    return table.read()


def _check_schema_compatibility(
    fields: Sequence[LogField], latest: Sequence[LogField]
) -> None:
    names = ["id_review", _VERSION_KEY, *(field.name.lower() for field in fields)]
    for name, _, kind in fields:
        is_valid_name = name.isascii() and name.isidentifier()
        if (
            not is_valid_name
            or names.count(name.lower()) > 1
            or kind not in _AVRO_TYPES
        ):
            raise SchemaError(
                f"{name!r} needs a plain, unique name and one of {[*_AVRO_TYPES]}."
            )
    if incompatible := [field.name for field in latest if field not in fields]:
        raise SchemaError(
            f"Readers rely on the name, type and path of {', '.join(incompatible)}."
        )


def _parse(logs: DataFrame, fields: Sequence[LogField]) -> DataFrame:
    """Parse each log into the ``staged`` struct, or keep the raw row in ``given`` if malformed."""
    paths = {field.name: field.path for field in fields}
    parsed = xml_to_struct(logs, "log", paths, "texts", strict=False)
    texts = col("texts")
    staged = struct(
        values.null_if_empty(col("id_review")).alias("id_review"),
        *(field.value(texts[field.name]).alias(field.name) for field in fields),
    )
    return parsed.select(
        when(texts.isNotNull(), staged).alias("staged"),
        when(texts.isNull(), struct(*LOG_QUARANTINE.schema.names)).alias("given"),
    )


def _to_avro_schema(fields: Sequence[LogField]) -> str:
    def build_nullable_field(name: str, kind: str) -> dict:
        return {"name": name, "type": ["null", _AVRO_TYPES[kind]], "default": None}

    avro_fields = [
        build_nullable_field(name, kind) | {"xmlPath": path, "kind": kind}
        for name, path, kind in fields
    ]
    record = {"type": "record", "name": "ReviewLog"}
    return json.dumps(
        record
        | {"fields": [build_nullable_field("id_review", "string"), *avro_fields]},
        indent=1,
    )


def _fields_from_avro_schema(avro_schema: str) -> tuple[LogField, ...]:
    avro_fields = json.loads(avro_schema)["fields"][1:]
    return tuple(
        LogField(field["name"], field["xmlPath"], field["kind"])
        for field in avro_fields
    )
