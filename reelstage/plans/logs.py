"""The log job: parse XML review logs into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelstage import schemas
from reelstage.operators.cleaning import empty_to_null, parse_date
from reelstage.operators.columns import flatten_struct
from reelstage.operators.versions import get_latest_records
from reelstage.operators.xml import xml_to_struct
from reelstage.parallel import run_in_parallel
from reelstage.plans.screening import Screened, coalesce_record_error, validate_files
from reelstage.sources.csv_layout import NamedLayout
from reelstage.sources.datasets import read_table
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.files import AVRO_FORMAT, STANDARD, Dialect, write_avro
from reelstage.sources.scratch import scratch_path, materialize
from reelstage.sources.storage import Location
from reelstage.sources.versioned import Table, TableFolder

LOG_LAYOUT = NamedLayout(schemas.RAW_LOGS.names)
# XML path of each staged column, relative to the root element.
LOG_PATHS = {
    "log_date": "log/logDate",
    "device": "log/device",
    "location": "log/location",
    "os": "log/os",
    "ip": "log/ipAddress",
    "phone_number": "log/phoneNumber",
}

FLAGGED_LOGS = Table(
    "logs",
    schemas.schema(
        schemas.string_schema(["id_review", "source_file"]),
        schemas.LOG_FIELDS,
        malformed=schemas.FLAG,
    ),
    AVRO_FORMAT,
)
LOG_QUARANTINE = Table(
    "quarantine", schemas.string_schema(["id_review", "source_file", "log"])
)


def stage_logs(
    spark: SparkSession,
    input_file: str,
    output_path: str,
    *,
    dialect: Dialect = STANDARD,
    report_path: str | None = None,
) -> DataFrame:
    """Parse logs from a CSV file or directory and write them to a new directory of Avro files.

    A file with a malformed header, record or document is rejected entirely. The returned report
    identifies rejected files and is saved to ``report_path``. If ``output_path`` exists, the job
    fails without making changes.
    """
    if Location(spark, output_path).exists():
        raise FileExistsError(output_path)
    validation_result = screen_logs(Deliveries(spark, input_file, dialect))
    return validation_result.stage(
        lambda logs: write_avro(logs, output_path), report_path
    )


def screen_logs(files: Deliveries) -> Screened:
    """Parse and validate logs, accepting only files in which every document is well-formed."""
    parse_error = when(col("malformed"), "null or malformed document")

    def validate_records(logs: DataFrame) -> DataFrame:
        return parse_logs(logs).select(
            *schemas.STAGED_LOGS.names,
            "source_file",
            coalesce_record_error(logs, parse_error).alias("fault"),
            lit(False).alias("dropped"),
        )

    return validate_files(files, LOG_LAYOUT, validate_records)


def extract_fields(logs: DataFrame) -> DataFrame:
    """Add the six fields as strings and a ``malformed`` flag; malformed logs get null fields."""
    parsed = xml_to_struct(logs, "log", LOG_PATHS, "info", strict=False)
    return flatten_struct(parsed.withColumn("malformed", col("info").isNull()), "info")


def parse_logs(logs: DataFrame) -> DataFrame:
    """Add the six typed fields and ``malformed``. Invalid dates become null but aren't flagged."""
    return parse_date(extract_fields(empty_to_null(logs, ["id_review"])), "log_date")


def get_latest_logs(logs: DataFrame) -> DataFrame:
    """Return the latest unparsed ``log`` for each review id, even if it is malformed."""
    versions = empty_to_null(logs.filter(col("id_review") != ""), ["log"])
    order_by = ["arrived_at", "log"]
    return get_latest_records(
        versions.select("id_review", *order_by), ["id_review"], order_by
    ).drop("arrived_at")


def parse_for_quarantine(logs: DataFrame) -> DataFrame:
    """Parse logs, keeping the raw text in ``log`` only for malformed documents."""
    return parse_logs(logs).withColumn("log", when(col("malformed"), col("log")))


def stage_logs_with_quarantine(logs: DataFrame, store: TableFolder) -> None:
    """Stage every log as Avro, flagging malformed documents and quarantining their raw text."""
    parsed = materialize(parse_for_quarantine(logs))
    with store.change() as draft:
        run_in_parallel(
            logs.sparkSession,
            lambda: draft.append(FLAGGED_LOGS, parsed),
            lambda: draft.append(LOG_QUARANTINE, parsed.filter("malformed")),
        )


def log_staging_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full log feed without rejecting any files, and return the staged table."""
    store = TableFolder(spark, scratch_path(spark, "logs"))
    stage_logs_with_quarantine(read_table(spark, data_dir, "log_reviews"), store)
    return store.read(FLAGGED_LOGS)
