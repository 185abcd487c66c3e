"""Review job: label each review as positive or not using keyword matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstage import schemas
from reelstage.functions import text
from reelstage.operators.cleaning import empty_to_null
from reelstage.operators.versions import get_latest_records
from reelstage.plans.screening import Screened, validate_files
from reelstage.sources.csv_layout import NamedLayout
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.files import STANDARD, Dialect, write_avro
from reelstage.sources.storage import Location

REVIEW_LAYOUT = NamedLayout(schemas.RAW_REVIEWS.names)
# Sort columns for selecting a review's latest version. The string columns are only tie-breakers.
VERSION_ORDER = ["arrived_at", "review_str", "cid"]


def stage_reviews(
    spark: SparkSession,
    input_file: str,
    output_path: str,
    *,
    keywords: Sequence[str] = (text.KEYWORD,),
    dialect: Dialect = STANDARD,
    report_path: str | None = None,
) -> DataFrame:
    """Label the reviews in a CSV file or directory and write them as Avro to a new directory.

    A file with an invalid header or record is rejected entirely. The returned report identifies
    these files and is saved to ``report_path``. If ``output_path`` exists, the job fails without
    making changes.
    """
    if Location(spark, output_path).exists():
        raise FileExistsError(f"{output_path} already exists.")
    validation_result = screen_reviews(Deliveries(spark, input_file, dialect), keywords)
    return validation_result.stage(
        lambda labels: write_avro(labels, output_path), report_path
    )


def screen_reviews(
    files: Deliveries, keywords: Sequence[str] = (text.KEYWORD,)
) -> Screened:
    """Label incoming reviews, rejecting any file that contains an invalid record."""

    def label_and_validate(reviews: DataFrame) -> DataFrame:
        labels = label_reviews(reviews, keywords, keep=["source_file", "record_fault"])
        return labels.withColumnRenamed("record_fault", "fault").withColumn(
            "dropped", lit(False)
        )

    return validate_files(files, REVIEW_LAYOUT, label_and_validate)


def label_reviews(
    reviews: DataFrame,
    keywords: Sequence[str] = (text.KEYWORD,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``cid``, ``id_review``, ``positive_review`` and the ``keep`` columns for every row.

    Matching is deliberately naive: ``not good`` is positive, while ``good.`` is not.
    """
    label = text.positive_review(col("review_str"), keywords).alias("positive_review")
    return empty_to_null(reviews, ["cid", "id_review"]).select(
        "cid", "id_review", label, *keep
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review with an ID, adding its ``positive_review`` label."""
    versions = empty_to_null(
        reviews.filter(col("id_review") != ""), ["cid", "review_str"]
    )
    latest = get_latest_records(
        versions.select("id_review", *VERSION_ORDER), ["id_review"], VERSION_ORDER
    )
    return latest.withColumn("positive_review", text.positive_review(col("review_str")))
