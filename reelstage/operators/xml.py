"""Extract columns from XML documents.

Paths are case-sensitive and relative to the root element, whose name is ignored. A path resolves to
the text of the first matching element, up to its first child element, with entities and CDATA
resolved and whitespace preserved. A missing or empty element yields null. Namespaced elements never
match, including those in a default or inherited namespace, and an undeclared prefix makes the
document malformed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, lit, raise_error, when

from reelstage.functions import xml
from reelstage.functions.values import null_if_empty
from reelstage.operators.columns import with_column_no_pushdown


def xml_to_struct(
    df: DataFrame,
    source: str,
    paths: Mapping[str, str],
    target: str,
    *,
    strict: bool = True
) -> DataFrame:
    """Add a struct with one string field per entry of ``paths``, parsing each document once.

    A null or malformed document fails the job if ``strict``, and yields a null struct otherwise.
    """
    xml_paths = list(paths.values())
    packed = df.withColumn("_packed", xml.pack_texts(col(source), xml_paths))
    fast_path_texts, fallback_xml = xml.unpack_texts(col("_packed"), xml_paths)
    parsed = with_column_no_pushdown(
        packed,
        "_texts",
        coalesce(fast_path_texts, xml.parse_texts(fallback_xml, xml_paths)),
    )

    texts = col("_texts")
    fields = (
        null_if_empty(get(texts, index)).alias(name) for index, name in enumerate(paths)
    )
    struct = when(texts.isNotNull(), F.struct(*fields))
    if strict:
        raw_xml = coalesce(col(source), lit("null"))
        struct = struct.otherwise(
            raise_error(concat(lit("Not well-formed XML: "), raw_xml))
        )
    return parsed.withColumn(target, struct).drop("_packed", "_texts")


def xml_first_text(
    df: DataFrame, source: str, path: str, target: str, *, strict: bool = True
) -> DataFrame:
    """Add a column with the text of the first element matching ``path``."""
    parsed = xml_to_struct(df, source, {"text": path}, target, strict=strict)
    return parsed.withColumn(target, col(target)["text"])
