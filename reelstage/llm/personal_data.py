"""Detect PII using regex matching, validation and context-based scoring.

All logic runs as row-level Spark SQL expressions, with no shuffles or Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    forall,
    get,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from reelstage.llm.corpus import text_or_empty, read_corpus_table

_SPANS_SCHEMA = "array<struct<start:long,rank:int,end:long,kind:string,score:double>>"
# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_CONTEXT_CHARS = 40
_CONTEXT_BONUS, _CONTEXT_PENALTY = 0.35, 0.2
# Context words suggesting that a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|isbn|order|invoice|serial|sku|checksum|commit|sample|dummy"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        F.length(_extract_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    compact = replace(value, lit(" "), lit(""))
    rotated = concat(substring(compact, 5, 40), substring(compact, 1, 4))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one kind of PII.

    ``pattern`` matches candidate spans and ``confirms`` validates them. A valid span has the base
    ``score``, which is boosted if a ``context`` word appears nearby. ``trigger`` is a cheap
    prefilter regex: texts that don't match it can't contain a span and are skipped.
    """

    name: str
    trigger: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str


# Lookbehinds and possessive quantifiers keep matching linear on very long runs of one character.
def _iban_pattern() -> str:
    """Build the IBAN regex, using exact lengths for known countries to exclude trailing words."""
    country_patterns = "|".join(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    fallback_pattern = (
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
    )
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{country_patterns}|{fallback_pattern})\b"


BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.85,
        "e-?mail|mail|contact|write|correo|courriel",
    ),
    PiiRecognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        0.7,
        "ip|ipv4|address|host|server|client|login",
    ),
    PiiRecognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _passes_luhn,
        0.75,
        "card|credit|debit|visa|mastercard|amex|payment|karte|carte|tarjeta",
    ),
    PiiRecognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        0.75,
        "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    PiiRecognizer(
        "iban",
        "[0-9]",
        _iban_pattern(),
        _passes_mod_97,
        0.85,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    PiiRecognizer(
        "ssn",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    PiiRecognizer(
        "local_phone",
        "[0-9]",
        r"(?<![0-9+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
        lambda value: _extract_digits(value).rlike("^[2-9]"),
        0.4,
        "phone|telephone|tel|call|mobile|fax",
    ),
    PiiRecognizer(
        "secret",
        "[0-9]",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        0.3,
        "token|secret|password|passwd|api[_ -]?key|access[_ -]?key|bearer",
    ),
)


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Matches of one kind are
    leftmost and non-overlapping, and a match that fails validation is not retried as a shorter
    span. Spans are sorted by start, then by the order of ``kinds``. Context alone can raise a
    low-scoring match above the default ``min_score``, but never lowers a ``BASE_RECOGNIZERS``
    match below it.

    Null or empty text has no spans, and long text is not truncated. Each input row produces one
    output row, including duplicates. Other columns are preserved; an existing ``spans`` column is
    replaced.
    """
    text = text_or_empty("text")
    empty_spans = array().cast(_SPANS_SCHEMA)
    span_arrays = []
    for trigger in dict.fromkeys(recognizer.trigger for recognizer in kinds):
        spans = [
            _find_spans(text, r, rank)
            for rank, r in enumerate(kinds)
            if r.trigger == trigger
        ]
        span_arrays.append(
            when(text.rlike(trigger), concat(*spans)).otherwise(empty_spans)
        )
    filtered_spans = F.filter(
        concat(empty_spans, *span_arrays), lambda span: span["score"] >= min_score
    )
    fields = ["kind", "start", "end", "score"]
    sorted_spans = transform(
        sort_array(filtered_spans), lambda s: struct(*(s[f].alias(f) for f in fields))
    )
    return docs.withColumn("spans", sorted_spans)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document counts and a digest of base spans, plus all spans and the top score."""
    spans_df = find_personal_data(read_corpus_table(spark, sf_dir, "documents"))

    def filter_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    base_names = [recognizer.name for recognizer in BASE_RECOGNIZERS]
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        sha2(format_spans(filter_by_kind(*base_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max(col("spans.score")).alias("top_score"),
    )


def _find_spans(text: Column, recognizer: PiiRecognizer, rank: int) -> Column:
    """Return a recognizer's valid, scored spans, deriving offsets from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = get(matches, i)
            before = right(get(gaps, i), lit(_CONTEXT_CHARS))
            after = left(get(gaps, i + 1), lit(_CONTEXT_CHARS))
            span = struct(
                (end - F.length(value)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.name).alias("kind"),
                _score_span(recognizer, concat_ws(" ", before, after)).alias("score"),
            )
            return when(recognizer.confirms(value), span)

        offset_deltas = transform(
            matches, lambda m, i: (F.length(get(gaps, i)) + F.length(m)).cast("long")
        )
        return F.filter(
            transform(_let(offset_deltas, _prefix_sums), build_span),
            lambda s: s.isNotNull(),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return _let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_span(recognizer: PiiRecognizer, context: Column) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    adjustment = _CONTEXT_BONUS * has_keyword(
        recognizer.context
    ) - _CONTEXT_PENALTY * has_keyword(_NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            totals, lambda n, i: n + coalesce(get(totals, i - stride), lit(0))
        )

    steps = sequence(lit(0), floor(log2(size(numbers))).cast("int"))
    return aggregate(steps, numbers, add_shifted)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), lambda bound: body(bound))[0]
