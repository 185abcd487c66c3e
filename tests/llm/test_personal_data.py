"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

from reelstage.llm.personal_data import (
    BASE_RECOGNIZERS,
    find_personal_data,
    personal_data_report,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)
from tests.support import physical_plan


def passes_luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options):
    rows_by_id = collect_by_id(find_personal_data(documents(spark, texts), **options))
    return [rows_by_id[doc_id].spans for doc_id in range(len(texts))]


def test_base_recognizers_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+1 (2",
        "4111 1111 1111 1111",
        "1.2.",
        "255.0",
        "256",
    ]
    fragments += ["🎬", "é", "_x", "7", "0000", " order ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    actual = [
        [tuple(s)[:3] for s in spans]
        for spans in collect_spans(spark, texts, kinds=BASE_RECOGNIZERS)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_applies_validators_and_context_scoring(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "pay GB82 WEST 1234 5698 7654 33 now": [],
        "card 4111111111111111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.55)],
        "card 4111111111111112": [],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "part 123-45-6789": [],
        'token = "0123456789abcdef0123456789abcdef"': [("secret", 0.65)],
        "commit 0123456789abcdef0123456789abcdef": [],
    }
    actual = [
        [(s.kind, s.score) for s in spans]
        for spans in collect_spans(spark, list(expected))
    ]
    assert actual == list(expected.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = ["a" * 300_000 + " @", "1" * 300_000, "1 " * 100_000, "10.0.0.1, " * 5000]
    spans_per_doc = collect_spans(spark, texts)
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 5000]
    assert spans_per_doc[3][-1].start == 49_990


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark):
    result_df = find_personal_data(make_edge_case_documents(spark))
    assert [(row.spans, row.score) for row in result_df.collect()] == [
        ([], "score")
    ] * len(EDGE_CASE_ROWS)
    assert not re.search("Python|Exchange", physical_plan(result_df))
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_report_counts_and_lists_spans(spark, tmp_path):
    documents(spark, ["é a@b.co 1.2.3.4", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = collect_by_id(personal_data_report(spark, str(tmp_path)))
    expected_spans = "email:2:8,ip:9:16"
    assert report[0][1:7] == (
        1,
        1,
        0,
        0,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert report[1][1:7] == (0, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_iban_span_ends_at_country_specific_length(spark):
    # A published example IBAN, not a real account.
    texts = [
        f"BE68 5390 0754 7034{suffix}"
        for suffix in ("", " BIC GKCCBEBB", " EUR", " 2020")
    ]
    for row in find_personal_data(documents(spark, texts)).collect():
        assert [
            (span.start, span.end) for span in row.spans if span.kind == "iban"
        ] == [(0, 19)]
