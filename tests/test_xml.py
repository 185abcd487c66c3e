import random
from collections import Counter
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from reelstage.functions import xml
from reelstage.operators.xml import xml_first_text, xml_to_struct
from tests.awkward_archive import DOCUMENTS
from tests.support import frame, physical_plan

PATHS = {"top": "log", "a": "log/a", "b": "log/b", "deep": "log/b/c", "again": "log/a"}
TEXTS = ["", "", "", "x", "x", " y ", "é &amp; 映", "&amp;lt;", "\n  "]
RARE_TEXTS = [
    "&lt;",
    "&#65;",
    "<![CDATA[<z>]]>",
    "<!--c-->",
    "a\r\nb",
    "🎬",
    ">",
    "]]>",
    "\x01",
    "\ufffe",
]
ATTRIBUTES = [
    " k='v'",
    ' k=">"',
    ' l="it\'s"',
    "  kl=''",
    ' m="&amp;"',
    ' n="<"',
    "\no='é'",
    " ",
]


def random_document(rng: random.Random) -> str:
    """Generate a random XML document; about 25% get a deliberate single-character mutation."""

    def random_text() -> str:
        return rng.choice(RARE_TEXTS if rng.random() < 0.03 else TEXTS)

    def build_element(tag: str, depth: int) -> str:
        start_tag = tag + "".join(
            rng.choices(ATTRIBUTES, k=rng.choice([0] * 40 + [1, 1, 2, 3]))
        )
        if rng.random() < 0.1:
            return f"<{start_tag}/>"
        options = (
            [["log"], ["log", "log"], ["x", "log"]]
            if depth == 0
            else [["a", "b"], ["c"], []]
        )
        child_tags = rng.choice(
            options + [rng.choices(["a", "A", "ab", "b", "c", "x.y"], k=2)]
        )
        children = (
            [build_element(child, depth + 1) for child in child_tags]
            if depth < 3
            else []
        )
        if depth and rng.random() < 0.3 * depth:
            children = []
        content = random_text() if not children or rng.random() < 0.1 else ""
        return f"<{start_tag}>{content}{''.join(children)}</{tag}>"

    document = build_element(rng.choice(["r", "log"]), 0)
    index = rng.randrange(len(document) + 1)
    if rng.random() < 0.25:
        return (
            document[:index]
            + rng.choice(["", "<", "&", "/", " ", "1"])
            + document[index + 1 :]
        )
    return document


def try_parse_xml(document):
    try:
        return ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    xml_documents = [random_document(rng) for _ in range(20_000)] + DOCUMENTS
    return frame(spark, [(document,) for document in xml_documents], "log string")


def test_extracted_text_matches_element_tree(documents):
    for row in xml_to_struct(documents, "log", PATHS, "found", strict=False).collect():
        root = try_parse_xml(row.log)
        expected = root is not None and {
            name: root.findtext(path) or None for name, path in PATHS.items()
        }
        assert (row.found.asDict() if row.found else False) == expected, row.log


def test_paths_do_not_match_namespaced_elements(spark):
    cases = {
        '<r xmlns="u"><log><a>x</a></log></r>': (None,),
        '<r><log><a xmlns="u">x</a><a>y</a></log></r>': ("y",),
        '<r xmlns="u"><log xmlns=""><a>x</a></log></r>': ("x",),
        '<p:r xmlns:p="u"><log><p:a>x</p:a><a p:k="1">y</a></log></p:r>': ("y",),
        "<r><log><a>x</a><p:b/></log></r>": None,
    }
    logs_df = frame(spark, zip(cases), "log string")
    parsed_df = xml_to_struct(logs_df, "log", {"a": "log/a"}, "found", strict=False)
    assert dict(parsed_df.collect()) == cases


def test_documents_cover_regex_fast_path_and_parser_fallback(documents):
    paths = list(PATHS.values())
    regex_texts, _ = xml.unpack_texts(xml.pack_texts(col("log"), paths), paths)
    assert 2_000 < documents.filter(regex_texts.isNotNull()).count() < 18_000


def test_attributes_use_fast_path_unless_malformed_or_too_many(spark):
    many_attrs = "".join(f' k{i}="v"' for i in range(50))
    cases = {
        ' k="1"': (True, "x"),
        """ k='1'  kl="2" """: (True, "x"),
        many_attrs: (False, "x"),
        ' k="1" l="2" k="3"': (False, None),
        ' k="1"l="2"': (False, None),
        " k=1": (False, None),
    }
    rows = [
        (attrs, f"<r{attrs}><log{attrs}><z{attrs}/><a{attrs}>x</a></log></r>")
        for attrs in cases
    ]
    logs_df = frame(spark, rows, "tail string, log string")
    regex_texts, _ = xml.unpack_texts(xml.pack_texts(col("log"), ["log/a"]), ["log/a"])
    parsed_df = xml_first_text(logs_df, "log", "log/a", "a", strict=False)
    results = parsed_df.select("tail", regex_texts.isNotNull(), "a").collect()
    assert {
        attrs: (used_fast_path, text) for attrs, used_fast_path, text in results
    } == cases


def test_document_skeleton_preserves_elements_and_well_formedness(documents):
    def iter_paths(element, prefix=""):
        for child in element:
            yield prefix + child.tag
            yield from iter_paths(child, f"{prefix}{child.tag}/")

    for document, actual_paths in documents.select(
        "log", xml.element_paths(xml.document_skeleton(col("log")))
    ).collect():
        root = try_parse_xml(document)
        assert (actual_paths is None) == (root is None), document
        assert root is None or Counter(actual_paths) == Counter(
            iter_paths(root)
        ), document


def test_parses_large_and_deeply_nested_documents(spark):
    long_xml = (
        "<r><log>"
        + "<x>t</x>" * 50_000
        + "<a>"
        + "w &amp; " * 50_000
        + "</a></log></r>"
    )
    deep_xml = "<r><log>" + "<x>" * 5_000 + "</x>" * 5_000 + "<a>end</a></log></r>"
    parsed_df = xml_first_text(
        frame(spark, [(long_xml,), (deep_xml,)], "log string"), "log", "log/a", "a"
    )
    assert [row.a for row in parsed_df.collect()] == ["w & " * 50_000, "end"]


def test_external_entities_are_not_resolved(spark, tmp_path):
    # Dummy secret used as the target of an XML external entity (XXE) attack.
    (tmp_path / "secret").write_text("hidden")
    doctype = f'<!DOCTYPE r [<!ENTITY own "Own"><!ENTITY file SYSTEM "file://{tmp_path}/secret">]>'
    logs_df = frame(spark, [(doctype + "<r><log>&own;&file;</log></r>",)], "log string")
    assert xml_first_text(logs_df, "log", "log", "text").first().text == "Own"


@pytest.mark.parametrize("document", [None, "", "<r><log>"])
def test_strict_parsing_raises_on_malformed_xml(spark, document):
    with pytest.raises(Exception, match="Not well-formed XML"):
        xml_first_text(
            frame(spark, [(document,)], "log string"), "log", "log/a", "a"
        ).collect()


def test_rejects_unsupported_xpath_syntax(spark):
    with pytest.raises(ValueError):
        xml_first_text(frame(spark, [], "log string"), "log", "log//a[1]", "a")


def test_filter_does_not_reparse_xml(spark):
    logs_df = spark.range(3).select(col("id").cast("string").alias("log"))
    parsed_df = xml_to_struct(logs_df, "log", PATHS, "found", strict=False)
    plan = physical_plan(
        parsed_df.filter("found.a IS NOT NULL AND found.b = 'x'").select("found.*")
    )
    assert plan.count("regexp_replace(") == 1 and plan.count("EvalPython") == 1
