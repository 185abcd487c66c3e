"""Column expressions for extracting element text and paths from XML documents.

Spark's ``from_xml`` ignores the case of names, accepts junk after the root and returns markup as
text; its ``xpath`` functions parse once per field and fail the job on a malformed document. Typical
machine-generated documents therefore take a fast path: one regex pass in the JVM validates them
and extracts their fields. Anything else (comments, CDATA, namespaces, repeated or reordered
fields, malformed markup) falls back to Python's standard parser, in Arrow batches.
"""

import itertools
import re
import string
from collections.abc import Callable, Iterator, Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    get,
    lit,
    ltrim,
    regexp_replace,
    replace,
    split,
    when,
)

# Java matches explicitly listed characters with a lookup table, several times faster than ranges.
_NAME = rf"[{string.ascii_letters}_][{string.ascii_letters}{string.digits}_.\-]*"
_ASCII = "[{}]*".format(
    re.escape("".join(c for c in string.printable if c not in "<>&\r\x0b\x0c"))
)
_NON_ASCII = r"[\x80-\x{D7FF}]+"
_TEXT = f"{_ASCII}(?:(?:&amp;|{_NON_ASCII}){_ASCII})*+"
_INDENT = r"[ \t\n]*"
# Quoted printable ASCII, excluding "<" and entity or character references.
_ATTRIBUTE_VALUE = r"""(?:"[ !#-%'-;=-~]*+"|'[ -%(-;=-~]*+')"""
# Attribute names are compared pairwise, so elements with more attributes fall back to the parser.
_MAX_PLAIN_ATTRIBUTES = 8
_DECLARATION = (
    rf'(?:<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")? ?\?>{_INDENT})?+'
)


def pack_texts(document: Column, paths: Sequence[str]) -> Column:
    """Run the fast-path regex once and pack the result into a string for :func:`unpack_texts`."""
    # Build a tree of element names from the paths; each node's groups capture its text.
    tree: dict = {}
    for index, path in enumerate(paths):
        node = {"children": tree}
        for name in _split_path(path):
            node = node["children"].setdefault(name, {"children": {}, "groups": []})
        node["groups"].append(f"field{index}")
    tags = (f"tag{number}" for number in itertools.count())
    start_tag = f"<(?<root>{_NAME}){_attributes_pattern(tags)}>"
    children = _children_pattern(tree, tags)
    root_pattern = rf"{start_tag}{_INDENT}{children}</\k<root>(?<end>>){_INDENT}"
    # Fast-path text never contains "<" or ">", so "<" delimits the values and ">" marks a match.
    replacement = (
        "${end}"
        + "".join(f"${{field{index}}}<" for index in range(len(paths)))
        + "${other}"
    )
    return regexp_replace(
        document,
        rf"\A(?:{_DECLARATION}{root_pattern}\z|(?<other>(?s:.++)))",
        replacement,
    )


def unpack_texts(packed: Column, paths: Sequence[str]) -> tuple[Column, Column]:
    """Return ``(text values, null)`` if the fast path matched, otherwise ``(null, document)``."""
    is_match = packed.startswith(">")
    unescaped = replace(ltrim(packed, lit(">")), lit("&amp;"), lit("&"))
    document = get(split(packed, "<", len(paths) + 1), len(paths))
    return when(is_match, split(unescaped, "<")), when(~is_match, document)


def parse_texts(document: Column, paths: Sequence[str]) -> Column:
    """Extract the text of the first element at each path with a full parse; null if malformed."""
    split_paths = [_split_path(path) for path in paths]

    def extract_texts(root: Element) -> list[str | None]:
        texts = []
        for segments in split_paths:
            elements = [root]
            for name in segments:
                elements = [
                    child
                    for parent in elements
                    for child in parent
                    if child.tag == name
                ]
            texts.append(elements[0].text if elements else None)
        return texts

    return _make_parser_udf(extract_texts, namespaces=True)(document)


def document_skeleton(document: Column) -> Column:
    """Strip plain text from a document, preserving its elements and well-formedness.

    Documents from one producer share a handful of skeletons, so few need to be parsed.
    """
    has_only_tags_and_text = ~(document.contains("<!") | document.contains("<?"))
    skeleton = regexp_replace(document, f">(?!<){_TEXT}<", "><")
    return when(has_only_tags_and_text, skeleton).otherwise(document)


def element_paths(document: Column) -> Column:
    """Return the path of every element below the root, including duplicates; null if malformed."""

    def collect_paths(root: Element) -> list[str]:
        paths = []
        stack = [(child.tag, child) for child in root]
        while stack:
            path, element = stack.pop()
            paths.append(path)
            stack.extend((f"{path}/{child.tag}", child) for child in element)
        return paths

    return _make_parser_udf(collect_paths, namespaces=False)(document)


def _split_path(path: str) -> list[str]:
    """Split a path into element names and validate them."""
    names = path.split("/")
    if not all(re.fullmatch(r"[^\W\d][\w.-]*", name) for name in names):
        raise ValueError(f"{path!r} is not a list of element names joined by '/'.")
    return names


def _children_pattern(tree: dict, tags: Iterator[str]) -> str:
    """Build a regex for the target elements, in order and at most once each, among other ones."""
    if not tree:
        return ""
    target_names = "|".join(map(re.escape, tree))

    def other_elements_pattern() -> str:
        return f"(?:(?!</|<(?:{target_names})[ />]){_any_element_pattern(2, tags)}{_INDENT})*+"

    pattern = other_elements_pattern()
    for name, node in tree.items():
        text = _TEXT if node["groups"] else _INDENT
        for group in node["groups"]:
            text = f"(?<{group}>{text})"
        content = text + _children_pattern(node["children"], tags)
        tag = re.escape(name)
        pattern += (
            f"(?:<{tag}{_attributes_pattern(tags)}(?:>{content}</{tag}>|/>){_INDENT})?+"
        )
    return pattern + other_elements_pattern()


def _any_element_pattern(max_depth: int, tags: Iterator[str]) -> str:
    """Build a regex for any element nested up to ``max_depth``; ``tags`` supplies group names."""
    group = next(tags)
    children = (
        f"(?:{_any_element_pattern(max_depth - 1, tags)}{_INDENT})*+"
        if max_depth > 1
        else ""
    )
    return rf"<(?<{group}>{_NAME}){_attributes_pattern(tags)}(?:>{_TEXT}{children}</\k<{group}>>|/>)"


def _attributes_pattern(tags: Iterator[str]) -> str:
    """Build a regex for a start tag's attributes that rejects duplicate names."""
    group = next(tags)
    duplicate = rf"(?: ++(?!\k<{group}>=){_NAME}={_ATTRIBUTE_VALUE})*+ ++\k<{group}>="
    attribute = f" ++(?!xmlns=)(?<{group}>{_NAME})={_ATTRIBUTE_VALUE}(?!{duplicate})"
    return f"(?:(?= )(?:{attribute}){{0,{_MAX_PLAIN_ATTRIBUTES}}}+ *+)?+"


def _make_parser_udf(
    extract_fn: Callable[[Element], list], *, namespaces: bool
) -> Callable:
    """Create an Arrow UDF that applies ``extract_fn`` to the root of each well-formed document."""

    def parse(document: str) -> list | None:
        # With namespaces enabled, names are prefixed by their URI, if any; otherwise unchanged.
        builder = TreeBuilder()
        parser = expat.ParserCreate(None, "}" if namespaces else None)
        parser.StartElementHandler = builder.start
        parser.EndElementHandler = builder.end
        parser.CharacterDataHandler = builder.data
        try:
            parser.Parse(document, True)
        except expat.ExpatError:
            return None
        return extract_fn(builder.close())

    def parse_xml(documents: pa.Array) -> pa.Array:
        texts = documents.to_numpy(zero_copy_only=False)
        return pa.array(
            [parse(text) if text else None for text in texts], pa.list_(pa.string())
        )

    return arrow_udf(parse_xml, "array<string>")
