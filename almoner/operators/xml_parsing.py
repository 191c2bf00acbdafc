"""Extract raw element text from XML returns. Type casting and validation are left to Spark.

Documents are parsed in Arrow batches with a standards-compliant parser, because ``from_xml`` does
not meet the needs of ingestion: it accepts text after the root element, ignores case and namespace
when matching names, and cannot list paths that are not in its schema.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from xml.etree.ElementTree import Element, ParseError, fromstring
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from almoner.catalog import LAYOUTS, Field, get_layout

_VERSION_PATTERN = re.compile(r"([0-9]{4})(?:v|\Z)")

# Small output batches keep few Python objects alive, which reduces garbage collection overhead.
_DOCUMENTS_PER_BATCH = 128

# Maps an element tag to the indices of the fields whose paths end there, and to its child trie.
_PathTrie = dict[str, tuple[list[int], dict]]


def versions(documents: DataFrame) -> DataFrame:
    """Return each document's ``file_name``, ``parse_error`` (if any) and ``version_year``."""
    return extract_path_texts(documents, fields=[]).drop("matches")


def extract_path_texts(
    documents: DataFrame,
    fields: Sequence[Field],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the ``versions`` columns plus ``matches``: each field's texts in document order.

    Paths match in the root's default namespace, or in no namespace if it declares none. An element
    that is empty or has child elements yields "". ``passthrough_columns`` are copied to the output.
    """
    paths = {layout: [field.path(layout) for field in fields] for layout in LAYOUTS}
    trie_cache = {}

    def extract_matches(body: str, root: Element, version_year: int) -> list[list[str]]:
        layout = get_layout(version_year)
        namespace = _default_namespace(body)
        if (layout, namespace) not in trie_cache:
            trie_cache[layout, namespace] = _build_path_trie(paths[layout], namespace)
        matches = [[] for _ in paths[layout]]
        _collect_matches(root, trie_cache[layout, namespace], matches)
        return matches

    return _parse_documents(
        documents,
        extract_matches,
        pa.field("matches", pa.list_(pa.list_(pa.string()))),
        passthrough_columns,
    )


def count_leaf_paths(documents: DataFrame) -> DataFrame:
    """Return the ``versions`` columns plus ``leaves``: the count of each leaf element path."""
    return _parse_documents(
        documents, _count_leaves, pa.field("leaves", pa.map_(pa.string(), pa.int64()))
    )


class _RootReached(Exception):
    """Raised to stop parsing at the root element. Holds that element's attributes."""


def _default_namespace(body: str) -> str:
    """Return a well-formed body's root ``xmlns`` as a tag prefix. ElementTree drops the attribute."""

    def stop_at_root(name: str, attributes: dict[str, str]) -> None:
        raise _RootReached(attributes)

    parser, namespace = expat.ParserCreate(), None
    parser.StartElementHandler = stop_at_root
    try:
        parser.Parse(body, True)
    except _RootReached as root:
        namespace = root.args[0].get("xmlns")
    return "{" + namespace + "}" if namespace else ""


def _build_path_trie(paths: Sequence[str | None], namespace: str) -> _PathTrie:
    """Merge paths into a trie, so that one traversal of a document matches them all."""
    trie = {}
    for field_index, path in enumerate(paths):
        if path:
            children = trie
            for name in path.split("/"):
                field_indices, children = children.setdefault(
                    namespace + name, ([], {})
                )
            field_indices.append(field_index)
    return trie


def _collect_matches(
    parent: Element, trie: _PathTrie, matches: list[list[str]]
) -> None:
    for child in parent:
        if node := trie.get(child.tag):
            field_indices, subtrie = node
            for field_index in field_indices:
                matches[field_index].append("" if len(child) else child.text or "")
            if subtrie:
                _collect_matches(child, subtrie, matches)


def _count_leaves(body: str, root: Element, version_year: int) -> list[tuple[str, int]]:
    leaves, stack = [], [("", root)]
    while stack:
        prefix, parent = stack.pop()
        for child in parent:
            path = prefix + child.tag.rpartition("}")[2]
            if len(child):
                stack.append((path + "/", child))
            else:
                leaves.append(path)
    return list(Counter(leaves).items())


def _parse_documents(
    documents: DataFrame,
    extract: Callable[[str, Element, int], object],
    output_field: pa.Field,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse each body once and apply ``extract`` to those that are well formed and versioned."""
    bodies = documents.select("file_name", *passthrough_columns, "body")
    *passthrough_fields, _ = to_arrow_schema(bodies.schema)
    schema = pa.schema(
        [
            *passthrough_fields,
            ("parse_error", "string"),
            ("version_year", "int32"),
            output_field,
        ]
    )

    def parse(body: str | None) -> tuple:
        try:
            root = fromstring(body or "")
        except ParseError as error:
            return str(error), None, None
        version = _VERSION_PATTERN.match(root.get("returnVersion", ""))
        if not version:
            return None, None, None
        return None, int(version[1]), extract(body, root, int(version[1]))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                chunk = batch.slice(start, _DOCUMENTS_PER_BATCH)
                parsed = zip(*map(parse, chunk["body"].to_pylist()))
                yield pa.record_batch(
                    [*chunk.columns[:-1], *map(list, parsed)], schema=schema
                )

    return bodies.mapInArrow(parse_batches, from_arrow_schema(schema))
