"""Parsing of XML trade documents.

This module uses the standard library parser because Spark's `xpath` functions fail the job on a
malformed document, while `from_xml` accepts some malformed documents and keeps the last occurrence
of a repeated element.
"""

from collections.abc import Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dealtape.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _reject_doctype(*_declaration) -> None:
    raise expat.ExpatError(
        "a document type could define entities that expand without limit"
    )


def _parse_root(document: str) -> Element | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.StartDoctypeDeclHandler = _reject_doctype
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _direct_text(element: Element | None) -> str | None:
    if element is None:
        return None
    return "".join([element.text or "", *(child.tail or "" for child in element)])


def parse_deal(document: Column | str, tags: Sequence[str]) -> Column:
    """Parse a document into a (`texts`, `legs`) struct, or null if malformed or it has a DOCTYPE.

    `texts` holds, for each of `tags`, the text of the root's first child with that tag. `legs` is
    the number of Leg elements under the root's Legs children.
    """
    result_type = pa.struct([("texts", pa.list_(pa.string())), ("legs", pa.int32())])

    def parse_document(text: str | None) -> tuple | None:
        root = None if text is None else _parse_root(text)
        if root is None:
            return None
        leg_count = sum(len(group.findall("Leg")) for group in root.findall("Legs"))
        return [_direct_text(root.find(tag)) for tag in tags], leg_count

    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(text) for text in documents.to_pylist()], result_type
        )

    return F.arrow_udf(
        parse_batch, "texts array<string>, legs int"
    ).asNondeterministic()(document)
