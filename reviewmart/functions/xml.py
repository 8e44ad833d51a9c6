"""Parsing the XML activity-log documents with an XML parser, one document at a time.

Documents come from outside, so nothing about their form is taken for granted:
comments, document types, repeated elements and any amount of text around the
root are read as the XML standard has it, names compare exactly, and a document
that the parser refuses is reported as not well-formed instead of failing.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_TAG = "reviewlog"

# Element names under <reviewlog><log>, mapped to staging column names.
LOG_ELEMENTS = {
    "logDate": "log_date_text",
    "device": "device",
    "location": "location",
    "os": "os",
    "ipAddress": "ip",
    "phoneNumber": "phone_number",
}

# Document status values; None means usable.
NULL_DOCUMENT = "null_document"
NOT_WELL_FORMED = "not_well_formed"
WRONG_ROOT = "wrong_root"

_FIELDS = ["problem", *LOG_ELEMENTS.values()]
_STRUCT = pa.struct([(name, pa.string()) for name in _FIELDS])


def read_document(doc: str | None) -> dict[str, str]:
    """A document's problem, or the text of the first non-empty element of each name, in document order."""
    if doc is None:
        return {"problem": NULL_DOCUMENT}
    try:
        root = ElementTree.fromstring(doc)
    except ElementTree.ParseError:
        return {"problem": NOT_WELL_FORMED}
    if root.tag != ROOT_TAG:
        return {"problem": WRONG_ROOT}
    found: dict[str, str] = {}
    for entry in root.iterfind("log"):
        for element in entry:
            column = LOG_ELEMENTS.get(element.tag)
            if column and element.text and column not in found:
                found[column] = element.text
    return found


def parse_document(doc: Column) -> Column:
    """Struct of ``problem`` (NULL for a usable document) and the text of each log element."""

    def parse(docs: pa.Array) -> pa.Array:
        return pa.array(map(read_document, docs.to_pylist()), _STRUCT)

    return F.arrow_udf(parse, ", ".join(f"{name} string" for name in _FIELDS))(doc)
