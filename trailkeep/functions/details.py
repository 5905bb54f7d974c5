"""Parsing for the XML ``details`` document in audit records.

Spark's XPath functions fail the job on malformed XML, and ``from_xml`` neither validates the root
nor consumes the whole input. Documents in the standard server layout are therefore parsed with a
regex in the JVM, and only the rest fall back to a full XML parser in Python.
"""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_CHILD_ELEMENTS = ("client", "address", "rows")

_FAST_PATH_PATTERN = (
    r"\A<details>"
    + "".join(f"(?:<{name}>([^<]*+)</{name}>)?" for name in _CHILD_ELEMENTS)
    + r"</details>\z"
)

# Characters and sequences that have special meaning or are invalid in XML text.
_CONTROL_CHARACTER = r"[\x00-\x1f]"
_SPECIAL_TEXT = ("&", "]]>", "\ufffe", "\uffff")


def parse_details(document: Column) -> Column:
    """Parse a document into a struct of ``well_formed``, ``client``, ``address`` and ``rows``.

    Each string field holds the text of the first matching child element. It is empty if the child
    is missing, the root is not ``details`` or the XML is malformed.
    """
    use_fast_path = document.rlike(_FAST_PATH_PATTERN) & ~document.rlike(
        _CONTROL_CHARACTER
    )
    for special in _SPECIAL_TEXT:
        use_fast_path &= ~document.contains(special)
    regex_result = F.struct(
        F.lit(True).alias("well_formed"),
        *(
            F.regexp_extract(document, _FAST_PATH_PATTERN, group).alias(name)
            for group, name in enumerate(_CHILD_ELEMENTS, start=1)
        ),
    )
    parser_result = _parse_with_xml_parser(F.when(~use_fast_path, document))
    return F.coalesce(parser_result, F.when(document.isNotNull(), regex_result))


def _parse_with_xml_parser(document: Column) -> Column:
    # Nested functions are pickled by value, so the package need not be installed on executors.
    def parse_document(text: str) -> dict:
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            root = None
        fields = {"well_formed": root is not None}
        for name in _CHILD_ELEMENTS:
            child = (
                root.find(name) if root is not None and root.tag == "details" else None
            )
            fields[name] = "" if child is None else "".join(child.itertext())
        return fields

    @F.arrow_udf("well_formed boolean, client string, address string, rows string")
    def parse_batch(texts: pa.Array) -> pa.Array:
        fields = [
            ("well_formed", pa.bool_()),
            *((name, pa.string()) for name in _CHILD_ELEMENTS),
        ]
        parsed = [
            None if text is None else parse_document(text) for text in texts.to_pylist()
        ]
        return pa.array(parsed, pa.struct(fields))

    return parse_batch(document)
