"""SOAP envelope construction and parsing. Namespace prefixes and child element order are ignored."""

from __future__ import annotations

from collections.abc import Mapping
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_xml,
    lit,
    nullif,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cadresync.functions import outcomes
from cadresync.functions.text import blank_to_null

ENVELOPE_NAMESPACE = "http://schemas.xmlsoap.org/soap/envelope/"

# The element that wraps each record in a response.
RECORD_ELEMENT = "return"

_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_unreadable",
}

# Spark does not validate the root element's name or trailing content, so this pattern checks both.
_OUTSIDE_ROOT = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+"
_INSIDE_ROOT = r"(?:[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<(?!!|/\1\s*>))*+"
_ROOT = rf"<((?:[^\s<>:/]++:)?Envelope)(?:(?:\s[^>]*)?/>|[\s>]{_INSIDE_ROOT}</\1\s*>)"
_DOCTYPE = r"""<!DOCTYPE\s(?:[^>\["']++|"[^"]*+"|'[^']*+')*+(?:\[.*?\]\s*+)?>"""
_SINGLE_ENVELOPE_PATTERN = rf"(?s)\A\ufeff?{_OUTSIDE_ROOT}(?:{_DOCTYPE}{_OUTSIDE_ROOT})?{_ROOT}{_OUTSIDE_ROOT}\z"


def soap_request(
    operation: str, namespace: str, arguments: Mapping[str, Column]
) -> Column:
    """Build a SOAP 1.1 request envelope for `operation`. Return null if any argument is null."""
    element, declaration = (
        (f"m:{operation}", f" xmlns:m={quoteattr(namespace)}")
        if namespace
        else (operation, "")
    )
    parts = [
        lit(
            f'<s:Envelope xmlns:s="{ENVELOPE_NAMESPACE}"><s:Body><{element}{declaration}>'
        )
    ]
    for name, value in arguments.items():
        parts += [lit(f"<{name}>"), _escape(value), lit(f"</{name}>")]
    return concat(*parts, lit(f"</{element}></s:Body></s:Envelope>"))


def soap_outcome(body: Column) -> Column:
    """Classify a response body as `found`, `fault`, `malformed` or `no_body`."""
    parsed = from_xml(
        body,
        "Body struct<Fault: struct<faultcode: string>>, _unreadable string",
        _XML_OPTIONS,
    )

    def classify(envelope: Column) -> Column:
        return (
            when(envelope["_unreadable"].isNotNull(), outcomes.MALFORMED)
            .when(envelope["Body"]["Fault"].isNotNull(), outcomes.FAULT)
            .otherwise(outcomes.FOUND)
        )

    return (
        when(blank_to_null(body).isNull(), outcomes.NO_BODY)
        .when(
            body.rlike(_SINGLE_ENVELOPE_PATTERN), transform(array(parsed), classify)[0]
        )
        .otherwise(outcomes.MALFORMED)
    )


def soap_records(body: Column, operation: str, record_schema: StructType) -> Column:
    """Parse the records of a well-formed `operation` response. Missing and empty child elements become null."""
    response_element = f"{operation}Response"
    body_schema = StructType().add(
        response_element, StructType().add(RECORD_ELEMENT, ArrayType(record_schema))
    )
    envelope = from_xml(body, StructType().add("Body", body_schema), _XML_OPTIONS)
    return transform(
        envelope["Body"][response_element][RECORD_ELEMENT],
        lambda record: struct(
            *(nullif(record[name], lit("")).alias(name) for name in record_schema.names)
        ),
    )


def _escape(value: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        value = replace(value, lit(character), lit(entity))
    return value
