"""Request URL construction and JSON response parsing for the REST services.

A response body is an object with a `status` and one array of records. Success is determined by
`status.statusCode`, because the services return misses with HTTP 200 and data with other HTTP codes.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    url_encode,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cadresync.functions import outcomes
from cadresync.functions.text import has_text

# The `status.statusCode` of a response that contains data. It may be a JSON string or number.
FOUND_CODE = "1"

_STATUS_SCHEMA = StructType().add(
    "status", StructType().add("statusCode", VariantType())
)
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_FORMAT_SENSITIVE_NUMBER = r":\s*+(?:-0|-?[0-9]++[.eE])"


def request_url(endpoint: str, parameters: Mapping[str, Column]) -> Column:
    """Append form-encoded query parameters to the endpoint. Return null if any parameter is null."""
    parts = [lit(endpoint)]
    separator = "&" if "?" in endpoint else "?"
    for name, value in parameters.items():
        parts += [lit(f"{separator}{name}="), url_encode(value)]
        separator = "&"
    return concat(*parts)


def json_outcome(body: Column) -> Column:
    """Classify a response body as `found`, `not_found`, `malformed` or `no_body`, regardless of its records."""
    return (
        when(
            exists(_parse_single_document(body, _STATUS_SCHEMA), _is_found),
            outcomes.FOUND,
        )
        .when(
            array_size(_parse_single_document(body, StructType())) > 0,
            outcomes.NOT_FOUND,
        )
        .when(has_text(body), outcomes.MALFORMED)
        .otherwise(outcomes.NO_BODY)
    )


def json_entries(
    body: Column, list_field: str, entry_type: StructType | MapType
) -> Column:
    """Parse `list_field` from a well-formed body. Return null if it is missing, null or not an array.

    Numbers parsed as strings keep their original formatting. Non-object entries become null and
    keep their position; only arrays that contain one fall back to the slower per-entry parsing.
    """
    quoted_body = regexp_replace(body, _NEXT_NUMBER, '$1"$2"')
    body = when(_may_reformat_numbers(body, entry_type), quoted_body).otherwise(body)

    def parse_array(element_type: DataType) -> Column:
        schema = StructType().add(list_field, ArrayType(element_type))
        return from_json(body, schema, _STRICT_JSON_OPTIONS)[list_field]

    fallback_entries = transform(
        parse_array(StringType()),
        lambda entry: from_json(entry, entry_type, _STRICT_JSON_OPTIONS),
    )
    return coalesce(parse_array(entry_type), fallback_entries)


def parse_regular_json_response(
    body: Column, list_field: str, entry_type: StructType | MapType
) -> Column:
    """Compute `json_outcome` and `json_entries` in a single parse, as a struct of `outcome` and `records`.

    This is the fast path for `found` responses that match the entry type as is. Other bodies return null.
    """
    eligible_body = when(~_may_reformat_numbers(body, entry_type), body)
    document_schema = StructType(
        [*_STATUS_SCHEMA, StructField(list_field, ArrayType(entry_type))]
    )
    responses = transform(
        F.filter(_parse_single_document(eligible_body, document_schema), _is_found),
        lambda document: struct(
            lit(outcomes.FOUND).alias("outcome"), document[list_field].alias("records")
        ),
    )
    return get(responses, 0)


def _parse_single_document(body: Column, document_schema: StructType) -> Column:
    """Return the parsed body in an array, which is empty unless the body is exactly one object matching the schema.

    Spark stops parsing after the first JSON value, so the body is wrapped in an object whose final sentinel
    field is reached only if there is no trailing text. The sentinel name is random, so a body cannot spoof it.
    """
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(document_schema))
        .add(_END_SENTINEL, "boolean")
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    wrapped_body = concat(lit('{"values":['), body, lit(f'],"{_END_SENTINEL}":true}}'))
    wrapper = from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS)

    def is_single_document(parsed: Column) -> Column:
        return (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & parsed[_END_SENTINEL]
            & (array_size(parsed["values"]) == 1)
        )

    return array_compact(
        flatten(F.filter(array(wrapper), is_single_document)["values"])
    )


def _is_found(document: Column) -> Column:
    status_code = to_json(document["status"]["statusCode"])
    return (status_code == f'"{FOUND_CODE}"') | (
        status_code.try_cast("double") == float(FOUND_CODE)
    )


def _may_reformat_numbers(body: Column, entry_type: StructType | MapType) -> Column:
    """Check whether parsing the entries could reformat a number, e.g. 1.10 to 1.1."""
    value_types = (
        [entry_type.valueType]
        if isinstance(entry_type, MapType)
        else [field.dataType for field in entry_type]
    )
    return (
        body.rlike(_FORMAT_SENSITIVE_NUMBER)
        if StringType() in value_types
        else lit(False)
    )
