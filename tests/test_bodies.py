"""Tests for response body parsing. All bodies are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlsplit
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cadresync.functions.rest import request_url
from cadresync.functions.soap import soap_request
from cadresync.sources.services import OFFICE_SERVICE, TRAINING_SERVICE
from tests.support import (
    to_multiset,
    evaluate_column_function,
    create_dataframe,
    build_office_body,
    build_soap_response,
    build_soap_envelope,
    build_training_body,
)

VALID_JSON = build_training_body({"nip": "1", "keterangan": 'a "}]}" b'})
VALID_XML = build_office_body("007")


def extract_record_field(spark, service, field: str, bodies: list) -> list:
    return evaluate_column_function(
        spark, lambda body: service.records(body)[field], bodies
    )


def assert_outcomes(spark, service, expected: dict[str, list]) -> None:
    """Assert that all three parsing methods return the expected outcome for each body."""
    expected_rows = [
        (body, outcome) for outcome, bodies in expected.items() for body in bodies
    ]
    responses_df = create_dataframe(
        spark, [(body,) for body, _ in expected_rows], "body string"
    )
    for parse in (
        service.with_outcome,
        service.with_records,
        service.with_record_count,
    ):
        assert to_multiset(
            parse(responses_df).select("body", "outcome")
        ) == to_multiset(expected_rows)


def test_json_outcomes(spark):
    expected = {
        "found": [
            VALID_JSON,
            f" {VALID_JSON}\n",
            build_training_body(code=1),
            '{"status":{"statusCode":"1"}}',
            '{"status":{"statusCode":1e0}}',
            '{"status":{"statusCode":1.0,"note":"a","note":"b"}}',
        ],
        "not_found": [
            build_training_body(code="0"),
            build_training_body(code="01"),
            build_training_body(code="1.0"),
            build_training_body(code=True),
            "{}",
            '{"status":"1"}',
            '{"status":[{"statusCode":1}]}',
            '{"diklatPerPegawaiPerKantor":"","status":{"statusCode":"0"}}',
        ],
        "malformed": [
            "<html></html>",
            "null",
            "1",
            f"[{VALID_JSON}]",
            f"{VALID_JSON} x",
            VALID_JSON + "}",
            VALID_JSON * 2,
            f"{VALID_JSON},{VALID_JSON}",
            f'{VALID_JSON},"x":1',
            f"{VALID_JSON}]}}",
            VALID_JSON + '],"complete":true} junk',
            "{'status':{'statusCode':1}}",
            '{"status":{"statusCode":1},"x":NaN}',
            '{"status":{"statusCode":1},"x":"line\nbreak"}',
        ],
        "no_body": [None, "", " \r\n"],
    }
    assert_outcomes(spark, TRAINING_SERVICE, expected)


@pytest.mark.parametrize(
    ("service", "body"), [(TRAINING_SERVICE, VALID_JSON), (OFFICE_SERVICE, VALID_XML)]
)
def test_truncated_body_is_malformed(spark, service, body):
    assert_outcomes(
        spark, service, {"malformed": [body[:end] for end in range(1, len(body))]}
    )


def test_outcome_matches_json_parser_after_single_character_deletion(spark):
    expected = {"found": [], "not_found": [], "malformed": []}
    for body in {
        VALID_JSON[:index] + VALID_JSON[index + 1 :] for index in range(len(VALID_JSON))
    }:
        try:
            found = json.loads(body).get("status", {}).get("statusCode") == "1"
        except ValueError:
            expected["malformed"].append(body)
        else:
            expected["found" if found else "not_found"].append(body)
    assert all(expected.values())
    assert_outcomes(spark, TRAINING_SERVICE, expected)


def test_parses_and_counts_records_in_valid_and_invalid_arrays(spark):
    years_by_json = {
        '[{"tahun":"a"},{"tahun":2019},null,{}]': ["a", "2019", None, None],
        '[{"tahun":1.10},{"tahun" : -0}]': ["1.10", "-0"],
        '[3,{"tahun":"b"},"",[{}]]': [None, "b", None, None],
        "[]": [],
        "null": None,
        '""': None,
        '{"tahun":"c"}': None,
    }
    bodies = [
        (build_training_body().replace("[]", text),) for text in years_by_json
    ] + [(build_training_body({}, code="0"),)]
    responses_df = create_dataframe(spark, bodies, "body string")
    expected = [*years_by_json.values(), None]
    assert [
        row[0]
        for row in TRAINING_SERVICE.with_records(responses_df)
        .select("records.tahun")
        .collect()
    ] == expected
    counts = [
        row.record_count
        for row in TRAINING_SERVICE.with_record_count(responses_df).collect()
    ]
    assert counts == [len(years or []) for years in expected]


def test_preserves_numeric_literals(spark):
    numbers = ["1.10", "1e3", "-0", "2019.0", "12345678.0", "198001012005011001198001"]
    entries = ",".join(
        f'{{"keterangan":"\\\\\\": 1.50","tahun": {number}}}' for number in numbers
    )
    body = f'{{"diklatPerPegawaiPerKantor":[{entries}]}}'
    assert extract_record_field(spark, TRAINING_SERVICE, "tahun", [body]) == [numbers]
    assert extract_record_field(spark, TRAINING_SERVICE, "keterangan", [body]) == [
        ['\\": 1.50'] * len(numbers)
    ]


def test_parses_large_body_without_truncation(spark):
    remark = 'x\\"' * 200_000
    body = build_training_body(
        *[{"nip": "1"}] * 20_000, {"keterangan": remark, "lama": 0.5}
    )
    [remarks] = extract_record_field(spark, TRAINING_SERVICE, "keterangan", [body])
    assert (len(remarks), remarks[-1]) == (20_001, remark)


def test_preserves_positions_of_non_object_entries(spark):
    bodies = [
        build_training_body({"nip": "1"}, None, 3, [1], {}, {"nip": 2}),
        '{"diklatPerPegawaiPerKantor":{"nip":"1"}}',
    ]
    assert extract_record_field(spark, TRAINING_SERVICE, "nip", bodies) == [
        ["1", None, None, None, None, "2"],
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=20), st.booleans())
def test_arbitrary_text_round_trips_through_json(spark, values, ensure_ascii):
    body = json.dumps(
        {TRAINING_SERVICE.list_field: [{"nip": v, "lama": 1.5} for v in values]},
        ensure_ascii=ensure_ascii,
    )
    assert extract_record_field(spark, TRAINING_SERVICE, "nip", [body]) == [values]


def test_soap_outcomes(spark):
    expected = {
        "found": [
            VALID_XML,
            f"{VALID_XML}\n<!-- end -->",
            build_soap_response(""),
            "<Envelope/>",
            VALID_XML.replace("?>", "?><!DOCTYPE e:Envelope>"),
            "<!DOCTYPE Envelope [<!ELEMENT Envelope ANY>]> <Envelope/>",
            build_office_body("<![CDATA[</e:Envelope>]]><!-- </e:Envelope> -->"),
            build_office_body(*["7"] * 20_000),
        ],
        "fault": [
            build_soap_envelope("<e:Fault/>"),
            build_soap_envelope("<e:Fault><faultcode>x</faultcode></e:Fault>"),
        ],
        "malformed": [
            "<html><Body/></html>",
            f"{VALID_XML}x",
            VALID_XML * 2,
            build_soap_response("<a></b>"),
            build_office_body("&x;"),
        ],
        "no_body": [None, " "],
    }
    assert_outcomes(spark, OFFICE_SERVICE, expected)


def test_soap_children_are_decoded_but_not_trimmed(spark):
    body = build_soap_response(
        "<return><kode_kantor> 007 </kode_kantor><kode_unit>1</kode_unit></return>"
        "<return/>"
        "<k:return><k:kode_kantor a='1'>x<![CDATA[ <y> ]]>&amp;&#x1F600;</k:kode_kantor></k:return>"
        "<return><kode_kantor></kode_kantor></return>"
        "<return><other><kode_kantor>9</kode_kantor></other></return>"
    )
    assert extract_record_field(spark, OFFICE_SERVICE, "kode_kantor", [body]) == [
        [" 007 ", None, "x <y> &😀", None, None]
    ]


def test_keys_round_trip_through_request_encoding(spark):
    keys = ["007", "a b&c=d+e%", "<é>\r😀 ", "*~"]
    urls = evaluate_column_function(
        spark,
        lambda key: request_url("https://hr.invalid/x?v=1", {"k": key, "n": lit("1")}),
        keys,
    )
    assert [parse_qs(urlsplit(url).query) for url in urls] == [
        {"v": ["1"], "k": [key], "n": ["1"]} for key in keys
    ]
    for namespace, tag in (("urn:a&b", "{urn:a&b}ask"), ("", "ask")):
        envelopes = evaluate_column_function(
            spark, lambda key: soap_request("ask", namespace, {"k": key}), keys
        )
        assert [
            ElementTree.fromstring(envelope)[0].find(tag).findtext("k")
            for envelope in envelopes
        ] == keys
