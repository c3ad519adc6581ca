"""Tests comparing the document parsers with Python's standard library. The malformed inputs are synthetic."""

import csv
import io
import json
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col

from skerry.sources.documents import (
    count_elements,
    explode_csv_records,
    with_parsed_json,
    with_parsed_xml,
)
from tests.support import evaluate_column_function, sort_nulls_first, rows, table


def can_parse(parse, text):
    try:
        parse(text)
    except (ValueError, SyntaxError, TypeError):
        return False
    return True


def make_numbered_df(spark, texts):
    return table(spark, "n INT, body STRING", enumerate(texts))


def test_json_well_formed_flag_matches_stdlib_parser(spark):
    valid_json = '{"a": [{"b": 1}, null, {"b": "x", "c": {}}], "d": "}"}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        None,
        valid_json + "}",
        valid_json + valid_json,
        valid_json + " x",
        " [] ",
        "5",
        "null",
        "{'a': []}",
        '{"a": tru}',
        '{"a":[1,]}',
    ]
    texts += [
        '[],"x":1',
        valid_json + ',"document":{}',
        valid_json + ',"x":null}}',
        '{"a": 1, "a": [{"b": {}}]}',
    ]
    parsed_df = with_parsed_json(
        make_numbered_df(spark, texts), col("body"), "STRUCT<a: ARRAY<STRUCT<b: INT>>>"
    )
    assert rows(parsed_df, "n", "body", "well_formed") == [
        (n, text, can_parse(json.loads, text)) for n, text in enumerate(texts)
    ]


def test_json_type_mismatch_nulls_only_the_affected_value(spark):
    parsed_df = with_parsed_json(
        make_numbered_df(spark, ['[{"b": 1}, {"b": "x"}, 7, {"b": []}, {"b": 5}]']),
        col("body"),
        "ARRAY<STRUCT<b: INT>>",
    )
    assert rows(parsed_df, "document.b") == [([1, None, None, None, 5],)]


def test_json_rejects_invalid_integer_casts_and_keeps_last_duplicate_key(spark):
    texts = [
        '[{"b": true}, {"b": 12.7}, {"b": "3"}, {"b": 4.0}, {"b": 1, "b": 2}]',
        '[{"b": NaN}]',
        '"[]"',
    ]
    parsed_df = with_parsed_json(
        make_numbered_df(spark, texts), col("body"), "ARRAY<STRUCT<b: INT>>"
    )
    assert rows(parsed_df, "n", "well_formed", "document.b") == [
        (0, True, [None, None, 3, 4, 2]),
        (1, False, None),
        (2, True, None),
    ]


def test_xml_well_formed_flag_matches_stdlib_parser(spark):
    valid_xml = '<?xml version="1.0"?><!-- <x> --><g:Doc xmlns:g="u"><g:a k="v">1</g:a><b/></g:Doc >\n<!-- end -->'
    texts = [valid_xml[:end] for end in range(len(valid_xml) + 1)]
    texts += [
        None,
        valid_xml + "x",
        valid_xml + valid_xml,
        "<a>1</a><a>2</a>",
        "<a><a>1</a></a>",
        "<a/>",
        "<a/>x",
        "<a>&</a>",
        "<a></b>",
    ]
    parsed_df = with_parsed_xml(make_numbered_df(spark, texts), col("body"), "a STRING")
    expected = [
        (n, text, can_parse(ElementTree.fromstring, text))
        for n, text in enumerate(texts)
    ]
    assert rows(parsed_df, "n", "body", "well_formed") == expected


def test_elements_are_counted_by_local_name_outside_comments(spark):
    xml = '<d><Point/><g:Point a="1"><Point>x</Point></g:Point><Points/><!-- <Point> --><![CDATA[<Point>]]></d>'
    assert evaluate_column_function(
        spark, lambda text: count_elements(text, "Point"), "STRING", [xml, "<d/>"]
    ) == [3, 0]


@pytest.mark.parametrize(
    ("quoting", "ending"), [(csv.QUOTE_ALL, "\r\n"), (csv.QUOTE_MINIMAL, "\n")]
)
def test_csv_round_trips_with_per_document_headers(spark, quoting, ending):
    names = [
        "plain",
        "a, b",
        'say "hi"',
        '"',
        "two\nlines",
        " padded ",
        "",
        "Bærum – Å",
        "back\\slash",
        ",",
        '",x',
    ]

    def make_csv(header):
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, header, quoting=quoting, lineterminator=ending)
        writer.writeheader()
        writer.writerows(
            {"code": f"0{index}", "name": name} for index, name in enumerate(names)
        )
        return buffer.getvalue()

    texts = [
        "\ufeff" + make_csv(["code", "other", "name"]),
        make_csv(["name", "code"]).rstrip(),
        "code,name",
        "",
    ]
    expected = [
        (n, f"0{index}", name, None) for n in (0, 1) for index, name in enumerate(names)
    ]
    assert rows(
        explode_csv_records(make_numbered_df(spark, texts), ["code", "name", "absent"])
    ) == sort_nulls_first(expected)
