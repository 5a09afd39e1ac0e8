"""Tests for JSON string expressions. All malformed inputs are synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstream.functions import json_text, json_trees
from shelfstream.functions.text import decode_utf8, folder_name, root_upper
from shelfstream.operators.documents import export_documents, parse_documents
from shelfstream.operators.fields import parse_object_trees, with_fields
from tests.builders import full_event
from tests.results import collect_rows


def texts(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "text STRING"
    ).coalesce(1)


def apply(spark, function, values) -> list:
    return [
        row["result"]
        for row in collect_rows(
            texts(spark, values).select(function(F.col("text")).alias("result"))
        )
    ]


def parse_json_exact(text: str):
    return json.loads(text, parse_float=Decimal)


def test_schemaless_parsing_and_syntax_validation(spark):
    objects = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": 2}',
        '{"corrupt": 1, "complete": false}',
    ]
    empty_values = ["", " \r\n\t", "null", " null "]
    non_objects = [
        "[]",
        "[{}]",
        "42",
        '""',
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": "\t"}',
        "\f",
    ]
    trailing = ["{} x", "{}}", "{},{}", "{}]}", "null,null"]
    trailing += [
        '1],"values":[{"brand":{"brandId":"X"}}',
        '],"x":[',
        '{"a":1}],"x":[',
        '{},{}],"x":[1',
        "{},{}]}",
    ]
    values = objects + empty_values + non_objects + trailing
    assert apply(spark, json_text.is_json_object, values) == [
        value in objects for value in values
    ]
    assert apply(spark, json_text.is_deliverable, values) == [
        value in objects + empty_values for value in values
    ]
    parsed_rows = collect_rows(with_fields(texts(spark, values), "text", "brand_id"))
    assert [row["is_object"] for row in parsed_rows] == [
        value in objects for value in values
    ]
    assert [
        row.text
        for row in parse_object_trees(texts(spark, values), F.col("text"))
        .select("text")
        .collect()
    ] == objects
    assert apply(spark, json_text.canonical_json, trailing) == [None] * len(trailing)


def test_parsing_fuzzed_events_matches_strict_parser(spark):
    rng = random.Random(2)
    tokens = re.findall(r'"[^"]*"|[\w.]+|\S', json.dumps(full_event()))
    replacements = [
        *'{}[]",:\\\t',
        "",
        "null",
        "[]",
        "{}",
        "01",
        "1.5e3",
        '"brand"',
        '"status"',
    ]
    positions = [rng.randrange(len(tokens)) for _ in range(3_000)]
    fuzzed = [
        "".join(
            [*tokens[:n], rng.choice(replacements), *tokens[n + rng.randrange(3) :]]
        )
        for n in positions
    ]
    fragments = [
        *"{}[],:",
        "1",
        "null",
        "true",
        "{}",
        '"values":',
        '"corrupt":',
        '"x":',
        "],",
        "]}",
        '{"brand":{}}',
    ]
    fuzzed += [
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(20_000)
    ]
    for row in collect_rows(
        with_fields(texts(spark, fuzzed), "text", "status", "supported_markets")
    ):
        try:
            brand, is_object = json.loads(row["text"]).get("brand"), True
        except (ValueError, AttributeError):
            brand, is_object = None, False
        status = brand.get("status") if isinstance(brand, dict) else None
        assert (row["is_object"], row["status"]) == (
            is_object,
            status if isinstance(status, str) else None,
        )


def test_large_json_is_not_truncated(spark):
    content = {"text": 'a"\\\n1e5,' * 50_000, "numbers": [1.5e-9] * 5_000, "last": True}
    [canonical] = apply(spark, json_text.canonical_json, [json.dumps(content)])
    assert json.loads(canonical) == content
    assert apply(spark, json_text.count_values, [canonical]) == [5_002]


def test_fields_are_null_on_json_type_mismatch(spark):
    literals = ['"3"', "3", "3.0", "30e-1", "3.7", "2147483648", "true", "null", "[3]"]
    template = '{"brand": {"status": @, "businessPriority": @, "qualityRating": @, "isExclusive": @}}'
    bodies_df = texts(spark, [template.replace("@", literal) for literal in literals])
    rows = collect_rows(
        with_fields(
            bodies_df,
            "text",
            "status",
            "business_priority",
            "quality_rating",
            "is_exclusive",
        )
    )
    assert [row["status"] for row in rows] == ["3"] + [None] * 8
    assert [row["business_priority"] for row in rows] == [None, 3, 3, 3] + [None] * 5
    assert [row["quality_rating"] for row in rows] == [
        None,
        3,
        3,
        3,
        3.7,
        2**31,
        None,
        None,
        None,
    ]
    assert [row["is_exclusive"] for row in rows] == [None] * 6 + [True, None, None]


def test_mistyped_parent_nulls_only_its_fields_and_last_duplicate_key_wins(spark):
    brand = '{"localization": {"de": {}, "de": {"tagline": "b"}}, "status": "A", "status": "B"}'
    template = '{"brand": ' + brand + ', "eventMetadata": %s}'
    bodies = [
        template % '{"eventTimestamp": -0.0000001}',
        template % '[{"eventTimestamp": 1}]',
    ]
    rows = collect_rows(
        with_fields(
            texts(spark, bodies), "text", "status", "localization", "event_timestamp"
        )
    )
    assert [row["status"] for row in rows] == ["B", "B"]
    assert [row["localization"] for row in rows] == [
        [("de", {"marketingName": None, "tagline": "b"})]
    ] * 2
    assert [row["event_timestamp"] for row in rows] == [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        None,
    ]


def test_fingerprints_match_iff_values_are_equal(spark):
    groups = [
        [
            '{"a":4,"b":"é"}',
            '{ "b": "\\u00e9", "a": 4.0 }',
            '{"a":0,"b":"é","a":40e-1}',
        ],
        ['{"a":"4","b":"é"}'],
        ["[1,2]"],
        ["[2,1]"],
        ["[true,2]"],
        ['{"a":null}'],
        ["{}", " {\n} "],
        ['["1e2"]'],
        ['["100"]'],
        ["0", "-0.0", "0e5"],
        ["1e400", "10E+399"],
        [str(10**45), "1e45"],
        [str(10**45 + 1)],
        ["{broken"],
        ["{broken "],
        [""],
        [" "],
    ]
    fingerprints = iter(
        apply(
            spark,
            json_text.json_fingerprint,
            [text for group in groups for text in group],
        )
    )
    fingerprints_by_group = [{next(fingerprints) for _ in group} for group in groups]
    assert all(
        len(group_fingerprints) == 1 for group_fingerprints in fingerprints_by_group
    )
    assert len(set.union(*fingerprints_by_group)) == len(groups)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(st.integers(-(10**42), 10**42), st.integers(-45, 45)),
        min_size=60,
        max_size=60,
    )
)
def test_scientific_and_plain_notation_share_canonical_form(spark, numbers):
    scientific = [f"{digits}e{exponent}" for digits, exponent in numbers]
    plain = [format(Decimal(number), "f") for number in scientific]
    canonical = apply(spark, json_text.canonical_json, scientific + plain)
    assert canonical[: len(numbers)] == canonical[len(numbers) :]
    assert len(set(canonical)) == len(set(map(Decimal, plain)))


def test_extracts_supplied_ids(spark):
    ids = {
        '"a"': "a",
        '""': "",
        '{"$oid": "5e"}': "5e",
        "17": "17",
        "true": "true",
        "null": None,
    }
    ids['{"$oid": 5}'] = '{"$oid":5}'
    ids['{"b": 1, "a": [2]}'] = '{"b":1,"a":[2]}'
    ids |= {
        number: number
        for number in (
            "9007199254740992.5",
            "9007199254740992.25",
            "1e400",
            "2e400",
            "12345678.5",
        )
    }
    ids['[1e400, "2", {"3": -0.10}]'] = '[1e400,"2",{"3":-0.10}]'
    bodies_df = texts(spark, [f'{{"_id": {text}}}' for text in ids])
    messages_df = bodies_df.select(F.col("text").cast("binary").alias("message_data"))
    assert [
        row["supplied_id"] for row in collect_rows(parse_documents(messages_df))
    ] == list(ids.values())


def test_exported_line_has_single_id_and_preserves_numeric_precision(spark):
    text = '"a\N{LINE SEPARATOR}\\n\\"_id\\":null"'
    other_fields = f'"n": [{10**45 + 1}, 1e400, 0.10], "s": {text}, "in": {{"_id": null}}, "z": null'
    bodies = ["{}", " {\r\n} ", '{"_id": null}']
    bodies += [
        f"{{\n{other_fields}}}",
        f'{{"_id": null, {other_fields}}}',
        f'{{"_id": 1, {other_fields}, "_id": 2}}',
    ]
    documents_df = texts(spark, [*bodies, "[]"]).select(
        F.col("text").alias("body"), F.lit('d"1').alias("doc_id")
    )
    *rows, non_object_row = collect_rows(export_documents(documents_df))
    assert non_object_row["json_line"] is None
    for body, row in zip(bodies, rows):
        supplied_id = parse_json_exact(body).get("_id")
        assert parse_json_exact(row["json_line"]) == {
            **parse_json_exact(body),
            "_id": supplied_id or {"$oid": 'd"1'},
        }
        assert [
            key for key, _ in json.loads(row["json_line"], object_pairs_hook=list)
        ].count("_id") == 1
        assert len(row["json_line"].splitlines()) == 1
        assert row["id_added"] == (supplied_id is None)


def test_extracts_deeply_wrapped_objects_without_precision_loss(spark):
    wrapped = inner = f'{{"n": {10**45 + 1}.5, "s": "[{{}}]"}}'
    for _ in range(6):
        wrapped = json.dumps("[" * 40 + wrapped + "]" * 40)
    wrapped_result, plain_result, malformed_result = apply(
        spark, json_trees.wrapped_objects, [wrapped, inner, '["{} x", "{"]']
    )
    assert [
        (item["layers"], parse_json_exact(item["payload"])) for item in wrapped_result
    ] == [(6 * 41, parse_json_exact(inner))]
    assert plain_result == malformed_result == []


def test_diff_distinguishes_booleans_from_numbers_and_ignores_number_format(spark):
    old = '{"a/b": {"~": "x", "same": 4}, "list": [true], "gone": null}'
    new = '{"a/b": {"~": "y", "same": 4.0}, "list": [1], "new": {"deep": 1}}'
    [deltas] = apply(
        spark, lambda text: json_trees.diff_fields(text, F.lit(new)), [old]
    )
    assert sorted(tuple(delta.values()) for delta in deltas) == [
        ("/a~1b/~0", "changed", "x", "y"),
        ("/gone", "removed", None, None),
        ("/list", "changed", None, None),
        ("/new", "added", None, None),
    ]


def test_text_helpers(spark):
    decoded = apply(spark, lambda text: decode_utf8(F.unhex(text)), ["61FF62", None])
    assert decoded == ["a\N{REPLACEMENT CHARACTER}b", ""]
    assert apply(spark, root_upper, ['{"ok":true,"s":"straße ﬁ i\\n"}']) == [
        '{"OK":TRUE,"S":"STRASSE FI I\\N"}'
    ]


def test_folder_names_are_safe_and_distinct(spark):
    values = [
        "catalog_db.products",
        "a/b",
        "a_b",
        "a b",
        "ä",
        "ö",
        "",
        "..",
        "_hidden",
        "x" * 300,
        "x" * 301,
    ]
    names = apply(spark, folder_name, values)
    assert names[0] == values[0]
    assert len(set(names)) == len(values)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) <= 100 for name in names
    )


def test_reports_json_nested_too_deeply_to_parse(spark):
    nested_json = '{"a":' * 200_000 + "1" + "}" * 200_000
    assert apply(spark, json_trees.typed_wrappers, [nested_json]) == [
        [{"json_path": "", "kind": "too_deep", "content": None}]
    ]
    assert apply(spark, json_trees.leaves, [nested_json]) == [
        [{"json_path": "", "data_type": "too_deep", "text": None}]
    ]
    counts_df = (
        texts(spark, [nested_json])
        .select(F.lit("ns"), "text")
        .mapInArrow(json_trees.count_paths, json_trees.PATH_COUNTS_SCHEMA)
    )
    assert list(map(tuple, counts_df.collect())) == [("ns", "", "too_deep", 1, 1)]
