"""Fuzz tests comparing the parsers with plain Python references on thousands of randomly mutated synthetic inputs."""

import json
import math
import re

from shelfwise.functions.numbers import parse_decimal
from shelfwise.functions.segments import RULES
from shelfwise.operators import messages, requests, uploads
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.operators.topic_reports import audit_fields
from shelfwise.schema import REQUEST_SCHEMA, TOPIC_SCHEMA, UPLOAD_SCHEMA
from tests import brute_force
from tests.awkward_tables import HEADER, generate_mutations
from tests.compare import assert_same_rows

JSON_FRAGMENTS = [
    "",
    *'{}[]",:\\0-.e \n',
    "null",
    "true",
    '""',
    "e999",
    '"NaN"',
    '"rating":1,',
    '"rating":"x",',
    "{},",
]
DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def parsed(text):
    try:
        return brute_force.parse_strict_json(text)
    except ValueError:
        return None


def decimal(text):
    text = text.strip()
    return (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def test_decimal_parsing_matches_reference(spark):
    fragments = ["", *"+-.eE09 \t\n  ​dfx_,", "e308", "e-400"]
    records = [
        {"text": text}
        for text in set(
            generate_mutations(["1099.0", "-.5e+3", "7", ""], fragments, 20_000)
        )
    ]
    df = create_local_dataframe(spark, records, "text string")
    actual = dict(df.select("text", parse_decimal(df.text)).collect())
    assert actual == {row["text"]: decimal(row["text"]) for row in records}


def verdict(body, features):
    items = parsed(body)
    if not isinstance(items, list):
        return {"reason": "bad_body", "item_count": None, "first_bad_item": None}

    def is_valid(item):
        values = [
            item.get(name) if isinstance(item, dict) else None for name in features
        ]
        return all(
            isinstance(value, int | float) and math.isfinite(value) for value in values
        )

    first_bad_item = next(
        (
            position
            for position, item in enumerate(items, start=1)
            if not is_valid(item)
        ),
        None,
    )
    reason = "bad_item" if first_bad_item else "ok" if items else "empty"
    return {
        "reason": reason,
        "item_count": len(items),
        "first_bad_item": first_bad_item,
    }


def test_request_validation_matches_reference(spark):
    item = (
        '{"rating":4.5,"discounted_price":300,"rating_count":1,"discount_percentage":2}'
    )
    seeds = [
        f"[{item},{item}]",
        f'[{item},{item.replace("4.5", "true")}]',
        f'[{{"x":["a",{{}}],{item[1:]}]',
        "[]",
    ]
    cases = [
        (request_id, RULES[request_id % 3], body)
        for request_id, body in enumerate(
            generate_mutations(seeds, JSON_FRAGMENTS, 6_000)
        )
    ]
    request_rows = (
        {"request_id": request_id, "endpoint": rule.name, "request_body": body}
        for request_id, rule, body in cases
    )
    expected = [
        {"request_id": request_id} | verdict(body, rule.features)
        for request_id, rule, body in cases
    ]
    assert_same_rows(
        requests.validate(
            create_local_dataframe(spark, request_rows, REQUEST_SCHEMA)
        ).select(*expected[0]),
        expected,
    )


def test_message_decoding_matches_reference(spark):
    seeds = [
        '{"rating":4.5,"category":"a\\"\\u00e9","actual_price":" 12 "}',
        '{"x":{"rating":2},"category":null}',
    ]
    texts = list(generate_mutations(seeds, JSON_FRAGMENTS, 6_000))
    expected = []
    for offset, payload in enumerate(map(parsed, texts)):
        if isinstance(payload, dict):
            fields = {
                name: (
                    value
                    if isinstance(value, str | None)
                    else json.dumps(value, separators=(",", ":"))
                )
                for name, value in payload.items()
            }
            features = {
                name: decimal(fields.get(name) or "")
                for name in ("rating", "actual_price")
            }
            expected.append(
                {"msg_offset": offset, "category": fields.get("category")} | features
            )
    topic_rows = (
        {"msg_offset": offset, "msg_value": text.encode()}
        for offset, text in enumerate(texts)
    )
    assert_same_rows(
        messages.decode(create_local_dataframe(spark, topic_rows, TOPIC_SCHEMA)).select(
            *expected[0]
        ),
        expected,
    )


def test_whole_file_and_line_block_upload_parsing_match_reference(spark, monkeypatch):
    bodies = generate_mutations(
        ['a,"b,""c""\r\n\nd",e\r\n\n"",f\\,\n"g"', ""],
        ["", *'",\r\nx ', '""', "\r\n"],
        2_000,
    )
    files = [
        {"file_id": n, "file_name": "a.csv", "csv_text": f"{HEADER}\n{body}"}
        for n, body in enumerate(bodies)
    ]
    expected = [
        {"file_id": file["file_id"]} | record
        for file in files
        for record in brute_force.parse_upload_records(file["csv_text"]) or []
    ]
    monkeypatch.setattr(uploads, "LINES_PER_BLOCK", 2)
    uploads_df = create_local_dataframe(spark, files, UPLOAD_SCHEMA)
    for parsed_df in (
        uploads.parse_uploads(uploads_df),
        uploads.parse_upload_lines(uploads.split_into_line_blocks(uploads_df)),
    ):
        assert_same_rows(
            uploads.get_valid_records(parsed_df).drop("file_name"), expected
        )


DEEPLY_NESTED_JSON = "[" * 1_500 + "]" * 1_500
LONG_NAME = json.dumps('é\\"' * 30_000)


def make_topic_df(spark, texts):
    return create_local_dataframe(
        spark,
        ({"msg_offset": n, "msg_value": t.encode()} for n, t in enumerate(texts)),
        TOPIC_SCHEMA,
    )


def test_valid_json_exceeding_parser_limits_is_handled_consistently(spark):
    fields = [
        f'"category": {DEEPLY_NESTED_JSON}',
        f"{LONG_NAME}: 1",
        f'"category": {{{LONG_NAME} : 1}}, "x": {DEEPLY_NESTED_JSON}',
    ]
    valid_payloads = [f'{{"rating": 4, {field}, "user_id": "u"}}' for field in fields]
    invalid_payloads = [
        DEEPLY_NESTED_JSON[1:],
        valid_payloads[0] + "{}",
        f'{{{LONG_NAME[:-1]}\\q": 1}}',
        '1, "a": 2',
        "1, 2",
        "1], [2",
    ]
    reasons = {
        DEEPLY_NESTED_JSON: "not_object",
        f"[{{{LONG_NAME}: 1}}]": "not_object",
    } | dict.fromkeys(invalid_payloads, "bad_json")
    topic_df = make_topic_df(spark, [*valid_payloads, *reasons])

    decoded = (
        messages.decode(topic_df)
        .select("msg_offset", "category", "rating", "user_id")
        .collect()
    )
    assert sorted(decoded) == [(offset, None, 4, "u") for offset in range(3)]
    assert sorted(
        row.msg_offset for row in messages.get_accepted_offsets(topic_df).collect()
    ) == [0, 1, 2]
    assert [
        row.reason
        for row in messages.get_rejected_messages(topic_df)
        .orderBy("msg_offset")
        .collect()
    ] == list(reasons.values())
    audit_rows = (
        audit_fields(topic_df).filter("field_name IN ('category', 'user_id')").collect()
    )
    assert sorted((row.json_type, row.message_count) for row in audit_rows) == [
        ("absent", 1),
        ("array", 1),
        ("object", 1),
        ("string", 3),
    ]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    values = [
        "1e400",
        "-1E+400",
        "12345678901234567890.123",
        "1.50",
        "-0",
        '[1.0e0,{"2 \\"3":"4.0","5":-0.10},true]',
    ]
    strings = ["1.50", '"Infinity"', "[2 pack] 1.50", "{"]
    json_literals = [value.replace(",", " ,\n") for value in values] + list(
        map(json.dumps, strings)
    )
    topic_df = make_topic_df(
        spark,
        [
            f'{{"rating": 45e-1, "category": {value}, "user_id": "7.0"}}'
            for value in json_literals
        ],
    )
    decoded = (
        messages.decode(topic_df)
        .orderBy("msg_offset")
        .select("category", "rating", "user_id")
        .collect()
    )
    assert decoded == [(text, 4.5, "7.0") for text in values + strings]


def test_request_validation_ignores_extra_fields_with_deep_nesting_or_long_names(spark):
    extra_fields = [f'"x": {DEEPLY_NESTED_JSON}', f"{LONG_NAME}: 1"]
    bodies = [
        f'[{{{field}, "discount_percentage": {value}}}]'
        for value in ("5", "true", '"5"')
        for field in extra_fields
    ]
    request_rows = (
        {"request_id": n, "endpoint": "discount", "request_body": body}
        for n, body in enumerate(bodies)
    )
    validated_df = requests.validate(
        create_local_dataframe(spark, request_rows, REQUEST_SCHEMA)
    ).orderBy("request_id")
    assert [row.reason for row in validated_df.collect()] == ["ok"] * 4 + [
        "bad_item"
    ] * 2
