"""Edge case tests for column expressions. All malformed text here is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import csv_text, json_text
from shelfwise.functions.numbers import clean_feature
from shelfwise.functions.segments import DISCOUNT, PRICE_RATING, RATING_COUNT
from shelfwise.operators import messages
from shelfwise.schema import FEATURES
from tests import brute_force
from tests.awkward_tables import generate_mutations

# Each case is a raw value followed by its expected price, percentage, rating and count.
CLEANING_CASES = [
    (None, 0, 0, 0, 0),
    ("", 0, 0, 0, 0),
    ("₹1,099", 1099, 0, 0, 0),
    ("1,39,900", 139900, 0, 0, 139900),
    ("64%", 0, 64, 0, 0),
    ("1,0%", 0, 0, 0, 0),
    (" 12\t", 12, 12, 12, 12),
    ("12.5", 12.5, 12.5, 12.5, 0),
    ("1e3", 1000, 1000, 1000, 0),
    ("-7", -7, -7, -7, -7),
    ("9223372036854775807", 2.0**63, 2.0**63, 2.0**63, 2**63 - 1),
    ("9223372036854775808", 2.0**63, 2.0**63, 2.0**63, 0),
    *(
        (invalid, 0, 0, 0, 0)
        for invalid in ("|", "1.5d", "nan", "inf", "-1e999", "1_000", "٣")
    ),
]


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def parse_json_texts(spark, texts, data_type, preprocess=lambda text: text):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row.value
        for row in json_text.with_parsed(
            df, "value", preprocess(F.col("text")), data_type
        ).collect()
    ]


def test_clean_feature_applies_feature_specific_rules(spark):
    raw_df = spark.createDataFrame(
        [(case[0],) * 5 for case in CLEANING_CASES],
        ", ".join(f"{f} string" for f in FEATURES),
    )
    cleaned = raw_df.select(*map(clean_feature, FEATURES)).collect()
    assert [tuple(row) for row in cleaned] == [
        (price, price, *others) for _, price, *others in CLEANING_CASES
    ]


def test_clean_feature_accepts_custom_default(spark):
    raw_df = spark.createDataFrame([("4.5",), ("|",)], "rating string")
    assert [
        row[0] for row in raw_df.select(clean_feature("rating", default=-1)).collect()
    ] == [4.5, -1]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            PRICE_RATING,
            {
                (300, 4.5): "Low Price, High Rating",
                (1200, 2.8): "High Price, Low Rating",
                **dict.fromkeys(
                    [(700, 3.6), (500, 1), (500, 5), (501, 3), (499, 4)],
                    "Mid Price, Mid Rating",
                ),
                **dict.fromkeys([(None, 3.5), (500, None)]),
            },
        ),
        (
            RATING_COUNT,
            {
                (4.8, 20000): "High Rating, High Reviews",
                (2.5, 500): "Low Rating, Low Reviews",
                **dict.fromkeys(
                    [(4, 20000), (5, 10000), (3, 5), (1, 1000)],
                    "Mid Rating, Mid Reviews",
                ),
                **dict.fromkeys([(None, 5000), (3.5, None)]),
            },
        ),
        (
            DISCOUNT,
            {
                **dict.fromkeys([(60,), (50.1,), (140,)], "High Discount"),
                **dict.fromkeys([(30,), (50,)], "Medium Discount"),
                **dict.fromkeys([(25,), (29.9,), (-5,)], "Low Discount"),
                (None,): None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_segment_boundaries(spark, rule, cases):
    values = [
        tuple(None if value is None else float(value) for value in case)
        for case in cases
    ]
    df = spark.createDataFrame(
        values, ", ".join(f"{name} double" for name in rule.features)
    )
    assert [row[0] for row in df.select(rule.label()).collect()] == list(cases.values())


def get_json_type(text):
    try:
        return type(brute_force.parse_strict_json(text))
    except ValueError:
        return None


def test_json_validation_matches_strict_parser(spark):
    seeds = [
        json.dumps({"a": 'x"\\', "b": [1, -2.5e3, {"a": None}], "c": True}),
        '[{"a": 1}, "s", []]',
        "null",
        "10",
    ]
    texts = list(
        generate_mutations(
            seeds, ["", *"{}[]\",:\\'0-.eu \t\n", "NaN", "null", "//", '"a":1'], 4_000
        )
    )
    texts += ['{}},"members":{"a":{}', '{},"a":null', "{}}}", '{},"corrupt":null']
    objects = parse_json_texts(spark, texts, json_text.object_type(["a"]))
    maps = parse_json_texts(spark, texts, "map<string, string>", json_text.tag_strings)
    arrays = parse_json_texts(spark, texts, "array<string>", json_text.tag_strings)
    validated_df = messages.validate_messages(
        spark.createDataFrame([(text.encode(),) for text in texts], "msg_value binary")
    )
    for text, message, *values in zip(
        texts, validated_df.collect(), objects, maps, arrays, strict=True
    ):
        json_type = get_json_type(text)
        assert [value is not None for value in values] == [
            json_type is dict,
            json_type is dict,
            json_type is list,
        ], text
        assert message.reason == {
            dict: None,
            None: "bad_json" if text else "empty",
        }.get(json_type, "not_object"), text


def test_parses_very_long_and_deeply_nested_json(spark):
    long_text = "x" * 21_000_000
    nested_array = "[" * 3_000 + "]" * 3_000
    texts = [
        f'{{"a": "{long_text}"}}',
        f'{{"b": {nested_array}, "a": "deep"}}',
        f'{{"a": {"1" * 2_000}}}',
    ]
    assert [
        value.a
        for value in parse_json_texts(spark, texts, json_text.object_type(["a"]))
    ] == [long_text, "deep", "1" * 2_000]


def test_csv_parsing_matches_reference_parser(spark):
    texts = list(
        generate_mutations(
            ['a,"b,""c""\r\nd",e\r\n\n"",f\\,\n"g"', ""],
            ["", *'",\r\nx ', '""', "\r\n"],
            3_000,
        )
    )

    def parse_csv(text):
        records = F.transform(csv_text.split_records(text), csv_text.split_cells)
        values = F.transform(
            records, lambda cells: F.transform(cells, csv_text.cell_value)
        )
        return F.when(csv_text.is_well_quoted(text), values)

    for text, records in zip(texts, evaluate(spark, texts, parse_csv)):
        try:
            expected = [
                [cell or None for cell in record]
                for record in brute_force.parse_csv_records(text)
            ]
        except ValueError:
            expected = None
        assert records == expected, repr(text)


def test_very_long_strings_do_not_cause_stack_overflow(spark):
    cell = 'a "b"\r\n' * 200_000
    quoted = '"' + cell.replace('"', '""') + '"'
    assert evaluate(spark, [quoted + ",x\n" * 200_000], csv_text.is_well_quoted) == [
        True
    ]
    assert evaluate(
        spark, [quoted], lambda text: csv_text.cell_value(csv_text.split_cells(text)[0])
    ) == [cell]
    assert parse_json_texts(
        spark, [json.dumps([cell])], "array<string>", json_text.tag_strings
    ) == [[json_text.STRING_TAG + cell]]
