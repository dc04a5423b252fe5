"""Small edge-case tables. All listings and malformed records are synthetic test data."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.schema import FEATURES, SOURCE_COLUMNS
from shelfwise.sources.tables import TABLE_SCHEMAS, get_table_path

START_TIME = datetime(2025, 3, 3, 22, 45, tzinfo=UTC)
HEADER = ",".join(SOURCE_COLUMNS)

NUMERIC_EDGE_CASES = [
    *(
        None,
        "",
        " ",
        "₹1,099",
        "1,099",
        "64%",
        "6%4",
        "1,0%",
        " 12 ",
        "\t7\n",
        "\u00a08\u3000",
        "\u00854",
        "12.5",
    ),
    *(
        "1e3",
        "+7",
        "-3",
        ".5",
        "5.",
        ".",
        "|",
        "1.5d",
        "0x10",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1_000",
        "٣",
        "4,2",
    ),
    *("0", "500", "30", "50", "100", "3", "4", "1000", "10000", "₹ 5", "1 2", "7\n\n"),
]
TEXT_EDGE_CASES = [
    *(
        None,
        "",
        " padded ",
        "nan",
        "null",
        'Cable 10" long, black',
        '"',
        '""',
        '"quoted"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ),
    *(
        "ends\r",
        "\n",
        "back\\slash",
        "last\\",
        '\\"',
        "tab\t",
        "#hash",
        "कप",
        "😀",
        "\ufeffmark",
        "x\u2028y",
    ),
    *("nul\x00l", 'long "review", ' * 8_000),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(name, rows, path):
    """Write a list of dicts to a Parquet file using the named table's schema."""
    fields = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((field, _ARROW_TYPES[dtype]) for field, dtype in fields)
        ),
        path,
    )


def generate_mutations(seeds, fragments, count):
    """Yield ``count`` fuzz inputs, each made by splicing up to two random ``fragments`` into one of the ``seeds``."""
    rng = random.Random(7)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(3) :]
            )
        yield text


def features(rng):
    price = rng.choice([199.0, 499.0, 500.0, 1299.0, 45000.0]) + rng.choice(
        [0, 0, rng.randrange(50)]
    )
    return {
        "discounted_price": price,
        "actual_price": price * 2,
        "discount_percentage": rng.choice([0.0, 12.5, 30.0, 50.0, 64.0, 100.0, 140.0]),
        "rating": rng.choice([1.5, 3.0, 3.9, 4.0, 4.6]),
        "rating_count": rng.choice([3, 1000, 4321, 10000, 250000]),
    }


def make_listing(rng, index):
    """Build a valid listing with string-typed features. ``product_id`` is skewed: about half share one hot key."""
    row = {name: f"{name} {index}" for name in SOURCE_COLUMNS} | {
        k: str(v) for k, v in features(rng).items()
    }
    product_id = rng.choice(
        ["HOT", "HOT", "HOT", "HOT", "hot", " HOT", "", None, f"P{index % 5}"]
    )
    return row | {
        "product_id": product_id,
        "category": rng.choice(["A|B|C", "A|B|C", "a|b|c", "", None]),
    }


def raw_listings(rng):
    rows = [
        make_listing(rng, n) | dict.fromkeys(FEATURES, text)
        for n, text in enumerate(NUMERIC_EDGE_CASES)
    ]
    rows += [
        make_listing(rng, n) | {"product_name": text, "product_link": text}
        for n, text in enumerate(TEXT_EDGE_CASES)
    ]
    rows += [make_listing(rng, n) for n in range(30)] + [
        dict.fromkeys(SOURCE_COLUMNS),
        rows[3],
        rows[3],
    ]
    rows.append(make_listing(rng, 0) | {"rating_count": "9223372036854775808"})
    rng.shuffle(rows)
    row_numbers = [-(2**62), 2**62, 2**62 + 1, *range(0, 7 * len(rows), 7)]
    return [row | {"row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def csv_text(
    rows, header=SOURCE_COLUMNS, line_terminator="\r\n", quoting=csv.QUOTE_MINIMAL
):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerows([header, *([row.get(name) for name in header] for row in rows)])
    return buffer.getvalue()


def listing_files(rng):
    valid_rows = [make_listing(rng, n) for n in range(4)]
    uploads = [
        ("all.csv", csv_text(raw_listings(rng))),
        ("marked.csv", "\ufeff" + csv_text(valid_rows, quoting=csv.QUOTE_ALL)),
        (
            "reordered.csv",
            "\n\r\n"
            + csv_text(
                valid_rows, ("extra", *reversed(SOURCE_COLUMNS), "", "extra"), "\n\n"
            ),
        ),
        ("twice.csv", f"{HEADER},rating\n" + ",".join(map(str, range(17)))),
        (
            "ragged.csv",
            f'{HEADER}\n{"," * 16}\nshort,"row"\n""\n \n{"," * 15}\n{"x," * 20}\nlone\rreturn',
        ),
        ("replaced.csv", csv_text(valid_rows)),
        ("replaced.csv", csv_text(valid_rows[:1])),
        ("replaced.csv", f'{HEADER}\nP1,"cut off'),
        ("emptied.csv", csv_text(valid_rows)),
        ("emptied.csv", HEADER),
        ("overlong.csv", csv_text(valid_rows)),
        ("overlong.csv", f"{HEADER}\n{',' * 30}"),
        ("Replaced.csv", csv_text(valid_rows[:2])),
        ("stray.csv", f'{HEADER}\nP1,10" cable,A\n'),
        ("trailing.csv", f'{HEADER}\nP1,"name"x,A\n'),
        (
            "misspelt.csv",
            csv_text(valid_rows)
            .replace("rating,", "Rating,", 1)
            .replace("category", " category", 1),
        ),
        ("narrow.csv", "product_id,actual_price\nP1,5"),
        *(("nothing.csv", text) for text in (None, "", "\ufeff", "\n\r\n")),
    ]
    return [
        {
            "file_id": 3 * n - 5,
            "file_name": name,
            "arrived_at": START_TIME - timedelta(hours=n),
            "csv_text": text,
        }
        for n, (name, text) in enumerate(uploads)
    ]


def topic_messages(rng):
    def make_payload(index, **overrides):
        metadata = {"timestamp": "2025-03-03T06:00:11.106185"}
        return json.dumps(
            make_listing(rng, index) | features(rng) | metadata | overrides,
            ensure_ascii=index % 2 == 0,
        ).encode()

    malformed = [
        None,
        b"",
        b" ",
        b"\xff\xfe",
        b'{"a": "\xe9"}',
        b'{"a": "\xed\xa0\x80"}',
        b"\xef\xbb\xbf{}",
        b"hello",
    ]
    malformed += [
        b"null",
        b" null\n",
        b"5",
        b"true",
        b'""',
        b'"{}"',
        b"[]",
        b"[{}]",
        b"{}{}",
        b"{},{}",
        b"{} x",
        b"{}]",
    ]
    malformed += [
        b"{'a': 1}",
        b'{"a": 1,}',
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": "\t"}',
        b'{"category": "\\q,"b": 1}',
    ]
    malformed += [
        b'{"a": ',
        b'{}],"x":[{}',
        b'{}],"sealed":[{}',
        b"{} // note",
        b"{}\x00",
    ]
    edge_cases = [
        b"{}",
        b' \n{"rating": 4}\r\n',
        b'{"rating": 1, "rating": "4.5"}',
        b'{"Rating": 2, "x": {"rating": 1}}',
    ]
    edge_cases += [
        b'{"rating": 1e2, "actual_price": true, "rating_count": [1], "": null, "a.b": "\\"", "_seal": 1}'
    ]
    edge_cases += [
        b'{"product_id": 7, "product_name": {"b": [1, 2.5], "a": null}, "category": false, "timestamp": 5}'
    ]
    timestamps = [
        "2025-03-03T06:00:11",
        "2025-02-30T06:00:11",
        "2025-03-03 06:00:11",
        "2025-03-03T24:00:00",
        "2025-03-03",
    ]
    timestamps += [
        "2025-03-03T06:00:11.1234567",
        "2025-03-03T06:00:11.5",
        "2025-03-03T06:00:11Z",
        "0000-01-01T00:00:00",
    ]
    payloads = (
        malformed
        + edge_cases
        + [make_payload(0, timestamp=text) for text in timestamps]
        + [make_payload(n) for n in range(60)]
    )
    payloads += [
        make_payload(n, rating=text) for n, text in enumerate(NUMERIC_EDGE_CASES)
    ]
    payloads += [
        make_payload(n, product_name=text) for n, text in enumerate(TEXT_EDGE_CASES)
    ] + [payloads[-1]] * 6
    rng.shuffle(payloads)
    rows = [
        {
            "msg_offset": 2**40 + 10 * n + rng.randrange(10),
            "msg_key": rng.choice(["HOT", "HOT", "HOT", "hot", "", None, f"P{n % 7}"]),
            "msg_time": START_TIME
            + timedelta(minutes=45 * n)
            - rng.choice([timedelta()] * 9 + [timedelta(days=3)]),
            "msg_value": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    rows += rng.sample(rows, 20) + [rows[5]] * 40
    rng.shuffle(rows)
    return rows


def snapshot_rows(rng):
    full = [
        make_listing(rng, n) | {"rating": text}
        for n, text in enumerate(NUMERIC_EDGE_CASES)
    ]
    full += [
        make_listing(rng, n) | {"discount_percentage": text}
        for n, text in enumerate(NUMERIC_EDGE_CASES[:13])
    ]
    full += [
        make_listing(rng, n) | {"product_id": text, "sent_at": text}
        for n, text in enumerate(TEXT_EDGE_CASES)
    ]
    full += [dict.fromkeys(SOURCE_COLUMNS)]
    rng.shuffle(full)
    full = [row | {"record_no": 3 * n - 3} for n, row in enumerate(full)]
    constant_row = make_listing(rng, 0) | dict.fromkeys(FEATURES, "0.1")
    snapshots = {
        "full": full[:10] + full[11:],
        "medium": [
            *full[1:20],
            full[20] | {"user_id": None, "sent_at": "stale"},
            *full[21:54],
        ],
        "small": full[:4] + full[5:27],
        "Full": [row | {"actual_price": "n/a", "rating": None} for row in full[:3]],
        "../up and = out%": [
            row | {"discount_percentage": text}
            for row, text in zip(full, ["101", None, "120"])
        ],
        "": [constant_row | {"record_no": n} for n in range(3)]
        + [dict.fromkeys(SOURCE_COLUMNS) | {"record_no": 9}],
        "कप}" * 100: full[:2],
        "__HIVE_DEFAULT_PARTITION__": full[2:3],
        "007": [
            constant_row | {"record_no": n, "rating": str(n % 2)} for n in range(5)
        ],
    }
    return [
        row | {"snapshot_name": name}
        for name, rows in snapshots.items()
        for row in rows
    ]


def segment_requests(rng):
    item = '{"discount_percentage": 60, "discounted_price": 500, "rating": 4.5, "rating_count": 10001}'
    bodies = [
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        item,
        f"[{item}",
        f"[{item}] []",
        f"[{item}],[]",
        f"[{item},]",
        f"[{item}]",
    ]
    bodies += [
        f"[{item}, {other}]"
        for other in (item, "null", "5", "{}", f"[{item}]", json.dumps(item))
    ]
    for value in (
        "true",
        "false",
        '"4"',
        '"true"',
        "null",
        "[4]",
        "{}",
        "NaN",
        "1e2",
        "-0.0",
        "1" + "0" * 30,
    ):
        fields = ", ".join(f'"{name}": {value}' for name in FEATURES)
        bodies.append(
            f'[{item}, {{"note": "a \\" ]", "x": {{"a": 1, "a": 2}}, {fields}}}, {item}]'
        )
    bodies += [
        json.dumps([features(rng) for _ in range(size)], indent=size % 2)
        for size in (2, 3, 4, 7, 30, 5_000)
    ]
    bodies.append(json.dumps([features(rng) | {"rating": 0.1} for _ in range(9)]))
    requests = [
        (endpoint, body)
        for endpoint in ("price_rating", "rating_count", "discount")
        for body in bodies
    ]
    requests += [
        (endpoint, body)
        for endpoint in (None, "", "Discount")
        for body in (None, f"[{item}]")
    ]
    return [
        {
            "request_id": 2 * n,
            "endpoint": endpoint,
            "request_body": body,
            "received_at": START_TIME,
        }
        for n, (endpoint, body) in enumerate(requests)
    ]


def feature_rows(rng):
    def make_row(index):
        return (
            make_listing(rng, index)
            | features(rng)
            | {"product_id": rng.choice(["HOT", None, f"P{index}", "é", "z"])}
        )

    rows = [make_row(n) for n in range(150)]
    rows += [
        make_row(0) | {name: value}
        for name in FEATURES
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        rows[0] | {"category": "copies", "product_id": f"P{n % 3}"} for n in range(80)
    ]
    rows += [
        make_row(1) | {"category": "single"},
        *[make_row(2) | {"category": "pair"}, make_row(3) | {"category": "pair"}] * 2,
    ]
    return [row | {"row_id": 11 * n - 50} for n, row in enumerate(rows)]


def write(data_dir, **overrides):
    """Write all tables to ``data_dir``. ``overrides`` maps table names to rows that replace the generated ones."""
    for builder in (
        raw_listings,
        listing_files,
        topic_messages,
        snapshot_rows,
        segment_requests,
        feature_rows,
    ):
        name = builder.__name__
        rows = overrides[name] if name in overrides else builder(random.Random(name))
        write_table(name, rows, get_table_path(data_dir, name))
    return str(data_dir)
