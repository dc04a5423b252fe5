"""Small test corpora. All content is synthetic, including the toxic text, license notices and URLs."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.llm.tables import CORPUS_SCHEMAS
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.sources.tables import get_table_path

# Column names that the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMNS = """
    text_hash fingerprint root count keeper score predicted toxic example terms slot shard epoch position block n_tokens
    n_words weight length window start found labels token host verdict _rows _table _docs
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two THREE",
    "nul\0inside and\x1fother\x85controls\xa0that are no separators",
    "İSTANBUL ΟΔΟΣ K Straße 漢字 😀 é",
    "!!! ??? ... ###",
    "la " * 60,
    "x" * 70_000,
]

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_text(rng, n_words, vocabulary=5_000):
    """Generate a string of random words. A smaller ``vocabulary`` produces more repetition."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def numbered(texts, start_id=0):
    """Return ``(id, text)`` pairs with sequential IDs beginning at ``start_id``."""
    return list(enumerate(texts, start_id))


def with_edge_case_rows(rows):
    """Return the ``(id, text)`` rows plus edge-case texts, duplicate rows, and duplicate, null and int64 min/max IDs."""
    (first_id, first_text), (_, second_text) = rows[:2]
    duplicates = [
        rows[0],
        rows[0],
        rows[-1],
        (first_id, second_text),
        (None, first_text),
        (None, None),
        (None, None),
    ]
    return [
        *rows,
        *numbered(EDGE_CASE_TEXTS, -100),
        *duplicates,
        (2**63 - 1, first_text),
        (-(2**63), second_text),
    ]


def make_dataframe(spark, rows, schema="doc_id bigint, text string", num_partitions=3):
    """Create a DataFrame from tuples, randomizing the row order and adding any missing ``CONFLICTING_COLUMNS``."""
    columns = [field.split()[0] for field in schema.split(",")]
    extra = {name: "extra" for name in CONFLICTING_COLUMNS if name not in columns}
    records = [
        dict(zip(columns, row)) | extra
        for row in random.Random(0).sample(rows, len(rows))
    ]
    return create_local_dataframe(
        spark, records, ", ".join([schema, *(f"{name} string" for name in extra)])
    ).coalesce(num_partitions)


def write_tables(folder, **tables):
    """Write the given tuples as corpus tables in ``folder`` and return its path. Omitted tables are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = pa.schema(
            [
                (field.split()[0], _ARROW_TYPES[field.split()[1]])
                for field in ddl.split(",")
            ]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), get_table_path(folder, name)
        )
    return str(folder)


def make_edge_case_tables():
    """Build edge-case rows for the corpus tables, keyed by table name."""
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300, 2) for _ in range(4)),
        *(
            f"{generate_text(rng, size)} {passage}\n{generate_text(rng, 30)}"
            for size in (0, 5, 230, 250, 2_000)
        ),
        f"{generate_text(rng, 1_015)} {benchmark_item.upper().replace(' ', ', ')}.",
        " ".join(benchmark_item.split()[3:12]),
        "Under CC BY-NC 4.0; cc-by, all RIGHTS\nreserved. GNU General Public License, version 3. cc",
        "by general public licenses",
        "same line\n \nsame line\n \nsame line\r\n" + generate_text(rng, 30),
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "http://EXAMPLE.org/es/x",
        "https://a.example.org/en/12?x",
        "http://org/",
    ]
    urls += [
        "http://example.org",
        "http://notexample.org/es/",
        "http://x.com?/de/",
        "ftp://x.com/DE/",
        "://x.com/fr/#",
    ]
    urls += [
        "http://x.com:80/de/",
        "http://x.net/?u=http://x.com/de/",
        "http://İ.com/de/\n",
        "http://xcom/de/",
    ]
    return {
        "documents": [
            (3 * n - 9, text, None, [None, "a", "b", "a"][n % 4], None)
            for n, text in enumerate(texts)
        ],
        "labels": [(3 * n - 9, None, [0, 1, None, 0][n % 4]) for n in range(40)],
        "benchmark": [
            (10, benchmark_item),
            (9, benchmark_item),
            (9, "two three"),
            (3, "ONE"),
            (4, None),
            (5, "..."),
            (6, "la " * 9),
        ],
        "pages": [(n, url, None) for n, url in enumerate(urls)],
    }
