"""Tests that CSV snapshots preserve text regardless of content or file layout."""

from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.schema import FEATURES, SOURCE_COLUMNS, SOURCE_SCHEMA
from shelfwise.sources import snapshots
from shelfwise.sources.snapshots import SnapshotStore, open_snapshots
from tests.awkward_tables import csv_text, generate_mutations
from tests.compare import assert_same_rows

SCHEMA = f"snapshot_name string, record_no bigint, {SOURCE_SCHEMA}, timestamp string"


def test_arbitrary_text_round_trips(spark, tmp_path):
    # Synthetic values containing characters that CSV readers treat specially.
    tokens = ["", *'"\0\r\n,\\ #\ufeff\uffff', '""', "\r\n", '"\0', '\0"', '\\"', '","']
    texts = sorted(
        set(
            generate_mutations(
                ['10" a\0b', '"', "\0", "x\r", '""\0\0""'], tokens, 30_000
            )
        )
        - {""}
    )
    records = (
        {
            "snapshot_name": "full",
            "record_no": record_no,
            "product_id": text,
            "timestamp": text,
        }
        for record_no, text in enumerate(texts)
    )
    df = create_local_dataframe(spark, records, SCHEMA)
    store = SnapshotStore(spark, tmp_path)
    store.replace(["full"], df)
    assert_same_rows(store.read(), df)


def test_larger_records_reduce_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "_FILE_BYTES", 5_500)
    df = create_local_dataframe(
        spark, ({"snapshot_name": "full", "record_no": n} for n in range(20)), SCHEMA
    )
    SnapshotStore(spark, tmp_path).replace(["full"], df.coalesce(1), text_bytes=1_000)
    assert len(list(tmp_path.rglob("part-*.csv"))) == 4


def test_each_snapshot_file_is_parsed_with_its_own_header(spark, tmp_path):
    extra_columns = [f'unused "{index}",\nwith a line break' for index in range(3_000)]
    headers = [
        SOURCE_COLUMNS,
        SOURCE_COLUMNS[::-1],
        (*extra_columns, "product_id", *FEATURES),
    ]
    (tmp_path / "full.csv").mkdir()
    (tmp_path / "full.csv" / "empty.csv").touch()
    for index, header in enumerate(headers):
        text = csv_text([{"product_id": f"P{index}", "rating": str(index)}], header)
        (tmp_path / "full.csv" / f"{index}.csv").write_bytes(text.encode())
    store = open_snapshots(spark, tmp_path)
    assert store.headers() == {"full": ["product_id", *FEATURES]}
    rows = store.read().collect()
    assert sorted((row.product_id, row.rating) for row in rows) == [
        ("P0", "0"),
        ("P1", "1"),
        ("P2", "2"),
    ]
    assert len({row.record_no for row in rows}) == 3
