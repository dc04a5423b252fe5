"""Tests for reading uploads and publishing listings."""

import itertools
import json
import os
from datetime import datetime

import pytest

from shelfwise.operators import listings as cleaning
from shelfwise.operators import uploads
from shelfwise.operators.csv_lines import assemble_records
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.plans import loading, publishing
from shelfwise.queries import listings, listings_sql
from shelfwise.queries import uploads as upload_queries
from shelfwise.schema import (
    FEATURES,
    MESSAGE_FIELDS,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    MissingColumnsError,
)
from shelfwise.sources.csv_files import read_large_files
from shelfwise.sources.storage import read_published
from shelfwise.sources.tables import read_table
from shelfwise.sources.topics import FolderTopic
from tests import brute_force
from tests.awkward_tables import HEADER, csv_text
from tests.compare import assert_same_rows, query_duckdb, rows_of, table


def expected_records(data_dir):
    return [
        {"file_id": upload["file_id"]} | record
        for upload in table(data_dir, "listing_files")
        for record in brute_force.parse_upload_records(upload["csv_text"]) or []
    ]


def check_and_parse_payload(message):
    """Check a published message's payload against its columns and return the parsed listing."""
    payload = brute_force.parse_strict_json(message["msg_value"])
    assert tuple(payload) == MESSAGE_FIELDS
    assert datetime.fromisoformat(payload.pop("timestamp")).tzinfo is None
    assert message["msg_key"] == payload["product_id"]
    assert [message[name] for name in FEATURES] == [payload[name] for name in FEATURES]
    assert isinstance(payload["rating_count"], int)
    return payload


def test_parsed_uploads_match_reference_parser(spark, data_dir):
    assert_same_rows(
        upload_queries.read_listing_files(spark, data_dir), expected_records(data_dir)
    )


def test_headers_are_validated_regardless_of_record_content(spark, data_dir):
    expected = []
    for upload in table(data_dir, "listing_files"):
        header = next(brute_force.parse_csv_records(upload["csv_text"]), [])
        expected.append(
            {
                "file_id": upload["file_id"],
                "file_name": upload["file_name"],
                "is_complete": set(SOURCE_COLUMNS) <= set(header),
                "missing_columns": ",".join(
                    name for name in SOURCE_COLUMNS if name not in header
                ),
                "missing_features": ",".join(
                    name for name in FEATURES if name not in header
                ),
                "extra_count": sum(name not in SOURCE_COLUMNS for name in header),
            }
        )
    assert_same_rows(upload_queries.check_required_columns(spark, data_dir), expected)


def test_invalid_files_and_records_with_extra_cells_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    loading.load_uploads(read_table(spark, awkward_dir, "listing_files"), tmp_path)
    quarantined = rows_of(uploads.set_aside(read_published(spark, tmp_path)))
    assert {
        (row["file_name"], row["record_no"], row["problem"]) for row in quarantined
    } == {
        ("ragged.csv", 1, "too_many_cells"),
        ("ragged.csv", 6, "too_many_cells"),
        ("overlong.csv", 1, "too_many_cells"),
        ("replaced.csv", None, "bad_quoting"),
        ("stray.csv", None, "bad_quoting"),
        ("trailing.csv", None, "bad_quoting"),
        ("misspelt.csv", None, "missing_columns"),
        ("narrow.csv", None, "missing_columns"),
        ("nothing.csv", None, "empty"),
    }
    details = {row["file_name"]: row["detail"] for row in quarantined}
    assert (details["misspelt.csv"], details["overlong.csv"]) == (
        "category,rating",
        "," * 30,
    )
    assert_same_rows(upload_queries.upload_problems(spark, awkward_dir), quarantined)


def test_all_rejected_records_and_files_are_reported(spark, data_dir):
    expected = []
    for upload in table(data_dir, "listing_files"):
        if brute_force.parse_upload_records(upload["csv_text"]) is None:
            expected.append({"file_id": upload["file_id"], "record_no": None})
            continue
        header, *records = brute_force.parse_csv_records(upload["csv_text"])
        rejected_record_numbers = (
            number
            for number, cells in enumerate(records, start=1)
            if len(cells) > len(header)
        )
        expected += [
            {"file_id": upload["file_id"], "record_no": number}
            for number in rejected_record_numbers
        ]
    assert_same_rows(
        upload_queries.upload_problems(spark, data_dir).select("file_id", "record_no"),
        expected,
    )


def test_published_uploads_decode_to_cleaned_records(spark, data_dir):
    records_df = create_local_dataframe(
        spark,
        expected_records(data_dir),
        f"file_id bigint, record_no bigint, {SOURCE_SCHEMA}",
    )
    published = [
        {"file_id": message["file_id"], "record_no": message["record_no"]}
        | check_and_parse_payload(message)
        for message in rows_of(upload_queries.publish_listing_files(spark, data_dir))
    ]
    assert_same_rows(published, cleaning.clean(records_df))


def test_encoded_messages_decode_to_cleaned_source_in_order(spark, data_dir):
    encoded = sorted(
        rows_of(listings.encode_messages(spark, data_dir)),
        key=lambda message: message["row_no"],
    )
    assert [message["send_no"] for message in encoded] == list(
        range(1, len(encoded) + 1)
    )
    decoded = [
        {"row_no": message["row_no"]} | check_and_parse_payload(message)
        for message in encoded
    ]
    assert_same_rows(decoded, query_duckdb(data_dir, listings_sql.CLEANED_LISTINGS))


def test_csv_files_are_appended_to_topic_in_upload_order(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, mtime, product_ids in [
        ("z.csv", 100, "AB"),
        ("b.csv", 200, "DEF"),
        ("a.csv", 200, "C"),
    ]:
        (inbox / name).write_text(
            csv_text([{"product_id": product_id} for product_id in product_ids])
        )
        os.utime(inbox / name, (mtime, mtime))
    topic = FolderTopic(spark, tmp_path / "topic")
    for _ in range(2):
        report = publishing.publish_exports(spark, inbox, topic, tmp_path / "staging")
        assert report.records_sent == 6
    messages = topic.read().orderBy("msg_offset").collect()
    assert [message.msg_offset for message in messages] == list(range(12))
    assert (
        "".join(json.loads(message.msg_value)["product_id"] for message in messages)
        == "ABCDEFABCDEF"
    )


def test_block_parsing_matches_whole_file_parsing(spark, awkward_dir, tmp_path):
    for index, upload in enumerate(table(awkward_dir, "listing_files")):
        (tmp_path / f"{index} + {upload['file_name']}").write_bytes(
            (upload["csv_text"] or "").encode()
        )
    whole_file_rows = rows_of(loading.parse_exports(spark, tmp_path))
    assert {"0 + all.csv", "4 + ragged.csv"} <= {
        row["file_name"] for row in whole_file_rows
    }

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert_same_rows(
        loading.parse_exports(session, tmp_path, whole_file_bytes=3), whole_file_rows
    )


def test_block_and_whole_file_parsing_handle_eof_identically(spark, tmp_path):
    cases = itertools.product(
        ["", "\ufeff"], ["A,x", '"B","y"', '"C', ""], ["", "\r", "\n", "\r\n", "\r\r"]
    )
    for index, (bom, record, line_ending) in enumerate(cases):
        (tmp_path / f"{index}.csv").write_bytes(
            f"{bom}{HEADER}\r\nP\xe9,1\n{record}{line_ending}".encode()
        )
    assert_same_rows(
        loading.parse_exports(spark, tmp_path, whole_file_bytes=0),
        loading.parse_exports(spark, tmp_path),
    )


def test_block_parsing_matches_whole_file_parsing_for_uploads_table(
    spark, data_dir, tmp_path, monkeypatch
):
    files_df = read_table(spark, data_dir, "listing_files")
    whole_file_result = loading.load_uploads(files_df, tmp_path / "whole")
    monkeypatch.setattr(loading, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(uploads, "LINES_PER_BLOCK", 2)
    assert (
        loading.load_uploads(files_df, tmp_path / "blocks").counts
        == whole_file_result.counts
    )
    assert_same_rows(
        read_published(spark, tmp_path / "blocks"),
        read_published(spark, tmp_path / "whole"),
    )


def test_multiline_records_are_reassembled_across_blocks(spark, tmp_path):
    # Synthetic multiline reviews whose lines resemble separate CSV records.
    rows = [
        {"product_id": f"P{n}", "review_content": 'P0,"a",b\r\n\n' * (n * n % 150)}
        for n in range(60)
    ]
    text = csv_text(rows)
    (tmp_path / "export.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 997)
    records_df = uploads.get_valid_records(
        loading.parse_exports(session, tmp_path, whole_file_bytes=0)
    )
    assert_same_rows(
        records_df.drop("file_id", "file_name"), brute_force.parse_upload_records(text)
    )


def test_block_boundaries_are_stable_when_cluster_resizes_between_passes(
    spark, tmp_path
):
    text = csv_text(
        [{"product_id": f"P{n}", "review_content": "two\nlines"} for n in range(300)]
    )
    (tmp_path / "export.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    _, records_df = assemble_records(read_large_files(session, tmp_path, 0))
    # Spark derives the split size from the core count, so it changes when executors are added or removed.
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_700)
    assert sorted(row.record_no for row in records_df.collect()) == list(range(301))


def test_cleaning_accepts_numeric_features(spark):
    values = [12.5, None, float("nan"), 1e30]
    source_df = spark.createDataFrame(
        [(value,) * len(FEATURES) for value in values], list(FEATURES)
    )
    cleaned_df = cleaning.clean(source_df)
    assert cleaned_df.collect() == [
        (*[12.5] * 4, 12),
        (0,) * 5,
        (0,) * 5,
        (*[1e30] * 4, 0),
    ]
    assert cleaning.clean(cleaned_df).collect() == cleaned_df.collect()


def test_missing_source_columns_raise_error_with_column_names(
    spark, awkward_dir, tmp_path
):
    source_df = read_table(spark, awkward_dir, "raw_listings").drop(
        "rating", "img_link"
    )
    with pytest.raises(MissingColumnsError, match="rating, img_link"):
        publishing.publish_listings(source_df, FolderTopic(spark, tmp_path / "topic"))
