"""Parse uploaded CSV exports into listing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import csv_text
from shelfwise.functions.columns import array_literal, evaluated_once
from shelfwise.operators.csv_lines import FILE_KEY, assemble_records
from shelfwise.operators.lookup import Lookup
from shelfwise.schema import FEATURES, SOURCE_COLUMNS, SOURCE_SCHEMA
from shelfwise.sources.storage import materialize

# Schema and filter predicates for the output of parse_uploads.
PARSED_UPLOAD_SCHEMA = f"file_id bigint, file_name string, record_no bigint, problem string, detail string, {SOURCE_SCHEMA}"
VALID_RECORD_FILTER = "problem IS NULL AND record_no IS NOT NULL"
VALID_FILE_FIRST_ROW_FILTER = "record_no = 1 OR (record_no IS NULL AND problem IS NULL)"

LINES_PER_BLOCK = 10_000


def _parse_header(record: Column) -> Column:
    return F.coalesce(
        F.transform(csv_text.split_cells(record), csv_text.cell_value), F.array()
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    files = uploads.select(
        *FILE_KEY, csv_text.without_byte_order_mark(F.col("csv_text")).alias("text")
    )
    return files.select(
        "*",
        evaluated_once(_parse_header(csv_text.first_record(F.col("text")))).alias(
            "header"
        ),
    )


def _format_missing_columns(names: tuple[str, ...]) -> Column:
    return F.array_join(
        F.array_except(array_literal(names, "array<string>"), "header"), ","
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Report the missing source columns, missing features and number of unknown columns in each file's header."""
    missing_columns = _format_missing_columns(SOURCE_COLUMNS)
    known_columns = F.filter("header", lambda name: name.isin(*SOURCE_COLUMNS))
    return _with_header(uploads).select(
        *FILE_KEY,
        (missing_columns == "").alias("is_complete"),
        missing_columns.alias("missing_columns"),
        _format_missing_columns(FEATURES).alias("missing_features"),
        (F.size("header") - F.size(known_columns)).alias("extra_count"),
    )


def _build_layout_columns(well_quoted: Column) -> list[Column]:
    """Derive a file's ``width``, source column indices (``places``) and any ``problem`` from its ``header``."""
    missing_columns = _format_missing_columns(SOURCE_COLUMNS)
    problem = (
        F.when(~well_quoted, "bad_quoting")
        .when(F.size("header") == 0, "empty")
        .when(missing_columns != "", "missing_columns")
    )
    column_indices = F.transform(
        array_literal(SOURCE_COLUMNS, "array<string>"),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    return [
        F.size("header").alias("width"),
        column_indices.alias("places"),
        missing_columns.alias("missing"),
        evaluated_once(problem).alias("problem"),
    ]


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse numbered records into ``PARSED_UPLOAD_SCHEMA`` rows using their file's layout columns."""
    with_cells = records.select(
        "*", evaluated_once(csv_text.split_cells(F.col("record"))).alias("cells")
    )
    source_values = F.transform(
        "places", lambda index: csv_text.cell_value(F.get("cells", index))
    )
    return with_cells.withColumn("listing", source_values).selectExpr(
        *FILE_KEY,
        "record_no",
        "IF(size(cells) > width, 'too_many_cells', problem) AS problem",
        "CASE WHEN size(cells) > width THEN record WHEN problem = 'missing_columns' THEN missing END AS detail",
        *(f"listing[{index}] AS {name}" for index, name in enumerate(SOURCE_COLUMNS)),
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each file into records, resolving the 16 source columns by name from that file's header.

    Invalid input is flagged rather than dropped, so one pass yields both the listings and the rejection report:

    * each record has a ``record_no``, starting at 1 within its file;
    * a record with more cells than the header has the ``problem`` ``too_many_cells`` and its raw text in ``detail``;
    * an invalid file yields one row with the problem ``empty``, ``bad_quoting`` or ``missing_columns``;
    * a valid header-only file yields one row with a null ``record_no`` and ``problem``.
    """
    text = F.col("text")
    files = _with_header(uploads).select(
        *FILE_KEY, "text", *_build_layout_columns(csv_text.is_well_quoted(text))
    )
    data_records = F.when(
        F.isnull("problem"),
        F.slice(csv_text.split_records(text), 2, F.octet_length(text)),
    )
    records = files.select(
        "*", F.posexplode_outer(data_records).alias("place", "record")
    ).drop("text")
    return _parse_records(records.withColumn("record_no", F.expr("place + 1L")))


def split_into_line_blocks(uploads: DataFrame) -> DataFrame:
    """Partition uploads into blocks of lines and materialize them for ``parse_upload_lines`` to read in parallel."""
    # Append CRLF so that a trailing lone CR is not mistaken for a line terminator.
    lines = F.split(
        F.concat(csv_text.without_byte_order_mark(F.col("csv_text")), F.lit("\r\n")),
        "\n",
    )
    numbered_lines = uploads.select(
        *FILE_KEY, F.posexplode(lines).alias("line_id", "line")
    )
    blocks = numbered_lines.withColumn(
        "block_start", F.col("line_id") - F.col("line_id") % LINES_PER_BLOCK
    )
    return materialize(blocks.repartition(*FILE_KEY, "block_start"))


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Parse files read line by line, distributing each across tasks. The output matches ``parse_uploads``."""
    files, records = assemble_records(lines)
    records = materialize(records)
    headers = files.join(records.filter("record_no = 0"), list(FILE_KEY), "left")
    layouts = headers.withColumn("header", _parse_header(F.col("record"))).select(
        *FILE_KEY, "records", *_build_layout_columns(F.col("well_quoted"))
    )
    layout_lookup = Lookup(layouts, FILE_KEY, size_column="records")
    has_listings = "problem IS NULL AND records > 1"
    listings = layout_lookup.attach(records.filter("record_no > 0"), only=has_listings)
    files_without_listings = layout_lookup.table.filter(f"NOT ({has_listings})")
    return _parse_records(
        listings.unionByName(files_without_listings, allowMissingColumns=True)
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``parse_uploads``."""
    return parsed.filter(VALID_RECORD_FILTER).drop("problem", "detail")


def get_valid_files(parsed: DataFrame) -> DataFrame:
    """Return the name and ID of each file that passed validation, including files with no records."""
    return parsed.filter(VALID_FILE_FIRST_ROW_FILTER).select("file_name", "file_id")


def set_aside(parsed: DataFrame) -> DataFrame:
    """Return the rejected files and records with their rejection reasons."""
    return parsed.filter("problem IS NOT NULL").select(
        "file_id", "file_name", "record_no", "problem", "detail"
    )
