"""Assemble CSV records from the lines of files that are too large for one task.

A quoted line break does not end a record, so Spark's CSV reader has to read a multiline file sequentially in a single
task. Here each file block is read as plain lines instead. A line starts inside a quoted field if an odd number of
quotes precede it, which can be determined from per-block quote counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import csv_text
from shelfwise.operators.lookup import Lookup

FILE_KEY = ("file_id", "file_name")
_BLOCK_KEY = (*FILE_KEY, "block_start")


def _sum_over_previous_blocks(column: str) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*FILE_KEY).orderBy("block_start")
    ) - F.col(column)


def _running_sum_in_block(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*_BLOCK_KEY).orderBy("line_id"))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts_quoted`` and ``ends_quoted``, and strip the trailing CR from lines that end a record with CRLF."""
    line_quotes = lines.withColumn(
        "quotes", F.expr("""octet_length(line) - octet_length(replace(line, '"'))""")
    )
    block_quotes = line_quotes.groupBy(*_BLOCK_KEY).agg(F.sum("quotes").alias("quotes"))
    preceding_quotes = Lookup(
        block_quotes.select(
            *_BLOCK_KEY, _sum_over_previous_blocks("quotes").alias("earlier")
        ),
        _BLOCK_KEY,
    )
    return (
        preceding_quotes.attach(line_quotes)
        .withColumn(
            "ends_quoted", (F.col("earlier") + _running_sum_in_block("quotes")) % 2 == 1
        )
        .selectExpr(
            *_BLOCK_KEY,
            "line_id",
            r"IF(endswith(line, '\r') AND NOT ends_quoted, left(line, length(line) - 1), line) AS line",
            "ends_quoted != (quotes % 2 = 1) AS starts_quoted",
            "ends_quoted",
        )
    )


def assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble records from lines with a file key, ``block_start`` and a ``line_id`` that increases within the block.

    Returns a per-file summary (``well_quoted`` and the ``records`` count), and the records of correctly quoted files.
    ``record_no`` is 0 for a file's header. Empty lines do not count as records.
    """
    balanced_line = F.expr(
        """concat(IF(starts_quoted, '"', ''), line, IF(ends_quoted, '"', ''))"""
    )
    flagged_lines = (
        _with_quote_state(lines)
        .filter("starts_quoted OR line != ''")
        .withColumn("opens_record", F.expr("int(NOT starts_quoted)"))
    )
    block_stats = flagged_lines.groupBy(*_BLOCK_KEY).agg(
        F.sum("opens_record").alias("records"),
        F.count_if(~F.col("ends_quoted")).alias("ended"),
        F.every(csv_text.is_well_quoted(balanced_line)).alias("sound"),
    )
    file_window = Window.partitionBy(*FILE_KEY)
    well_quoted = F.every("sound").over(file_window) & (
        F.expr("sum(records - ended)").over(file_window) == 0
    )
    block_lookup = Lookup(
        block_stats.withColumns(
            {
                "earlier": _sum_over_previous_blocks("records"),
                "well_quoted": well_quoted,
            }
        ),
        _BLOCK_KEY,
    )
    # Filter out files with malformed quoting first, so that a group never collects more than one record's lines.
    records = (
        block_lookup.attach(
            flagged_lines.withColumn("in_block", _running_sum_in_block("opens_record")),
            only="well_quoted",
        )
        .groupBy(*FILE_KEY, F.expr("earlier + in_block - 1").alias("record_no"))
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(block_start, line_id, line))).line, '\n') AS record"
            )
        )
    )
    return (
        block_lookup.table.groupBy(*FILE_KEY, "well_quoted").agg(
            F.sum("records").alias("records")
        ),
        records,
    )
