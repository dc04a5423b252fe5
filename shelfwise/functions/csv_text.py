"""Parse RFC 4180 CSV stored in a string column.

Spark's CSV reader uses one header for all files and silently repairs malformed quoting. Each upload has its own
header and must be rejected if its quoting is invalid, so uploads are split with regular expressions. All repetition
quantifiers are possessive, which keeps matching linear and avoids JVM stack overflows on long cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CELL = rf'(?:{_QUOTED_CELL}|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def without_byte_order_mark(text: Column) -> Column:
    """Strip a leading byte order mark."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Check that every quote opens a cell, closes one or is escaped by doubling inside one."""
    return text.rlike(rf"\A{_CELL}(?:(?:,|\r?\n){_CELL})*+\z")


def first_record(text: Column) -> Column:
    """Return the first record, skipping empty lines, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_records(text: Column) -> Column:
    """Split correctly quoted CSV into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_CELL}|[^,]*+)"), 1
    )


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a cell; return null if it is empty."""
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
