"""Serialize listings to keyed JSON messages and deserialize them.

A message is accepted if its value is UTF-8 text containing exactly one JSON object. The topic has at-least-once
delivery, so an offset can appear multiple times, always with the same content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import json_text
from shelfwise.functions.columns import evaluated_once
from shelfwise.functions.numbers import parse_decimal
from shelfwise.functions.times import parse_local_time
from shelfwise.operators.balancing import spread
from shelfwise.schema import FEATURES, MESSAGE_FIELDS, SOURCE_COLUMNS

# Filter predicates for the output of validate_messages.
ACCEPTED_FILTER = "reason IS NULL"
REJECTED_FILTER = "reason IS NOT NULL"


def encode(listings: DataFrame) -> DataFrame:
    """Add ``msg_key`` and a JSON ``msg_value`` (all 16 columns, nulls included, plus send time) to cleaned listings."""
    payload = F.struct(*SOURCE_COLUMNS, F.localtimestamp().alias("timestamp"))
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return listings.withColumns(
        {"msg_key": F.col("product_id"), "msg_value": F.to_json(payload, options)}
    )


def payload_text() -> Column:
    """Return ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return F.expr("try_validate_utf8(string(msg_value))")


def _with_payload(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    string_fields = [name for name in fields if name not in FEATURES]
    return json_text.with_members(
        messages, "payload", payload_text(), fields, exact=string_fields
    )


def _with_rejection_reason(parsed_df: DataFrame) -> DataFrame:
    # Only rejected values that do not start with "{" need a second parse to determine the rejection reason.
    text = json_text.trim_whitespace(payload_text())
    may_be_non_object = F.isnull("payload") & ~text.startswith("{")
    reason = (
        F.when(F.isnotnull("payload"), None)
        .when(F.expr("coalesce(length(msg_value), 0) = 0"), "empty")
        .when(text.isNull(), "bad_utf8")
        .when(
            F.expr(f"other IS NOT NULL AND {json_text.is_single_json_value('other')}"),
            "not_object",
        )
        .otherwise("bad_json")
    )
    reparse_text = evaluated_once(
        F.when(may_be_non_object, json_text.shorten_long_keys(text))
    ).alias("other")
    return (
        parsed_df.select("*", reparse_text)
        .select("*", evaluated_once(reason).alias("reason"))
        .drop("other")
    )


def _unpack_payload(parsed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    flattened_df = parsed_df.selectExpr("* EXCEPT (payload)", "payload.*")
    return flattened_df.withColumns(
        {name: parse_decimal(F.col(name)) for name in fields if name in FEATURES}
    )


def accepted(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return accepted messages, including redeliveries, with the value replaced by the requested payload fields.

    Features are parsed as doubles and are null unless they hold a finite number. Other fields remain strings.
    """
    return _unpack_payload(
        _with_payload(messages, fields).filter("payload IS NOT NULL").drop("msg_value"),
        fields,
    )


def validate_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return accepted messages with the requested fields and rejected ones with their raw value and a ``reason``."""
    df = _with_rejection_reason(_with_payload(messages, fields))
    return _unpack_payload(
        df.withColumn("msg_value", F.expr(f"IF({REJECTED_FILTER}, msg_value, NULL)")),
        fields,
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Filter the output of ``validate_messages`` to accepted rows."""
    return validated_df.filter(ACCEPTED_FILTER).drop("msg_value", "reason")


def count_deliveries(messages: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per offset, with its delivery count in ``deliveries``.

    Partial aggregation merges duplicates before the shuffle, so a heavily redelivered offset does not cause skew.
    If the input is already partitioned by columns that all duplicates share, pass them as ``within`` to avoid the
    shuffle.
    """
    keys = [*within, "msg_offset"]
    agg_exprs = (
        F.expr(f"any_value(`{name}`) AS `{name}`")
        for name in messages.columns
        if name not in keys
    )
    return messages.groupBy(*keys).agg(*agg_exprs, F.count("*").alias("deliveries"))


def deduplicate_by_offset(messages: DataFrame) -> DataFrame:
    """Drop redeliveries, keeping one row per offset."""
    return count_deliveries(messages).drop("deliveries")


def decode(messages: DataFrame) -> DataFrame:
    """Return one typed listing per accepted offset, with its send time as ``sent_at``."""
    # Full payloads are shuffled either way, so deduplicate first to avoid parsing duplicates.
    listings = accepted(
        deduplicate_by_offset(messages.drop("msg_time")), MESSAGE_FIELDS
    )
    return listings.withColumn("sent_at", parse_local_time(F.col("timestamp"))).drop(
        "timestamp"
    )


def get_accepted_offsets(messages: DataFrame) -> DataFrame:
    """Return the distinct offsets of accepted messages."""
    return accepted(spread(messages)).select("msg_offset").distinct()


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return one row per rejected offset, with its original bytes and the rejection ``reason``."""
    return deduplicate_by_offset(
        validate_messages(spread(messages)).filter(REJECTED_FILTER)
    )
