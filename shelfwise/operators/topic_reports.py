"""Reports on a stored topic: schema drift, completeness and segment transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import json_text
from shelfwise.functions.columns import array_literal, evaluated_once
from shelfwise.functions.segments import RULE_FEATURES, segment_labels
from shelfwise.operators import messages as payloads
from shelfwise.operators.balancing import spread
from shelfwise.operators.listings import explode_by_segment
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.operators.ranking import RangePartitioner, RowNumberer
from shelfwise.operators.thirds import compute_snapshot_sizes
from shelfwise.schema import MESSAGE_FIELDS
from shelfwise.sources.storage import materialize

# 2**14 registers give a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def _count_message_schemas(messages: DataFrame) -> DataFrame:
    """Count messages per distinct schema, with its top-level field names and JSON types in ``members``."""
    tagged_json = json_text.tag_strings(payloads.payload_text())
    first_pass_df = json_text.with_parsed(
        spread(messages), "first", tagged_json, "map<string, string>"
    )
    # Only expected fields can be recovered from messages that exceed the parser's limits.
    needs_fallback = F.isnull("first") & json_text.may_exceed_limits(F.col("msg_value"))
    fallback_json = F.when(
        needs_fallback,
        json_text.extract_value_initials(json_text.shorten_long_keys(tagged_json)),
    )
    schema = json_text.object_type(
        [json_text.STRING_TAG + name for name in MESSAGE_FIELDS]
    )
    fallback_fields = F.to_variant_object(
        F.expr(json_text.parse_strict("again", schema))
    ).cast("map<string, string>")
    fields = F.coalesce(
        "first", F.map_filter(fallback_fields, lambda _, value: value.isNotNull())
    )
    parsed_df = first_pass_df.withColumn("again", fallback_json).withColumn(
        "payload", evaluated_once(fields)
    )
    types = F.transform(F.map_values("payload"), json_text.tagged_type).alias("types")
    schema_df = parsed_df.filter("payload IS NOT NULL").select(
        "msg_offset", F.map_keys("payload").alias("names"), types
    )
    return (
        payloads.deduplicate_by_offset(schema_df)
        .groupBy("names", "types")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
        )
        .withColumn(
            "members",
            F.expr(
                "zip_with(names, types, (name, type) -> struct(substr(name, 2) AS name, type))"
            ),
        )
    )


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count accepted messages by top-level field and JSON type, including expected fields that are missing.

    Most messages share a few schemas, so they are aggregated by schema before the fields are exploded.
    """
    # The last occurrence of a field takes precedence, so a message's own fields override these "absent" defaults.
    default_fields = [{"name": name, "type": "absent"} for name in MESSAGE_FIELDS]
    fields = F.concat(
        array_literal(default_fields, "array<struct<name: string, type: string>>"),
        "members",
    )
    fields_df = (
        _count_message_schemas(messages)
        .select(
            "first_offset",
            "message_count",
            F.posexplode(fields).alias("place", "member"),
        )
        .groupBy(
            "first_offset", "message_count", F.col("member.name").alias("field_name")
        )
        .agg(F.max_by("member.type", "place").alias("json_type"))
    )
    is_expected = F.col("field_name").isin(*MESSAGE_FIELDS).alias("is_expected")
    return fields_df.groupBy("field_name", "json_type", is_expected).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
    )


def reconcile(listings: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each product's source row count with its accepted, rejected and resent message counts."""
    # Compare digests to avoid shuffling full payloads.
    digests_df = payloads.validate_messages(
        spread(messages).withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
    ).selectExpr(
        "msg_offset",
        "msg_key AS product_id",
        f"IF({payloads.ACCEPTED_FILTER}, digest, NULL) AS digest",
    )
    topic_counts_df = (
        digests_df.distinct()
        .groupBy("product_id", "digest")
        .count()
        .selectExpr(
            "product_id",
            "0L AS source_rows",
            "IF(digest IS NULL, 0, count) AS accepted",
            "IF(digest IS NULL, count, 0) AS rejected",
            "IF(digest IS NULL, 0, count - 1) AS resent",
        )
    )
    source_counts_df = listings.selectExpr(
        "product_id",
        "1L AS source_rows",
        "0L AS accepted",
        "0L AS rejected",
        "0L AS resent",
    )
    totals_df = (
        topic_counts_df.unionByName(source_counts_df)
        .groupBy("product_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("source_rows", "accepted", "rejected", "resent")
            )
        )
    )
    diff = F.col("accepted") - F.col("source_rows")
    return totals_df.withColumn(
        "status",
        F.when(diff == 0, "match").when(diff < 0, "short").otherwise("surplus"),
    )


def find_segment_changes(messages: DataFrame) -> DataFrame:
    """Return messages whose segment label for a rule differs from that of the previous message with the same key.

    To handle key skew, messages are range-partitioned by key and offset and compared within each range. When a key
    spans multiple ranges, only its first and last message in each range are compared across range boundaries.
    """
    order_by = ["msg_key", "msg_offset"]
    keyed_df = messages.filter("msg_key IS NOT NULL")
    partitioner = RangePartitioner(
        keyed_df.select(*order_by).distinct(), order_by, messages.count()
    )
    labelled_df = (
        payloads.accepted(spread(keyed_df), RULE_FEATURES)
        .select(*order_by, *segment_labels())
        .distinct()
    )
    ranged_df = labelled_df.withColumn(
        "key_range", partitioner.index()
    ).repartitionById(partitioner.count, "key_range")

    window = Window.partitionBy("key_range", "msg_key", "rule_name").orderBy(
        "msg_offset"
    )
    lags = {
        "previous_offset": F.lag("msg_offset"),
        "old_description": F.lag("description"),
    }
    lagged_df = explode_by_segment(ranged_df, *order_by, "key_range").withColumns(
        {
            name: expr.over(window)
            for name, expr in (lags | {"next_offset": F.lead("msg_offset")}).items()
        }
    )
    is_boundary = partitioner.is_split(F.col("key_range")) & (
        F.isnull("previous_offset") | F.isnull("next_offset")
    )
    changed = F.col("old_description") != F.col("description")
    # Null out key_range on boundary rows so they share a window partition. Changes within a range pass through as is.
    candidates_df = lagged_df.filter(is_boundary | changed).withColumn(
        "key_range", F.when(~is_boundary, F.col("key_range"))
    )
    merged_df = candidates_df.withColumns(
        {name: F.coalesce(name, expr.over(window)) for name, expr in lags.items()}
    )
    return merged_df.filter(changed).selectExpr(
        "rule_name",
        "msg_offset",
        "msg_key",
        "previous_offset",
        "old_description",
        "description AS new_description",
    )


def find_cutoffs(messages: DataFrame) -> DataFrame:
    """Return the cutoff offsets that split accepted messages into the three snapshots.

    Offsets are counted per range, and only ranges containing a cutoff are sorted. This costs about the same as a
    quantile sketch but is exact.
    """
    numberer = RowNumberer(
        materialize(payloads.get_accepted_offsets(messages)), ["msg_offset"]
    )
    sizes = compute_snapshot_sizes(numberer.total)
    cutoff_rows = numberer.rows_at(sizes.values(), ["msg_offset"])
    records = (
        {
            "snapshot_name": name,
            "accepted": numberer.total,
            "target_rows": size,
            "cutoff_offset": cutoff_rows[size]["msg_offset"],
            "row_count": size,
        }
        for name, size in sizes.items()
        if size
    )
    schema = "snapshot_name string, accepted bigint, target_rows bigint, cutoff_offset bigint, row_count bigint"
    return create_local_dataframe(messages.sparkSession, records, schema)


def estimate_distinct_products_by_segment(messages: DataFrame) -> DataFrame:
    """Return the exact message count and a HyperLogLog estimate of distinct products for each segment."""
    # Hashing first reduces shuffle size and lets the sketch count empty keys, which it would otherwise skip.
    product_hash = F.when(F.isnotnull("msg_key"), F.xxhash64("msg_key")).alias(
        "product"
    )
    projected_df = payloads.accepted(spread(messages), RULE_FEATURES).select(
        "msg_offset", product_hash, *RULE_FEATURES
    )
    return (
        explode_by_segment(
            payloads.deduplicate_by_offset(projected_df).select(
                "product", *segment_labels()
            ),
            "product",
        )
        .groupBy("rule_name", "description")
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("product", _HLL_LG_CONFIG_K)).alias(
                "product_estimate"
            ),
        )
    )
