"""Column names and schema definitions shared by all jobs."""

from collections.abc import Iterable

# The numeric listing columns that models are trained on, in feature order.
FEATURES = (
    "discounted_price",
    "actual_price",
    "discount_percentage",
    "rating",
    "rating_count",
)

# The columns of a source export, in source order.
SOURCE_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    *FEATURES,
    "about_product",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "img_link",
    "product_link",
)

# A message payload contains the listing fields and the send timestamp.
MESSAGE_FIELDS = (*SOURCE_COLUMNS, "timestamp")

# Cumulative snapshots covering the first third, the first two thirds and all of the records.
SNAPSHOT_NAMES = ("small", "medium", "full")

SOURCE_SCHEMA = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
TOPIC_SCHEMA = "msg_offset bigint, msg_key string, msg_value binary, msg_time timestamp"
UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, csv_text string"
)
REQUEST_SCHEMA = (
    "request_id bigint, endpoint string, request_body string, received_at timestamp"
)


def build_feature_schema(prefix: str) -> str:
    """Return a DDL schema with one ``<prefix>_<feature>`` double column per feature."""
    return ", ".join(f"{prefix}_{name} double" for name in FEATURES)


def to_feature_dict(prefix: str, vector: Iterable[float]) -> dict[str, float]:
    """Convert a vector in ``FEATURES`` order to a dict keyed by the ``build_feature_schema`` column names."""
    return {
        f"{prefix}_{name}": value for name, value in zip(FEATURES, vector, strict=True)
    }


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )
