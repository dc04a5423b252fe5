"""Three threshold rules that assign a readable segment label to a listing or cluster centroid."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_segment(price: Column, rating: Column) -> Column:
    """Label a row as high price with low rating, low price with high rating, or mid-range."""
    return (
        F.when((price > 500) & (rating < 3), "High Price, Low Rating")
        .when((price < 500) & (rating > 4), "Low Price, High Rating")
        .when(price.isNotNull() & rating.isNotNull(), "Mid Price, Mid Rating")
    )


def review_segment(rating: Column, reviews: Column) -> Column:
    """Label a row as high rating with many reviews, low rating with few reviews, or mid-range."""
    return (
        F.when((rating > 4) & (reviews > 10_000), "High Rating, High Reviews")
        .when((rating < 3) & (reviews < 1_000), "Low Rating, Low Reviews")
        .when(rating.isNotNull() & reviews.isNotNull(), "Mid Rating, Mid Reviews")
    )


def discount_segment(percent: Column) -> Column:
    """Label a discount as high (over 50%), medium (30% to 50%) or low (under 30%)."""
    return (
        F.when(percent > 50, "High Discount")
        .when(percent >= 30, "Medium Discount")
        .when(percent < 30, "Low Discount")
    )


@dataclass(frozen=True)
class SegmentRule:
    """A listing segmentation rule. Its name matches the request endpoint that clusters on its features."""

    name: str
    label_column: str
    features: tuple[str, ...]
    segment: Callable[..., Column]

    def label(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return the segment label, or null if a feature is missing. ``get_column`` maps feature names to columns."""
        return self.segment(*map(get_column, self.features))


PRICE_RATING = SegmentRule(
    "price_rating", "price_label", ("discounted_price", "rating"), price_segment
)
RATING_COUNT = SegmentRule(
    "rating_count", "review_label", ("rating", "rating_count"), review_segment
)
DISCOUNT = SegmentRule(
    "discount", "discount_label", ("discount_percentage",), discount_segment
)
RULES = (PRICE_RATING, RATING_COUNT, DISCOUNT)
LABEL_COLUMNS = tuple(rule.label_column for rule in RULES)
RULE_FEATURES = tuple(dict.fromkeys(name for rule in RULES for name in rule.features))


def segment_labels(get_column: Callable[[str], Column] = F.col) -> list[Column]:
    """Return one label column per segmentation rule."""
    return [rule.label(get_column).alias(rule.label_column) for rule in RULES]


def unpivot_labels() -> Column:
    """Return a generator that unpivots the three label columns into rows of ``rule_name`` and ``description``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(rule.name).alias("rule_name"),
                    F.col(rule.label_column).alias("description"),
                )
                for rule in RULES
            )
        )
    )
