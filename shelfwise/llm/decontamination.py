"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Both sides hash every gram of a few words and keep the smallest hash of each window (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). Equal windows keep the same hash, so a join of the fingerprints misses no shared window. Each hit is then
extended to the windows around it, and those are compared word for word, so a chance hit flags nothing.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import evaluated_once
from shelfwise.llm.joins import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_on,
    text_hash,
    anti_join_documents,
)
from shelfwise.llm.text import (
    PLAIN_WORD,
    let,
    lower_plain_words,
    range_array,
    word_count,
)
from shelfwise.sources.storage import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Texts are winnowed in overlapping segments, which bounds the size of a row. A gram's hash holds its place in the
# segment in its lowest bits, so the minimum says where it is.
SEGMENT_WORDS = 1024
_POSITION_MASK = 2 * SEGMENT_WORDS - 1
_WINDOWS_PER_ROW = 6


def _split_into_segments(
    texts: DataFrame, keys: Sequence[str], overlap: int
) -> DataFrame:
    def cut(all_words: Column) -> Column:
        starts = range_array(F.size(all_words), SEGMENT_WORDS)
        return F.transform(
            starts, lambda start: F.slice(all_words, start + 1, SEGMENT_WORDS + overlap)
        )

    return texts.select(
        *keys,
        F.posexplode(let(lower_plain_words("text"), cut)).alias(
            "segment_no", "segment"
        ),
    )


def winnow(
    texts: DataFrame,
    keys: Sequence[str],
    window_words: int,
    gram_words: int,
    beyond: int = 0,
) -> DataFrame:
    """A ``fingerprint`` for each gram whose hash is the smallest in a window of ``text``.

    ``context`` holds the words of the ``starts`` windows around the gram and ``beyond`` more, as far as there are any.
    It begins at word ``context_start``.
    """
    # A row covers a few windows and the one before them. Written out column by column, that stays in generated code,
    # which is several times faster than array functions with lambdas.
    windows = range(_WINDOWS_PER_ROW + 1)
    width = window_words - gram_words + 1
    word_hashes = {
        f"word_{at}": f"xxhash64(get(segment, first + {at - 1}))"
        for at in range(_WINDOWS_PER_ROW + window_words)
    }
    gram_hashes = {
        f"gram_{at}": f"xxhash64({_numbered_columns('word', at, gram_words)}) & {~_POSITION_MASK} | (first + {at})"
        for at in range(_WINDOWS_PER_ROW + width)
    }
    minima = {
        f"least_{at}": f"least({_numbered_columns('gram', at, width)}, NULL)"
        for at in windows
    }
    minima["least_0"] = f"IF(first > 0, {minima['least_0']}, NULL)"
    changes = ", ".join(
        f"nullif(least_{at}, least_{before})" for before, at in pairwise(windows)
    )

    window_count = F.least(F.size("segment") - window_words + 1, F.lit(SEGMENT_WORDS))
    rows = _split_into_segments(texts, keys, window_words + beyond - 1)
    rows = rows.withColumn(
        "first", F.explode(range_array(window_count, _WINDOWS_PER_ROW))
    )
    for columns in (word_hashes, gram_hashes, minima):
        rows = rows.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in columns.items())
        )
    kept = rows.selectExpr(
        "*", f"posexplode(array({changes})) AS (ahead, minimum)"
    ).filter(F.isnotnull("minimum") & (F.col("first") + F.col("ahead") < window_count))
    parts = (
        f"minimum & {~_POSITION_MASK} AS fingerprint",
        f"int(minimum & {_POSITION_MASK}) - 1 AS place",
    )
    first = F.greatest(F.col("place") - (width - 1), F.lit(0))
    return kept.selectExpr("*", *parts).select(
        *keys,
        "fingerprint",
        (F.col("place") - first + 1).alias("starts"),
        (F.col("segment_no").cast("bigint") * SEGMENT_WORDS + first).alias(
            "context_start"
        ),
        F.slice(
            "segment", first + 1, F.col("place") - first + window_words + beyond
        ).alias("context"),
    )


def _numbered_columns(name: str, first: int, count: int) -> str:
    return ", ".join(f"{name}_{number}" for number in range(first, first + count))


def _expand_to_windows(hits: DataFrame) -> DataFrame:
    """One row for each window of ``length`` words around a fingerprint."""
    ahead, length = F.col("ahead"), F.col("length")
    count = F.least("starts", F.size("context") - length + 1)
    return hits.withColumn("ahead", F.explode(range_array(count))).withColumns(
        {
            "start": F.col("context_start") + ahead,
            "window": F.array_join(F.slice("context", ahead + 1, length), " "),
        }
    )


def _positions_to_spans(places: Column) -> Column:
    """Sorted distinct word positions as spans."""
    starts = F.filter(
        places, lambda place, index: ~F.equal_null(F.get(places, index - 1), place - 1)
    )
    lasts = F.filter(
        places, lambda place, index: ~F.equal_null(F.get(places, index + 1), place + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """The contaminated documents. Both joins are with distinct keys, so wording that many items share adds no rows."""
    if not 1 <= gram_words <= window_words <= SEGMENT_WORDS:
        raise ValueError(f"expected 1 <= gram_words <= window_words <= {SEGMENT_WORDS}")
    own_length = F.least(F.size(lower_plain_words("text")), F.lit(window_words))
    items = benchmark.select("item_id", "text", own_length.alias("length")).filter(
        F.col("length") > 0
    )
    shortest, longest = (
        items.filter(F.col("length") < window_words)
        .agg(F.min("length"), F.max("length"))
        .first()
    )

    def windows_shared_with(
        some_items: DataFrame, min_length: int, max_length: int
    ) -> DataFrame:
        # Windows of several lengths are winnowed together, by as many of their first words as the shortest has.
        sizes = min_length, min(gram_words, min_length), max_length - min_length
        tested = materialize(
            _expand_to_windows(winnow(some_items, ["item_id", "length"], *sizes)).drop(
                "context"
            )
        )
        fingerprints = broadcast_if_small(
            tested.select("fingerprint", "length").distinct()
        )
        windows = broadcast_if_small(
            tested.groupBy("window").agg(F.collect_set("item_id").alias("items"))
        )
        trained = winnow(
            docs.select("doc_id", text_hash(), "text"), DOCUMENT_KEY, *sizes
        )
        return _expand_to_windows(trained.join(fingerprints, "fingerprint")).join(
            windows, "window"
        )

    shared = windows_shared_with(
        items.filter(F.col("length") == window_words), window_words, window_words
    )
    if shortest:
        shared = shared.union(
            windows_shared_with(
                items.filter(F.col("length") < window_words), shortest, longest
            )
        )

    def union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    found = shared.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        union(F.collect_set("items")).alias("item_ids"),
    )
    covered = F.transform(
        "windows",
        lambda window: F.sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    return found.withColumn("places", evaluated_once(union(covered))).select(
        *DOCUMENT_KEY,
        F.size("places").cast("bigint").alias("n_hit"),
        _positions_to_spans(F.col("places")).alias("spans"),
        "item_ids",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, spans and item_ids.

    A word is hit if it lies in a copy of a window of ``benchmark`` (``item_id``, ``text``): ``window_words`` words in a
    row, or the whole of a shorter item. The case of A to Z and ASCII punctuation do not matter. ``spans`` are the
    runs of hit words. While the benchmark's index is small enough to broadcast, only hits and counts are shuffled.

    Null and empty texts have no words on either side, and long ones are read whole. Documents with null or repeated ids
    each get the result of their own text. Items that share an id are listed once, and one without an id hits words but
    is not listed. Other columns are ignored. No documents give no rows, and no items give no hits.
    """
    sizes = docs.select(
        "doc_id", text_hash(), word_count("text", PLAIN_WORD).alias("n_words")
    )
    return join_on(
        sizes,
        _find_contaminated_docs(docs, benchmark, window_words, gram_words),
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_contamination`` hits no word."""
    return anti_join_documents(
        docs,
        materialize(
            _find_contaminated_docs(docs, benchmark, window_words, gram_words).select(
                *DOCUMENT_KEY
            )
        ),
    )
