"""Quality filters for repetition within a document, computed with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import (
    Words,
    group_into_lists,
    map_text_chunks,
    merge_spans,
    sizes_to_offsets,
)
from shelfwise.llm.suffix_array import maximal_repeats
from shelfwise.llm.text import SPACED_WORD, SPANS_TYPE, let, null_to_empty

SYMBOL = "[#*$%&|<>]"

_REPEAT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint, "
    f"repeat_spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. All bounds are inclusive."""

    # Shorter repeats are common in natural language and are ignored.
    min_repeat_words: int = 8
    # Base rules.
    min_words: int = 20
    max_repeated_word_percent: int = 30
    # Maximal repeat rules.
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 200


def _compute_repeat_metrics(texts: pa.Array, min_length: int) -> dict[str, pa.Array]:
    """Compute repetition metrics for a chunk of texts using a single suffix array.

    Each text gets a disjoint alphabet and a unique sentinel, so repeats never match across texts.
    """
    words = Words(texts, SPACED_WORD)
    encoded = words.values().dictionary_encode()
    codes = encoded.indices.to_numpy()
    alphabet_size = len(encoded.dictionary) + 1
    text_offsets = sizes_to_offsets(words.counts + 1)
    row_idx = np.repeat(np.arange(len(texts)), words.counts + 1)
    word_positions = np.arange(len(words)) + words.owners
    symbols = row_idx * alphabet_size
    char_counts = np.zeros(len(row_idx), np.int64)
    symbols[word_positions] += codes + 1
    char_counts[word_positions] = pc.utf8_length(
        encoded.dictionary.view(pa.large_string())
    ).to_numpy()[codes]
    char_offsets = sizes_to_offsets(char_counts)

    def aggregate_by_text(
        agg_func: np.ufunc, positions: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        result = np.zeros(len(texts), np.int64)
        agg_func.at(result, row_idx[positions], values)
        return result

    repeat_starts, repeat_ends = maximal_repeats(symbols, min_length)
    starts, ends = merge_spans(repeat_starts, repeat_ends)
    base_offsets = text_offsets[row_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[text_offsets]),
        "n_repeat_words": aggregate_by_text(np.add, starts, ends - starts),
        "repeat_chars": aggregate_by_text(
            np.add, starts, char_offsets[ends] - char_offsets[starts]
        ),
        "longest_repeat": aggregate_by_text(
            np.maximum, repeat_starts, repeat_ends - repeat_starts
        ),
        "repeat_spans": group_into_lists(row_idx[starts], spans, len(texts)),
    }


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def evaluate_repetition(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return repetition metrics and quality flags for each row of ``docs``, in one scan with no shuffle.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) are basic text statistics.
    * ``repeat_spans`` is the union of all occurrences of maximal repeats, including first and overlapping ones. It
      covers ``n_repeat_words`` words and ``covered_fraction`` of the word characters. ``longest_repeat`` is in words.
    * ``base_failed`` is true if any base rule fails, and ``kept`` is true if all rules pass.

    Null text is treated as empty and fails the minimum word count. Long texts are processed in full, using memory
    proportional to their length. Ids are passed through and may be null or duplicated. Other columns are ignored.
    Empty input produces empty output.
    """
    if thresholds.min_repeat_words < 1:
        raise ValueError("a repeat has at least one word")
    text = null_to_empty("text")
    counts_df = docs.select(
        "doc_id",
        "text",
        F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
    )
    metrics_df = map_text_chunks(
        counts_df,
        partial(_compute_repeat_metrics, min_length=thresholds.min_repeat_words),
        _REPEAT_SCHEMA,
    )
    n_words = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_word_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    coverage = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    within_limits = (coverage <= thresholds.max_covered_fraction) & (
        F.col("longest_repeat") <= thresholds.max_longest_repeat
    )
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
        coverage.alias("covered_fraction"),
        "longest_repeat",
        "repeat_spans",
    )
