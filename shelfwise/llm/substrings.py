"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Documents are split into overlapping blocks, and an index links each block to earlier blocks that share a window with
it. Each block is greedily factorized against each of these references (Kuruppu, Puglisi and Zobel, SPIRE 2010), and
long factors are marked as duplicates. Greedy parsing can split a duplicate window, so windows that cross a factor
boundary are also checked.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import Words, iter_chunks, group_into_lists, merge_spans
from shelfwise.llm.joins import join_on, text_hash
from shelfwise.llm.text import SPACED_WORD, SPANS_TYPE, let, split_words
from shelfwise.llm.window_index import IndexLayout, find_reference_links
from shelfwise.sources.storage import materialize

WINDOW_WORDS = 13

_SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "start", "end")]
)
_LITERAL = "\0"


def factor_lengths(target: str, reference: str) -> Iterator[int]:
    """Yield greedy RLZ factor lengths. A factor is the longest remaining prefix in ``reference``, or one literal."""
    while target:
        length = max(
            bisect_left(
                range(1, len(target) + 1),
                True,
                key=lambda size: target[:size] not in reference,
            ),
            1,
        )
        yield length
        target = target[length:]


def duplicate_spans(
    block: bytes, reference_block: bytes, window_words: int
) -> Iterator[tuple[int, int]]:
    """Yield possibly overlapping word spans covering exactly the block's windows that also occur in the reference."""
    # Encode each word as one character so that matching a word sequence becomes a substring search.
    reference_words = reference_block.split()
    word_to_char = dict(zip(reference_words, map(chr, count(1))))
    reference = "".join(map(word_to_char.get, reference_words))
    target = "".join(map(word_to_char.get, block.split(), repeat(_LITERAL)))
    for segment in re.finditer(f"[^{_LITERAL}]{{{window_words},}}", target):
        start = segment.start()
        for length in factor_lengths(segment[0], reference):
            boundary = start + length
            if length >= window_words:
                yield start, boundary
            last_window_start = min(boundary - 1, segment.end() - window_words)
            for window_start in range(
                max(boundary - window_words, start) + 1, last_window_start + 1
            ):
                if target[window_start : window_start + window_words] in reference:
                    yield window_start, window_start + window_words
            start = boundary


def _find_span_batches(
    batches: Iterable[pa.RecordBatch], window_words: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        span_rows = []
        for pair in chunk.to_pylist():
            block_offset = pair["block_no"] * block_words
            spans = duplicate_spans(pair["text"], pair["reference"], window_words)
            span_rows += [
                pair | {"start": block_offset + start, "end": block_offset + end}
                for start, end in spans
            ]
        yield pa.RecordBatch.from_pylist(span_rows, _SPAN_SCHEMA)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        chunk_words, raw_spans = Words(chunk["text"], SPACED_WORD), chunk["found"]
        # Pad each text by one position so that spans from adjacent texts are not merged.
        offsets = chunk_words.firsts[:-1] + np.arange(len(chunk))
        shift = np.repeat(offsets, raw_spans.value_lengths().fill_null(0))
        starts, ends = merge_spans(
            *(
                raw_spans.flatten().field(name).to_numpy() + shift
                for name in ("start", "end")
            )
        )
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": chunk_words.texts_without(starts - row_idx, ends - row_idx),
                "n_words": chunk_words.counts,
                "n_removed": np.bincount(row_idx, ends - starts, len(chunk)).astype(
                    np.int64
                ),
                "spans": group_into_lists(row_idx, spans, len(chunk)),
            }
        )


def _extract_blocks(
    texts: DataFrame, block_keys: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Extract the block ``text`` for each (``doc_id``, ``block_no``) key, splitting each document only once."""

    def slice_block(words: Column, block_no: Column) -> Column:
        word_slice = F.slice(
            words,
            (block_no * block_words + 1).cast("int"),
            block_words + window_words - 1,
        )
        return F.struct(
            block_no.alias("block_no"),
            F.array_join(word_slice, " ").cast("binary").alias("text"),
        )

    block_nos_by_doc = block_keys.groupBy("doc_id").agg(
        F.collect_set("block_no").alias("block_nos")
    )
    blocks = let(
        split_words("text", SPACED_WORD),
        lambda words: F.transform("block_nos", partial(slice_block, words)),
    )
    return join_on(texts, block_nos_by_doc, ["doc_id"]).select(
        "doc_id", text_hash(), F.inline(blocks)
    )


def remove_duplicate_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return doc_id, deduplicated ``text``, n_words, n_removed and the removed ``spans`` for each row of ``docs``.

    A word is removed if it falls in a window of ``window_words`` words that also occurs in a document with a smaller
    id. Windows are taken from the original input and compared exactly. Whitespace between remaining words is preserved.

    Null text has no words and is returned as an empty string. Long texts are simply split into more blocks. Repeats
    within a document or across rows with the same id are retained. Rows with a null id are neither deduplicated nor
    used as references. Other columns are ignored. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    links = materialize(find_reference_links(texts, window_words, layout))
    target_keys = ["doc_id", "block_no"]
    ref_keys = ["reference_doc_id", "reference_block_no"]
    targets = _extract_blocks(
        texts, links.select(*target_keys), window_words, layout.block_words
    )
    references = _extract_blocks(
        texts,
        links.select(*ref_keys).toDF(*target_keys),
        window_words,
        layout.block_words,
    )
    with_references = join_on(
        links,
        references.select(*target_keys, "text").toDF(*ref_keys, "reference"),
        ref_keys,
    ).drop(*ref_keys)
    find_spans = partial(
        _find_span_batches, window_words=window_words, block_words=layout.block_words
    )
    spans_by_doc = (
        join_on(with_references, targets, target_keys)
        .mapInArrow(
            find_spans, "doc_id bigint, text_hash bigint, start bigint, end bigint"
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "text_hash"))).alias(
                "found"
            )
        )
    )
    matching_spans = let(
        F.xxhash64("text"),
        lambda digest: F.filter("found", lambda span: span["text_hash"] == digest),
    )
    with_spans = join_on(texts, spans_by_doc, ["doc_id"], "left").withColumn(
        "found", matching_spans
    )
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}",
    )
