"""Reference block index, linking each document block to earlier blocks that contain the same word windows.

Each window in the corpus becomes an entry with a fingerprint and its block. Among entries with the same fingerprint,
those from later documents are replaced by links to the earliest document, and only its entries are forwarded. Matching
starts map-side, so even a passage that makes up a third of the corpus is sent to its bucket only once per chunk.

Entries are shuffled in binary payloads, at about nine bytes per entry. A task partitions them into at most ``fan_out``
payloads to keep the payloads large, so a corpus that needs more buckets takes several shuffle rounds. The windows of a
duplicated block produce the same link in many buckets, so a final round groups the links by document.

A fingerprint consists of a stored 64-bit hash and the bucket id. This keeps the probability that a window collides with
another, and may therefore lose its link, at about one in 10^13 regardless of corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.batches import Words, iter_chunks, sizes_to_offsets, run_starts
from shelfwise.llm.text import SPACED_WORD

LINK_COLUMNS = ("doc_id", "block_no", "reference_doc_id", "reference_block_no")

# Links and entries are columns of int64 matrices. Link rows follow LINK_COLUMNS; entry rows use these indices.
_KEY, _ROUTE, _DOC, _BLOCK = range(4)
# Odd multipliers of the two rolling hashes.
_KEY_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROUTE_BASE = np.uint64(0xD1342543DE82EF95)
_CHUNK_BYTES = 4 << 20
_LINKS_PER_MERGE = 1 << 20

# Each shuffled row is a payload of entries, or of links if it has no keys.
_SHUFFLE_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("keys", pa.binary()), ("places", pa.binary())]
)


@dataclass(frozen=True)
class IndexLayout:
    """Index partitioning settings. These affect performance, not which windows are found."""

    # Number of consecutive window start positions (in words) per block.
    block_words: int = 256
    # Bytes of input text per bucket. A task holds a whole bucket in memory.
    bucket_text_bytes: int = 8 << 20
    fan_out: int = 8192
    max_tasks: int = 50_000


def _build_entries(
    chunk: pa.RecordBatch, window_words: int, block_words: int, num_buckets: int
) -> np.ndarray:
    words = Words(chunk["text"], SPACED_WORD)
    encoded = words.values().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ).take(encoded.indices.to_numpy())
    starts = np.flatnonzero(
        np.arange(len(words)) + window_words <= words.firsts[words.owners + 1]
    )
    doc_indices = words.owners[starts]

    def hash_windows(base: np.uint64) -> np.ndarray:
        rolling_hashes = np.zeros(max(len(words) - window_words + 1, 0), np.uint64)
        for offset in range(window_words):
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
            rolling_hashes *= base
        return rolling_hashes[starts].view(np.int64)

    # Drop the low bits, which are correlated between the two hashes.
    routes = (hash_windows(_ROUTE_BASE) >> 16) % num_buckets
    doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
    block_nos = (starts - words.firsts[doc_indices]) // block_words
    return np.stack([hash_windows(_KEY_BASE), routes, doc_ids, block_nos])


def _compress(places: np.ndarray) -> bytes:
    """Compress a matrix as XOR deltas, which compress well because adjacent columns are mostly identical."""
    deltas = np.array(places, "<i8", order="C")
    deltas[:, 1:] ^= places[:, :-1]
    return zstandard.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.copy().tobytes(), 1
    )


def _decompress(compressed: bytes, rows: int) -> np.ndarray:
    deltas = (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
    )
    return np.bitwise_xor.accumulate(deltas.view("<i8").reshape(rows, -1), axis=1)


def _serialize_entries(entries: np.ndarray) -> dict[str, bytes]:
    return {
        "keys": entries[_KEY].astype("<i8").tobytes(),
        "places": _compress(entries[_ROUTE:]),
    }


def _deserialize_entries(payload: dict[str, bytes]) -> np.ndarray:
    return np.vstack(
        [np.frombuffer(payload["keys"], "<i8"), _decompress(payload["places"], 3)]
    )


def _deduplicate_links(links: list[np.ndarray]) -> np.ndarray:
    table = (
        pa.table(list(np.hstack(links)), names=LINK_COLUMNS)
        .group_by(LINK_COLUMNS, use_threads=False)
        .aggregate([])
    )
    return np.stack(
        table.sort_by([(name, "ascending") for name in LINK_COLUMNS]).columns
    )


def _match_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the links between entries with the same key, and the indices of entries that need not be forwarded."""
    key_order = np.argsort(entries[_KEY])
    is_run_start = run_starts(entries[_KEY, key_order])
    matched = key_order[~(is_run_start & np.roll(is_run_start, -1))]
    matched = matched[
        np.lexsort(
            (entries[_BLOCK, matched], entries[_DOC, matched], entries[_KEY, matched])
        )
    ]
    is_earliest = run_starts(entries[_KEY, matched])
    earliest = matched[is_earliest][np.cumsum(is_earliest) - 1]
    is_cross_doc = entries[_DOC, matched] != entries[_DOC, earliest]
    links = np.vstack(
        [entries[_DOC:, matched[is_cross_doc]], entries[_DOC:, earliest[is_cross_doc]]]
    )
    # Forward every block of the earliest document, since a later round may find an even earlier document.
    is_duplicate_block = ~is_earliest & ~run_starts(entries[_BLOCK, matched])
    return links, matched[is_cross_doc | is_duplicate_block]


def _partition_by_digit(
    matrix: np.ndarray, digits: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each radix digit with its matrix columns, preserving column order."""
    sorted_matrix = matrix.take(
        np.argsort(digits.astype(np.uint16), kind="stable"), axis=1
    )
    for digit, (start, end) in enumerate(
        pairwise(sizes_to_offsets(np.bincount(digits)))
    ):
        if start < end:
            yield digit, sorted_matrix[:, start:end]


def _bucket_by_content(buckets: range, matrix: np.ndarray) -> int:
    """Choose a bucket deterministically from a payload's contents, regardless of their arrival order."""
    return buckets[int(np.bitwise_xor.reduce(matrix, axis=None)) % len(buckets)]


def _match_and_route(
    entries: np.ndarray, previous_links: list[np.ndarray], buckets: range, fan_out: int
) -> pa.Table:
    """Match entries, then serialize the links and remaining entries and assign them to their next buckets."""
    new_links, resolved_indices = _match_entries(entries)
    links = _deduplicate_links([new_links, *previous_links])
    if len(buckets) == 1:
        doc_buckets = (links[0].view(np.uint64) * _KEY_BASE >> np.uint64(32)).view(
            np.int64
        ) % fan_out
        payloads = [
            {"bucket": bucket, "places": _compress(partition)}
            for bucket, partition in _partition_by_digit(links, doc_buckets)
        ]
    else:
        # A route's leading digit selects a subrange of the buckets, and the payload may go to any bucket in it.
        entries = np.delete(entries, resolved_indices, axis=1)
        stride = len(buckets) // fan_out
        digits, entries[_ROUTE] = np.divmod(entries[_ROUTE], stride)
        payloads = (
            [{"bucket": _bucket_by_content(buckets, links), "places": _compress(links)}]
            if links.size
            else []
        )
        for digit, partition in _partition_by_digit(entries, digits):
            payloads.append(
                {
                    "bucket": _bucket_by_content(
                        buckets[digit * stride :][:stride], partition
                    )
                }
                | _serialize_entries(partition)
            )
    return pa.Table.from_pylist(payloads, _SHUFFLE_SCHEMA)


def _run_shuffle_round(
    payloads_df: DataFrame, bucket_span: int, fan_out: int, num_tasks: int
) -> DataFrame:
    """Shuffle by bucket, then match each bucket's entries and route them within ``bucket_span`` adjacent buckets."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        payloads = bucket.to_pylist()
        links = [
            _decompress(payload["places"], len(LINK_COLUMNS))
            for payload in payloads
            if not payload["keys"]
        ]
        entries = np.hstack(
            [
                np.empty((4, 0), np.int64),
                *(
                    _deserialize_entries(payload)
                    for payload in payloads
                    if payload["keys"]
                ),
            ]
        )
        first_bucket = payloads[0]["bucket"] // bucket_span * bucket_span
        return _match_and_route(
            entries, links, range(first_bucket, first_bucket + bucket_span), fan_out
        )

    return (
        payloads_df.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, payloads_df.schema)
    )


def _deserialize_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize links into rows, with best-effort deduplication in bounded memory."""
    buffer, num_buffered = [], 0
    for payload in chain.from_iterable(batch["places"] for batch in batches):
        buffer.append(_decompress(payload.as_py(), len(LINK_COLUMNS)))
        num_buffered += buffer[-1].shape[1]
        if num_buffered > 2 * _LINKS_PER_MERGE:
            buffer = [_deduplicate_links(buffer)]
            if (num_buffered := buffer[0].shape[1]) > _LINKS_PER_MERGE:
                yield pa.record_batch(list(buffer.pop()), names=LINK_COLUMNS)
                num_buffered = 0
    if buffer:
        yield pa.record_batch(list(_deduplicate_links(buffer)), names=LINK_COLUMNS)


def find_reference_links(
    docs: DataFrame, window_words: int, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Return distinct ``LINK_COLUMNS`` rows, at most one per window also found in a document with a smaller id."""
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    text_bytes = valid_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(
        math.ceil(text_bytes / layout.bucket_text_bytes), shuffle_partitions, 2
    )
    num_rounds = math.ceil(
        math.log(target_buckets, min(layout.fan_out, np.iinfo(np.uint16).max))
    )
    fan_out = math.ceil(target_buckets ** (1 / num_rounds))
    num_buckets = fan_out**num_rounds
    block_words = layout.block_words

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            entries = _build_entries(chunk, window_words, block_words, num_buckets)
            yield from _match_and_route(
                entries, [], range(num_buckets), fan_out
            ).to_batches()

    # Sort so that a retried task produces the same chunks and sends each bucket the same entries and links.
    payloads_df = valid_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        index_partition, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    for round_no in range(1, num_rounds + 1):
        payloads_df = _run_shuffle_round(
            payloads_df,
            num_buckets // fan_out**round_no,
            fan_out,
            min(num_buckets, layout.max_tasks),
        )
    schema = ", ".join(f"{name} bigint" for name in LINK_COLUMNS)
    return (
        payloads_df.repartitionById(fan_out, "bucket")
        .mapInArrow(_deserialize_links, schema)
        .distinct()
    )
