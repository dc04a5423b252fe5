"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Similar texts produce fingerprints with a small Hamming distance.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import map_text_chunks
from shelfwise.llm.components import connected_components
from shelfwise.llm.joins import (
    DOCUMENT_KEY,
    join_on,
    semi_join_documents,
    text_hash,
    anti_join_documents,
)
from shelfwise.llm.pigeonring import find_near_duplicate_links
from shelfwise.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's SimHash ``fingerprint`` from shingles of its ASCII-lowercased, whitespace-delimited words."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> dict[str, pa.Array]:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "fingerprint": pa.array(
                [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
            )
        }

    return map_text_chunks(
        docs.select("doc_id", text_hash(), "text"),
        compute_fingerprints,
        "fingerprint bigint",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each row with ``root``, the minimum fingerprint in its connected component.

    Rows with identical fingerprints collapse into a single graph node.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    roots = connected_components(
        find_near_duplicate_links(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    labeled_df = join_on(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return labeled_df.withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs``. Texts are read once and never shuffled.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum doc_id in
    the connected component.

    A text shorter than the shingle size forms a single shingle, and long texts are processed in full. Null text or
    text with no words gets fingerprint 0, which is linked like any other. A bit set in exactly half of the hashes is 0.
    Rows with null or duplicate ids are each assigned by their own text, and ``component_id`` is null if all ids in the
    component are null. Other columns are ignored. Empty input produces empty output.
    """
    labeled_df = _assign_components(docs, shingle_words, max_distance)
    component_ids = labeled_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_on(labeled_df, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one full row per ``group_near_duplicates`` component, keeping one with the smallest id."""
    labeled_df = _assign_components(docs, shingle_words, max_distance)
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    canonical_keys = labeled_df.groupBy("root").agg(F.min(sort_key).alias("keeper"))
    duplicate_keys = materialize(
        join_on(labeled_df, canonical_keys, ["root"])
        .groupBy(*DOCUMENT_KEY, (sort_key == F.col("keeper")).alias("is_keeper"))
        .count()
        .filter(~F.col("is_keeper") | (F.col("count") > 1))
    )
    unique_df = anti_join_documents(docs, duplicate_keys)
    duplicate_canonical_keys = duplicate_keys.filter("is_keeper")
    if duplicate_canonical_keys.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join_documents(docs, duplicate_canonical_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )
