"""Licence notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a threshold fraction of the template's distinct words. Words are
ordered by block frequency in the corpus, rarest first. The prefix, length and positional filters of Xiao et
al. (WWW 2008) prune only pairs that cannot reach the threshold.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import array_literal, evaluated_once
from shelfwise.llm.batches import (
    Words,
    group_into_lists,
    map_text_chunks,
    sizes_to_offsets,
    run_starts,
)
from shelfwise.llm.joins import DOCUMENT_KEY, broadcast_if_small, join_on, text_hash
from shelfwise.llm.license_notices import PHRASES, TEMPLATES
from shelfwise.llm.text import PLAIN_WORD
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.sources.storage import materialize

THRESHOLD = 0.9
# Blocks start one stride apart and are two strides long, so any notice of up to this many words fits in one block.
MIN_STRIDE = 32

LabelledTexts = Sequence[tuple[str, str]]
_EncodedTexts = list[tuple[str, list[int]]]

_SCAN_SCHEMA = "n_words bigint, phrases array<struct<start: bigint, label: string>>"
_PREFIX_SCHEMA = "stride int, rank int, label string, template array<int>, template_place int, needed int"


def _encode_texts(
    labelled_texts: LabelledTexts, vocabulary: dict[str, int]
) -> _EncodedTexts:
    """Encode each text as token ids, adding unseen words to ``vocabulary`` in place."""
    encoded = []
    for label, text in labelled_texts:
        words = re.findall(PLAIN_WORD, text.encode().lower().decode())
        if not words:
            raise ValueError(f"a wording of {label!r} has no words")
        encoded.append(
            (label, [vocabulary.setdefault(word, len(vocabulary)) for word in words])
        )
    return encoded


def _find_phrases(words: Words, tokens: np.ndarray, phrases: _EncodedTexts) -> pa.Array:
    matches = []
    for label, phrase in phrases:
        starts = np.flatnonzero(tokens == phrase[0])
        starts = starts[starts + len(phrase) <= words.firsts[words.owners[starts] + 1]]
        for offset, token in enumerate(phrase):
            starts = starts[tokens[starts + offset] == token]
        matches += [(start, label) for start in starts.tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    doc_indices = words.owners[starts]
    labels = pa.array([label for _, label in matches], pa.string())
    match_structs = pa.StructArray.from_arrays(
        [starts - words.firsts[doc_indices], labels], ["start", "label"]
    )
    return group_into_lists(doc_indices, match_structs, len(words.counts))


def _block_token_sets(
    words: Words, tokens: np.ndarray, vocabulary_size: int, stride: int
) -> pa.Array:
    """Return the distinct in-vocabulary tokens in each block of each text. Other words cannot add to an overlap."""
    block_counts = np.maximum((words.counts - 1) // stride, 1)
    block_offsets = sizes_to_offsets(block_counts)
    known_positions = np.flatnonzero(tokens >= 0)
    doc_indices = words.owners[known_positions]
    last_block = (known_positions - words.firsts[doc_indices]) // stride
    blocks = block_offsets[doc_indices] + np.clip(
        [last_block - 1, last_block], 0, block_counts[doc_indices] - 1
    )
    packed_pairs = np.sort(
        blocks * vocabulary_size + tokens[known_positions], axis=None
    )
    block_ids, token_ids = np.divmod(
        packed_pairs[run_starts(packed_pairs)], vocabulary_size
    )
    token_sets = group_into_lists(
        block_ids, pa.array(token_ids, pa.int32()), block_offsets[-1]
    )
    return pa.ListArray.from_arrays(block_offsets.astype(np.int32), token_sets)


def _scan_texts(
    texts: pa.Array, vocabulary: pa.Array, phrases: _EncodedTexts, strides: list[int]
) -> dict[str, pa.Array]:
    words = Words(pc.ascii_lower(texts), PLAIN_WORD)
    tokens = pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy()
    blocks = {
        f"blocks_{stride}": _block_token_sets(words, tokens, len(vocabulary), stride)
        for stride in strides
    }
    return {
        "n_words": words.counts,
        "phrases": _find_phrases(words, tokens, phrases),
    } | blocks


def _explode_blocks(scanned: DataFrame, strides: list[int]) -> DataFrame:
    structs = (
        F.struct(
            F.lit(stride).alias("stride"), F.col(f"blocks_{stride}").alias("blocks")
        )
        for stride in strides
    )
    by_stride = scanned.select(*DOCUMENT_KEY, "n_words", F.inline(F.array(*structs)))
    return by_stride.select(
        *DOCUMENT_KEY,
        "n_words",
        "stride",
        F.posexplode("blocks").alias("block_no", "tokens"),
    )


def _rank_by_frequency(blocks: DataFrame, vocabulary_size: int) -> list[int]:
    """Return each token's rank by the number of blocks containing it, rarest first."""
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    order = np.argsort(
        [counts.get(token, 0) for token in range(vocabulary_size)], kind="stable"
    )
    return np.argsort(order).tolist()


def _template_prefixes(
    templates: _EncodedTexts, strides: list[int], ranks: list[int], threshold: float
) -> list[dict]:
    """Return one row per prefix token: a template's rarest tokens, at least one of which any match must contain."""
    rows = []
    for (label, tokens), stride in zip(templates, strides):
        template = sorted({ranks[token] for token in tokens})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(template))
        base_row = {
            "stride": stride,
            "label": label,
            "template": template,
            "needed": min_overlap,
        }
        for position, rank in enumerate(template[: len(template) - min_overlap + 1]):
            rows.append(base_row | {"rank": rank, "template_place": position})
    return rows


def _matching_blocks(
    blocks: DataFrame, prefixes: DataFrame, ranks: list[int]
) -> DataFrame:
    rank_lookup = array_literal(ranks, "array<int>")
    sorted_ranks = F.sort_array(
        F.transform("tokens", lambda token: F.get(rank_lookup, token))
    )
    ranked = blocks.withColumn("block", evaluated_once(sorted_ranks))
    probes = ranked.select("*", F.posexplode("block").alias("block_place", "rank"))
    length_filter = F.size("block") >= F.col("needed")
    max_overlap = F.least(
        F.size("block") - F.col("block_place"),
        F.size("template") - F.col("template_place"),
    )
    candidates = probes.join(prefixes, ["stride", "rank"]).filter(
        length_filter & (max_overlap >= F.col("needed"))
    )
    overlaps = candidates.withColumn(
        "shared", evaluated_once(F.array_intersect("block", "template"))
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the rarest one.
    is_match = (F.size("shared") >= F.col("needed")) & (
        F.array_min("shared") == F.col("rank")
    )
    return overlaps.filter(is_match).withColumn(
        "containment", F.size("shared") / F.size("template")
    )


def distinct_labels(*columns: str) -> Column:
    """Return the sorted, distinct labels in the given ``scan_licenses`` output columns."""
    return F.sort_array(
        F.array_distinct(F.concat(*(F.col(name)["label"] for name in columns)))
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = THRESHOLD,
    stride: int | None = None,
) -> DataFrame:
    """Return doc_id, n_words, phrases, matches, labels and score for each row of ``docs``.

    ``phrases`` lists every exact phrase match, and ``matches`` lists every matching block (start, end) with its
    template's label and containment. The score is 1 if a phrase matches, otherwise the highest containment, or 0 if
    nothing matches. Matching ignores ASCII case and punctuation. Texts are read once and never shuffled.

    Unless a fixed ``stride`` is given, the block size scales with each template's length. This lets a full licence
    text fit in one block while still requiring the words of a one-line notice to be close together.

    Null texts have no words, and long texts just produce more blocks. Rows with null or duplicate ids each get the
    result for their own text. Tied templates are all reported. Other columns are ignored. Empty input yields no rows.
    """
    if not 0 < threshold <= 1 or (stride is not None and stride < 1):
        raise ValueError("the threshold must lie in (0, 1] and the stride be positive")
    vocabulary: dict[str, int] = {}
    encoded_templates = _encode_texts(templates, vocabulary)
    encoded_phrases = _encode_texts(phrases, vocabulary)
    vocabulary_array = pa.array(list(vocabulary), pa.large_binary())
    template_strides = [
        stride or max(1 << (len(tokens) - 1).bit_length(), MIN_STRIDE)
        for _, tokens in encoded_templates
    ]
    strides = sorted(set(template_strides)) or [MIN_STRIDE]
    scan = partial(
        _scan_texts,
        vocabulary=vocabulary_array,
        phrases=encoded_phrases,
        strides=strides,
    )
    schema = ", ".join(
        [_SCAN_SCHEMA, *(f"blocks_{size} array<array<int>>" for size in strides)]
    )
    scanned = materialize(
        map_text_chunks(docs.select("doc_id", text_hash(), "text"), scan, schema)
    )

    blocks = _explode_blocks(scanned, strides)
    ranks = _rank_by_frequency(blocks, len(vocabulary))
    prefix_rows = _template_prefixes(
        encoded_templates, template_strides, ranks, threshold
    )
    prefixes = create_local_dataframe(docs.sparkSession, prefix_rows, _PREFIX_SCHEMA)
    start = F.col("block_no").cast("bigint") * F.col("stride")
    end = F.least(start + 2 * F.col("stride"), "n_words")
    match = F.struct(start.alias("start"), end.alias("end"), "label", "containment")
    matches = (
        _matching_blocks(blocks, broadcast_if_small(prefixes), ranks)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    best_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return (
        join_on(scanned, matches, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            "phrases",
            F.coalesce("matches", F.array()).alias("matches"),
        )
        .withColumn("labels", distinct_labels("phrases", "matches"))
        .withColumn(
            "score", F.when(F.size("phrases") > 0, 1.0).otherwise(best_containment)
        )
    )
