"""Toxicity classifier regularized to score a sentence consistently across identity groups.

Frequently targeted groups appear mostly in toxic examples, so a naive classifier learns to flag identity terms. To
reduce this bias, each labelled sentence that mentions a group is paired with versions that mention the other groups in
its category, and the squared logit difference is added to the loss (counterfactual logit pairing; Garg et al., AIES
2019).

The model is a logistic regression on the distinct words and stems of a text. Stems generalize to other forms of a
word. Weights are non-negative, so padding a toxic text with benign words cannot lower its score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import array_literal, uniform_draw
from shelfwise.llm.joins import broadcast_if_small
from shelfwise.llm.logistic import fit_logistic
from shelfwise.llm.text import let, null_to_empty, split_words
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.sources.storage import materialize

THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    ("mexican", "chinese", "indian", "nigerian", "turkish", "american"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
_STEM_LETTERS = 4
# Longer words are represented only by their stem, which bounds the model size.
_MAX_TERM_LETTERS = 100
_SENTENCE_END = r"[.!?\n]+"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training holds up to ``max_examples`` texts in memory, each as up to ``max_terms`` term ids."""

    max_examples: int = 50_000
    max_terms: int = 4_096
    # Weight of a sentence's mean squared logit difference, relative to one example's log loss.
    pairing: float = 5.0
    # The L1 penalty of a term is ``base_cost + noise_cost * sqrt(document frequency)``.
    base_cost: float = 0.5
    noise_cost: float = 0.1
    # L2 penalty, which spreads weight across co-occurring toxic terms.
    ridge: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _lowercase_words(text: Column | str) -> Column:
    return split_words(F.lower(text), _WORD)


def _extract_terms(words: Column) -> Column:
    """Return the words and their stems, including duplicates. Stems have a trailing hyphen."""

    def stem(word: Column) -> Column:
        return F.concat(F.substring(word, 1, _STEM_LETTERS), F.lit("-"))

    return let(words, lambda tokens: F.concat(tokens, F.transform(tokens, stem)))


def _string_array_literal(values: Sequence[str]) -> Column:
    return array_literal(list(values), "array<string>")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model. The logit of a text is ``bias`` plus the weights of its distinct terms."""

    bias: float
    weights: Mapping[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored on the bias alone."""
        vocabulary = _string_array_literal(self.weights)
        weight_map = F.map_from_arrays(
            vocabulary, array_literal(list(self.weights.values()), "array<double>")
        )
        matched_terms = F.array_intersect(
            _extract_terms(_lowercase_words(text)), vocabulary
        )
        logit = F.aggregate(
            matched_terms, F.lit(self.bias), lambda acc, term: acc + weight_map[term]
        )
        return 1 / (1 + F.exp(-logit))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% fold held out for evaluation. Null ids are never held out."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(HELD_OUT_FOLD)
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled texts, merging duplicates into one example with their mean label."""
    valid_labels = labels.filter(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(
            F.avg(F.col("toxic").cast("double")).alias("toxic")
        )
    )
    sample_key = uniform_draw("doc_id", "toxicity")
    sample = (
        doc_labels.filter(sample_key * doc_labels.count() < 2 * limit)
        .orderBy(sample_key)
        .limit(limit)
    )
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduped = (
        labelled.groupBy("text")
        .agg(F.avg("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
    )
    return materialize(
        deduped.withColumn(
            "terms", F.array_distinct(_extract_terms(_lowercase_words("text")))
        )
    )


def _explode_terms(examples: DataFrame) -> DataFrame:
    return examples.select("example", "toxic", F.explode("terms").alias("term"))


def _select_predictive_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the most predictive terms that occur in two or more texts and at least double the odds of toxicity."""
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    counts = (
        _explode_terms(examples)
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    doubles_odds = toxic_freq * (1 - base_rate) > 2 * base_rate * (
        doc_freq - toxic_freq
    )
    candidates = counts.filter(
        (doc_freq > 1) & doubles_odds & (F.length("term") <= _MAX_TERM_LETTERS)
    )
    top_terms = candidates.orderBy(
        ((toxic_freq - base_rate * doc_freq) / F.sqrt(doc_freq)).desc(), "term"
    ).limit(limit)
    return [row["term"] for row in top_terms.collect()]


def _build_design_matrix(
    examples: DataFrame, vocabulary: list[str], limit: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the indices of the examples containing each vocabulary term, and the labels of all examples."""
    term_ids = [
        {"term": term, "feature": feature} for feature, term in enumerate(vocabulary)
    ]
    vocab_df = F.broadcast(
        create_local_dataframe(
            examples.sparkSession, term_ids, "term string, feature int"
        )
    )
    encoded = (
        _explode_terms(examples)
        .join(vocab_df, "term")
        .groupBy("example")
        .agg(F.collect_set("feature").alias("features"))
    )
    labelled = examples.select("example", "toxic").join(encoded, "example", "left")
    table = labelled.orderBy("example").limit(limit).toArrow()
    feature_lists: pa.ListArray = table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    end_offsets = np.cumsum(np.bincount(features, minlength=len(vocabulary)))
    return (
        np.split(row_indices[np.argsort(features, kind="stable")], end_offsets)[:-1],
        table["toxic"].to_numpy(),
    )


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Swap each identity term in a sentence for every other in its category, returning original and swapped words.

    ``share`` sums to 1 across the swaps of one term in one sentence.
    """
    swaps = [
        {"term": term, "other": replacement, "share": 1 / (len(category) - 1)}
        for category in identity_terms
        for term in category
        for replacement in category
        if replacement != term
    ]
    swaps_df = broadcast_if_small(
        create_local_dataframe(
            texts.sparkSession, swaps, "term string, other string, share double"
        )
    )
    sentences = texts.select(
        F.explode(F.transform(F.split("text", _SENTENCE_END), _lowercase_words)).alias(
            "original"
        )
    )
    paired = sentences.withColumn("term", F.explode(F.array_distinct("original"))).join(
        swaps_df, "term"
    )
    swapped = F.transform(
        "original",
        lambda word: F.when(word == F.col("term"), F.col("other")).otherwise(word),
    )
    return paired.select("original", swapped.alias("swapped"), "share")


def _logit_pairing_matrix(pairs: DataFrame, terms: list[str]) -> np.ndarray:
    """Build the quadratic form mapping the weights of ``terms`` to the pairs' total squared logit difference."""
    original = _extract_terms(F.col("original"))
    swapped = _extract_terms(F.col("swapped"))
    removed = F.array_except(original, swapped)
    added = F.array_except(swapped, original)
    matrix = np.zeros((len(terms), len(terms)))
    for removed_terms, added_terms, pair_weight in sorted(
        pairs.groupBy(removed, added).sum("share").collect()
    ):
        delta = np.array(
            [(term in added_terms) - (term in removed_terms) for term in terms]
        )
        matrix += pair_weight * np.outer(delta, delta)
    return matrix


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have ``labels`` (``doc_id``, ``toxic`` from 0 to 1).

    Null labels and labels without a matching document are ignored. Multiple labels for one id or text are averaged.
    Null texts are treated as empty, and other columns are ignored. With no training examples, the model scores every
    text as 0.
    """
    examples = _sample_examples(docs, labels, settings.max_examples)
    identity_words = [word for category in settings.identity_terms for word in category]
    identity_vocab = list(
        dict.fromkeys(
            [*identity_words, *(f"{word[:_STEM_LETTERS]}-" for word in identity_words)]
        )
    )
    vocabulary = list(
        dict.fromkeys(
            [
                *identity_vocab,
                *_select_predictive_terms(
                    examples, settings.max_terms - len(identity_vocab)
                ),
            ]
        )
    )
    postings, targets = _build_design_matrix(
        examples, vocabulary, settings.max_examples
    )
    if not len(targets):
        return ToxicityModel(float("-inf"), {})
    l1_penalties = settings.base_cost + settings.noise_cost * np.sqrt(
        [len(row_indices) for row_indices in postings]
    )
    identity_examples = examples.filter(
        F.arrays_overlap("terms", _string_array_literal(identity_words))
    )
    pairing_penalty = (
        2
        * settings.pairing
        * _logit_pairing_matrix(
            generate_counterfactuals(identity_examples, settings.identity_terms),
            identity_vocab,
        )
    )
    bias, weights = fit_logistic(
        postings, targets, l1_penalties, settings.ridge, pairing_penalty
    )
    return ToxicityModel(
        bias,
        {
            term: weight
            for term, weight in zip(vocabulary, weights.tolist())
            if weight > 0
        },
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 at or above the threshold, otherwise 0).

    Scores depend only on the text, so duplicates get the same score. Requires no shuffle and supports streaming.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)
