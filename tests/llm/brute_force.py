"""Brute-force reference implementations of the corpus operators."""

import re

import xxhash


def tokenize_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_normalized(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def get_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def get_covered_positions(words, n, target_ngrams):
    """Return the word positions covered by any n-gram in ``target_ngrams``."""
    starts = [
        start
        for start, ngram in enumerate(get_ngrams(words, n))
        if ngram in target_ngrams
    ]
    return {start + offset for start in starts for offset in range(n)}


def positions_to_spans(positions):
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def simhash(text):
    words = tokenize_whitespace(lower(text))
    shingles = get_ngrams(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_components(fingerprints, max_distance):
    distinct = set(fingerprints)
    edges = (
        (a, b)
        for a in distinct
        for b in distinct
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(distinct, edges)
