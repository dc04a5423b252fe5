"""Text encoding with the ``tokenizers`` library, cached per distinct word.

A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each piece independently. Text can therefore
be split wherever that regex is guaranteed to split, and the token ids of each piece can be cached. Other tokenizer
types receive whole texts. In both cases the output matches ``Tokenizer.encode`` with ``add_special_tokens=False``.
"""

import codecs
import re
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfwise.llm.batches import (
    bytes_matching,
    get_buffer_and_offsets,
    split_by_size,
    split_bytes,
    sizes_to_offsets,
    text_bytes,
)
from shelfwise.llm.re_pair import TOKEN_ID

CACHE_BYTES = 64 << 20
_STEP_BYTES = 32 << 10

# The pre-tokenizer splits before the last space preceding a word, around the last newline preceding a word, and
# between a word and its trailing punctuation.
_CLOSING_PUNCTUATION = "[.,;:!?]"
# In UTF-8, an accented Latin-1 letter is 0xC3 followed by one of these bytes.
_ACCENTED = r"[\x80-\x96\x98-\xB6\xB8-\xBF]"
# Lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
_WORD_START = r"[A-Za-z0-9\xC3-\xE0\xE4-\xF4]"
# Matches a single word of Latin-1 letters, which the pre-tokenizer never splits.
_ONE_WORD = rf"^ ?(?:[A-Za-z]|\xC3{_ACCENTED})+$"
# Byte-level models map bytes with no visible Latin-1 character to code points starting at U+0100.
_BYTE_REMAPPING = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))
_BYTE_ALPHABET = "".join(chr(_BYTE_REMAPPING.get(byte, byte)) for byte in range(256))


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    preserves_added_tokens = all(
        re.fullmatch(r"<[A-Za-z0-9_|/]+>", token.content)
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level
        and preserves_added_tokens
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
    )


class Encoder:
    """Batch text encoder that caches the first ``CACHE_BYTES`` of pieces it sees, which include the common ones."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_by_pattern(self._tokenizer)
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null text is treated as empty."""
        data, bounds = text_bytes(texts)
        split_points = self._cuts(data, bounds)
        pieces = split_bytes(data, split_points).dictionary_encode()
        ids, offsets = get_buffer_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, TOKEN_ID),
            offsets[np.searchsorted(split_points, bounds)] // TOKEN_ID.itemsize,
        )

    def _cuts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        if self._may_cut:
            byte_values = np.frombuffer(data, np.uint8)
            precedes_word = bytes_matching(data, _WORD_START)[1:] & ~is_boundary[1:-1]
            is_newline = byte_values[:-1] == ord("\n")
            ends_word = bytes_matching(data, "[A-Za-z0-9]").copy()
            ends_word[1:] |= (byte_values[:-1] == 0xC3) & bytes_matching(
                data, _ACCENTED
            )[1:]
            is_boundary[:-2] |= (
                is_newline | (byte_values[:-1] == ord(" "))
            ) & precedes_word
            is_boundary[1:-1] |= (is_newline & precedes_word) | (
                ends_word[:-1] & bytes_matching(data, _CLOSING_PUNCTUATION)[1:]
            )
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return one byte string of token ids for each of the distinct ``pieces``, tokenizing any cache misses."""
        piece_idx = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known_ids) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        batches = split_by_size(
            new_pieces, pc.binary_length(new_pieces).to_numpy(), _STEP_BYTES
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._tokenize, batches)])
        if ids.nbytes + self._known_pieces.nbytes + new_pieces.nbytes <= CACHE_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, new_pieces]),
                ids,
            )
        return ids.take(cache_idx)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        data, bounds = text_bytes(pieces)
        byte_level_text, _ = codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)
        word_mask = (
            pc.match_substring_regex(pieces, _ONE_WORD).to_numpy(zero_copy_only=False)
            & self._may_cut
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [token.id for token in tokenize(byte_level_text[start:end])]
                if is_word
                else encode(
                    data[start:end].decode(errors="replace"), add_special_tokens=False
                ).ids
            )
            for is_word, (start, end) in zip(
                word_mask.tolist(), pairwise(bounds.tolist())
            )
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        return split_bytes(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID), offsets * TOKEN_ID.itemsize
        )
