"""Byte-level byte-pair encoding (BPE) that splits text at guaranteed token boundaries.

Two adjacent bytes can never be merged unless some vocabulary token contains that pair, so it is safe to
split the text between them. Together with the tokenizer's pre-tokenization boundaries, this produces
short, independent fragments. Each distinct fragment in a batch is encoded once,
and the results are concatenated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tidefit.llm.batches import to_bytes_and_offsets, packed

TOKEN_ID_DTYPE = np.dtype("<u4")
OTHER, LETTER, NUMBER, SPACE = range(4)

# Contraction suffixes that byte-level tokenizers keep attached to their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_NO_MERGE = np.iinfo(np.uint32).max
_FRAGMENT_END, _MERGED_AWAY = 2**31 - 1, -1


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a single 64-bit key."""
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE encoder and decoder for Arrow arrays. Token ids are packed as ``TOKEN_ID_DTYPE``.

    ``tokens`` maps ids to bytes, and ``byte_ids`` maps single bytes to ids. ``merges`` holds the ``pair_keys``
    in rank order, and ``merged_ids`` the id each merge produces. ``joinable[256 * a + b]`` is true if any token
    contains byte a followed by byte b. ``character_kinds`` maps code points to character classes.
    ``special_ids`` maps special tokens, which encode to a single id wherever they occur, to their ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: pd.Index
    merged_ids: np.ndarray
    joinable: np.ndarray
    character_kinds: np.ndarray
    special_ids: dict[bytes, int]

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self.fragment_offsets(data, offsets)
        fragments = packed(data, boundaries).dictionary_encode()
        encoded_specials = packed(
            np.array(list(self.special_ids.values()), TOKEN_ID_DTYPE),
            np.arange(len(self.special_ids) + 1),
        )
        special_matches = encoded_specials.take(
            pc.index_in(fragments.dictionary, pa.array(self.special_ids, pa.binary()))
        )
        ids, id_offsets = to_bytes_and_offsets(
            pc.coalesce(special_matches, self._merge(fragments.dictionary)).take(
                fragments.indices
            )
        )
        return packed(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to bytes, skipping unknown ids."""
        data, offsets = to_bytes_and_offsets(encoded)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(
                f"token ids must be packed in {TOKEN_ID_DTYPE.itemsize} bytes each"
            )
        tokens_with_fallback = pa.concat_arrays([self.tokens, pa.array([b""])])
        text, text_offsets = to_bytes_and_offsets(
            tokens_with_fallback.take(
                np.minimum(data.view(TOKEN_ID_DTYPE), len(self.tokens))
            )
        )
        return packed(text, text_offsets[offsets // TOKEN_ID_DTYPE.itemsize])

    def fragment_offsets(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets in the concatenated texts that no token can span."""
        raw = data.tobytes()
        special_spans = self._special_spans(raw, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, int)] = True

        is_char_boundary = np.append((data & 0xC0) != 0x80, True)
        is_boundary[is_char_boundary] = self._word_cuts(
            raw.decode(), walls=is_boundary[is_char_boundary]
        )
        is_boundary[1:-1] |= ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not any(token in raw for token in self.special_ids):
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        return [
            match.span()
            for text_span in pairwise(text_offsets)
            for match in pattern.finditer(raw, *text_span)
        ]

    def _word_cuts(self, text: str, walls: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries, given a mask ``walls`` of text and special-token boundaries.

        A word is a contraction or a run of one character class. The last whitespace character before
        non-whitespace is split from its run and, if it is a plain space, attached to the next word.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self.character_kinds[code_points]
        is_last_space = (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~walls[1:-1]
        is_boundary = walls.copy()
        is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & ~(
            is_last_space & (code_points[:-1] == ord(" "))
        )
        is_boundary[:-2] |= is_last_space
        for contraction in _CONTRACTION.finditer(text):
            start, stop = contraction.span()
            if is_boundary[start] and not (walls[start + 1] or walls[stop - 1]):
                is_boundary[start + 1], is_boundary[stop] = False, True
        return is_boundary

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Encode all fragments at once. Each iteration applies the lowest-rank merge in every unfinished fragment."""
        data, offsets = to_bytes_and_offsets(fragments)
        symbols = np.insert(self.byte_ids[data], offsets[1:], _FRAGMENT_END)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        result = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        while len(symbols):
            stops = np.flatnonzero(symbols == _FRAGMENT_END) + 1
            sizes = np.diff(stops, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, stops - sizes), sizes)
            is_active = min_ranks != _NO_MERGE
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            result[positions[merge_indices]] = symbols[merge_indices] = self.merged_ids[
                ranks[merge_indices]
            ]
            result[positions[merge_indices + 1]], is_active[merge_indices + 1] = (
                _MERGED_AWAY,
                False,
            )
            ranks[merge_indices - 1] = self._ranks(
                symbols[merge_indices - 1], symbols[merge_indices]
            )
            ranks[merge_indices] = self._ranks(
                symbols[merge_indices], symbols[merge_indices + 2]
            )
            symbols = symbols[is_active]
            ranks = ranks[is_active]
            positions = positions[is_active]

        result = result[result != _MERGED_AWAY]
        ends = np.flatnonzero(result == _FRAGMENT_END)
        return packed(
            np.delete(result, ends).astype(TOKEN_ID_DTYPE),
            np.append(0, ends - np.arange(len(ends))),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs get -1, which wraps around to ``_NO_MERGE``."""
        return self.merges.get_indexer(pair_keys(left, right)).astype(np.uint32)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[((positions - run_starts) & 1) == 0]
