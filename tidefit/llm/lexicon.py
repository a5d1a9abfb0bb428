"""Word-level log-odds of toxic versus clean text, and extraction of high-scoring passages."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidefit.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_bytes_and_offsets,
    split_words,
)
from tidefit.llm.segments import Segment, maximal_segments

# A term is a whole word or a stem (prefix) of the given length. Stems let a few
# examples generalize to unseen inflected forms.
TERM_LENGTHS = (2**30, 6, 5, 4, 3)
# A term is marked as toxic only if its toxic-to-clean frequency ratio significantly exceeds this value.
MIN_RATIO = 3.0
# Dirichlet prior: a pseudocount added to each term, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0

PASSAGE_TYPE = "struct<start: int, end: int, log_odds: double>"

# A term's length and text.
Term = tuple[int, str]


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds of the marked (toxic) terms, keyed by length, and the negative log-odds of any other word."""

    marked: dict[int, dict[str, float]]
    unmarked: float

    @classmethod
    def from_counts(
        cls, counts: Mapping[Term, np.ndarray], totals: np.ndarray
    ) -> Lexicon:
        """Build a lexicon from the ``[clean, toxic]`` counts of candidate terms and the totals over all words.

        Longer terms are processed first, and a marked term's counts are subtracted from its stems. Each word
        thus belongs to one term, and one insult doesn't flag every word that shares its prefix.
        """
        marked: dict[int, dict[str, float]] = {length: {} for length in TERM_LENGTHS}
        if not totals.all():
            return cls(marked, 0.0)

        def compute_log_odds(class_counts: np.ndarray) -> float:
            clean_rate, toxic_rate = class_counts / totals + PRIOR_COUNT / totals.sum()
            return math.log(toxic_rate / clean_rate)

        remaining_counts = dict(counts)
        unmarked_totals = totals
        for length, text in sorted(counts, reverse=True):
            class_counts = remaining_counts[length, text]
            if _is_significantly_toxic(*class_counts.tolist(), *totals.tolist()):
                marked[length][text] = compute_log_odds(class_counts)
                unmarked_totals = unmarked_totals - class_counts
                for stem in (
                    (stem_len, text[:stem_len])
                    for stem_len in TERM_LENGTHS
                    if stem_len < length
                ):
                    if stem in remaining_counts:
                        remaining_counts[stem] = remaining_counts[stem] - class_counts
        return cls(marked, compute_log_odds(unmarked_totals))

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Score each word by its longest matching marked term, defaulting to ``unmarked``."""
        scores = np.full(len(words), self.unmarked)
        for length, terms in sorted(self.marked.items()):
            if terms:
                term_ids = (
                    pc.index_in(
                        pc.utf8_slice_codeunits(words, 0, length), pa.array(terms)
                    )
                    .fill_null(-1)
                    .to_numpy()
                )
                scores[term_ids >= 0] = np.array(list(terms.values()))[
                    term_ids[term_ids >= 0]
                ]
        return scores

    def passages(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Return each text's word count and its maximal scoring segments as ``PASSAGE_TYPE``, in character offsets.

        The cumulative score only decreases between marked words, so the loop visits only the marked words.
        """
        words, vocabulary, word_ids = lower_case_words(texts)
        scores = self.log_odds(vocabulary)
        marked = np.flatnonzero((scores > 0)[word_ids])
        data, text_offsets = to_bytes_and_offsets(texts)
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        starts = to_char_offsets(words.starts[marked]).tolist()
        ends = to_char_offsets(
            words.starts[marked] + words.offsets[marked + 1] - words.offsets[marked]
        ).tolist()
        marked_scores = scores[word_ids[marked]].tolist()
        positions = marked.tolist()

        passages = []
        marked_ranges = pairwise(np.searchsorted(marked, words.bounds).tolist())
        for (first, stop), text_start in zip(
            marked_ranges, to_char_offsets(text_offsets).tolist()
        ):
            segments: list[Segment] = []
            for k in range(first, stop):
                low = (
                    segments[-1].high
                    + self.unmarked * (positions[k] - positions[k - 1] - 1)
                    if segments
                    else 0.0
                )
                segments.append(Segment(k, k, low, low + marked_scores[k]))
            maximal = maximal_segments(segments)
            passages.append(
                [
                    (
                        starts[s.first] - text_start,
                        ends[s.last] - text_start,
                        s.high - s.low,
                    )
                    for s in maximal
                ]
            )
        return np.diff(words.bounds), passages


def lower_case_words(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, their lowercase vocabulary, and each word's index in that vocabulary."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
    return (
        words,
        lowercased.dictionary,
        lowercased.indices.to_numpy()[encoded.indices.to_numpy()],
    )


def _is_significantly_toxic(
    n_clean: int, n_toxic: int, total_clean: int, total_toxic: int
) -> bool:
    """Test whether a term's toxic rate exceeds the ``MIN_RATIO`` baseline by the Bayesian information criterion."""
    baseline = MIN_RATIO * total_toxic / (MIN_RATIO * total_toxic + total_clean)
    if n_toxic <= baseline * (n_clean + n_toxic):
        return False
    rate = n_toxic / (n_clean + n_toxic)
    log_likelihood_ratio = n_toxic * math.log(rate / baseline) + (
        n_clean * math.log((1 - rate) / (1 - baseline)) if n_clean else 0
    )
    return log_likelihood_ratio > math.log(total_clean + total_toxic) / 2
