"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range that starts and ends with a positive score.

    ``low`` is the cumulative score before ``first``, and ``high`` is the cumulative score after ``last``.
    """

    first: int
    last: int
    low: float
    high: float


def maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those on either side of it, in sequence order.

    A maximal segment starts and ends with a positive score, so the input only needs the positive scores, each
    as a single-item segment. A segment is extended only if that strictly increases its score.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a smaller ``low``. These links keep the scan linear.
    predecessors: list[int] = []
    for segment in positive_segments:
        candidate_idx = len(segments) - 1
        while True:
            while candidate_idx >= 0 and segments[candidate_idx].low >= segment.low:
                candidate_idx = predecessors[candidate_idx]
            if candidate_idx < 0 or segments[candidate_idx].high >= segment.high:
                break
            segment = Segment(
                segments[candidate_idx].first,
                segment.last,
                segments[candidate_idx].low,
                segment.high,
            )
            merge_start = candidate_idx
            candidate_idx = predecessors[candidate_idx]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(segment)
        predecessors.append(candidate_idx)
    return segments
