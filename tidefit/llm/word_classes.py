"""Brown word classes by distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The corpus is a binary column ``words`` of 16-bit word IDs, in which every text ends with the same
end-of-text token. That token therefore also precedes every text, so any sequence of texts can be treated
as circular. ID 0 represents all unclustered words. The optional ``others`` column distinguishes them
with a 32-bit ID for each 0.

Each sweep is one Spark job. Tasks count the classes adjacent to every word, the counts are aggregated by
word block, and each block reassigns its words, one at a time, to the class with the largest likelihood gain.
Within a sweep, context words keep their classes from the start of the sweep.

Blocks are updated independently, so simultaneous moves can collapse many words into one class. To prevent
this, the most frequent words share the first block, and the first sweep updates only that block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.llm.batches import to_bytes_and_offsets, map_rows, packed, slice_batches

WORD_ID_DTYPE = np.dtype("<u2")
OTHER_ID_DTYPE = np.dtype("<u4")
# Fixed so that the classes don't depend on the size of the Spark cluster.
_BLOCK_WORDS = 512


def cluster_words(
    corpus_df: DataFrame, num_words: int, num_classes: int, max_sweeps: int
) -> np.ndarray:
    """Cluster the words and return the class of each word ID.

    IDs from 1 must be in descending frequency order. IDs below ``num_classes`` start in their own class,
    and the rest start in class 0.
    """
    classes = np.where(np.arange(num_words) < num_classes, np.arange(num_words), 0)
    num_blocks = math.ceil(num_words / _BLOCK_WORDS)
    for sweep in range(max_sweeps if num_words > num_classes else 0):
        previous_classes = classes
        classes = _run_sweep(
            corpus_df, classes, num_classes, num_blocks if sweep else 1
        )
        if sweep and np.array_equal(previous_classes, classes):
            break
    return classes


def count_transitions(
    corpus_df: DataFrame, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the transition count matrix, where entry ``[i, j]`` is how often class i is followed by class j."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes**2, np.int64)
        for words in _iter_word_ids(batches):
            counts += np.bincount(
                np.roll(classes[words], 1) * num_classes + classes[words],
                minlength=len(counts),
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    transitions = np.zeros(num_classes**2, np.int64)
    for cell, n in (
        corpus_df.mapInArrow(count_bigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        transitions[cell] = n
    return transitions.reshape(num_classes, num_classes)


def assign_word_classes(
    corpus_df: DataFrame,
    classes: np.ndarray,
    target_ids: range,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return a copy of ``classes`` with each word in ``target_ids`` assigned the most likely class for its context.

    Context counts are sparse, so only nonzero entries are shuffled, packed by word block. Words are
    assigned to blocks round-robin to balance the load.
    """
    num_classes = len(transitions)
    width = 2 * len(transitions)
    num_blocks = math.ceil(len(target_ids) / _BLOCK_WORDS)
    cells_per_block = _BLOCK_WORDS * width
    cell_dtype = np.min_scalar_type(cells_per_block - 1)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_ids(batches):
            positions = np.flatnonzero(
                (words >= target_ids.start) & (words < target_ids.stop)
            )
            row_idx, block = np.divmod(words[positions] - target_ids.start, num_blocks)
            contexts = np.stack(
                [
                    classes[words[(positions + 1) % len(words)]],
                    num_classes + classes[words[positions - 1]],
                ]
            )
            cells, counts = np.unique(
                block * cells_per_block + row_idx * width + contexts, return_counts=True
            )
            starts = np.flatnonzero(np.diff(cells // cells_per_block, prepend=-1))
            offsets = np.append(starts, len(cells))
            yield pa.record_batch(
                {
                    "block": cells[starts] // cells_per_block,
                    "cells": packed(
                        (cells % cells_per_block).astype(cell_dtype), offsets
                    ),
                    "counts": packed(counts.astype(np.uint32), offsets),
                }
            )

    def classify_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, block_rows in groupby(rows, lambda row: row[0]):
            context_counts = np.zeros(cells_per_block)
            for _, cells, counts in block_rows:
                context_counts[np.frombuffer(cells, cell_dtype)] += np.frombuffer(
                    counts, np.uint32
                )
            yield from zip(
                target_ids[block::num_blocks],
                _most_likely_classes(
                    context_counts.reshape(-1, width), transitions
                ).tolist(),
            )

    counts_df = corpus_df.mapInArrow(
        count_contexts, "block bigint, cells binary, counts binary"
    )
    partitioned_df = counts_df.repartition("block").sortWithinPartitions("block")
    assignments = map_rows(
        partitioned_df, "cells", classify_words, "word int, chosen int"
    ).toArrow()
    updated_classes = classes.copy()
    updated_classes[assignments["word"].to_numpy()] = assignments["chosen"].to_numpy()
    return updated_classes


def assign_token_classes(
    occurrences_df: DataFrame, transitions: np.ndarray, min_count: int
) -> DataFrame:
    """Return ``(token, n, word_class)`` for each token with at least ``min_count`` rows of ``(token, before, after)``.

    This is the equivalent of ``assign_word_classes`` for tokens too rare to have an ID. They rarely repeat
    within a task, so the rows are shuffled once, without map-side aggregation, and counted afterwards.
    """
    num_classes = len(transitions)

    def classify_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, counts = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            context_counts = np.zeros((len(batch), 2 * num_classes))
            context_counts[batch["cells"].value_parent_indices().to_numpy(), cells] = (
                counts
            )
            classes = _most_likely_classes(context_counts, transitions)
            yield pa.record_batch(
                {
                    "token": batch["token"],
                    "n": batch["n"],
                    "word_class": classes.astype(np.int32),
                }
            )

    return (
        occurrences_df.select("token", "before", "after")
        .repartition("token")
        .select(
            "token",
            F.explode(F.array("after", F.col("before") + num_classes)).alias("cell"),
        )
        .groupBy("token", "cell")
        .agg(F.count("*").alias("n"))
        .groupBy("token")
        .agg(
            F.collect_list(F.struct("cell", "n")).alias("cells"),
            F.sum("n").alias("neighbours"),
        )
        .filter(F.col("neighbours") >= 2 * min_count)
        .selectExpr("token", "cells", "neighbours div 2 AS n")
        .mapInArrow(classify_tokens, "token string, n bigint, word_class int")
    )


def word_numbers(part: pa.RecordBatch) -> np.ndarray:
    """Return the concatenated word IDs of all texts in a batch."""
    words = to_bytes_and_offsets(part["words"])[0].view(WORD_ID_DTYPE).astype(np.int64)
    if "others" in part.column_names:
        words[words == 0] = to_bytes_and_offsets(part["others"])[0].view(OTHER_ID_DTYPE)
    return words


def exchange_words(
    context_counts: np.ndarray, classes: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Reassign each word in turn to the class that maximises the likelihood of its context.

    Each row of ``context_counts`` counts the classes after and before one word. Each row of ``class_counts``
    sums those counts over all words in a class, including words in other blocks. Ties go to the lowest class ID.
    """
    classes = classes.copy()
    matrix = class_counts.T.astype(float)
    class_totals = class_counts.sum(axis=1, dtype=float)
    for word, counts in enumerate(context_counts):
        nonzero_idx = np.flatnonzero(counts)
        word_counts = counts[nonzero_idx]
        word_total = counts.sum()
        matrix[nonzero_idx, classes[word]] -= word_counts
        class_totals[classes[word]] -= word_total
        cells = matrix[nonzero_idx]
        gains = (_x_log_x(cells + word_counts[:, None]) - _x_log_x(cells)).sum(axis=0)
        classes[word] = np.argmax(
            gains - _x_log_x(class_totals + word_total) + _x_log_x(class_totals)
        )
        matrix[nonzero_idx, classes[word]] += word_counts
        class_totals[classes[word]] += word_total
    return classes


def _run_sweep(
    corpus_df: DataFrame, classes: np.ndarray, num_classes: int, num_blocks: int
) -> np.ndarray:
    """Run one exchange sweep over the first ``num_blocks`` word blocks and return the updated classes."""
    width = 2 * num_classes

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(len(classes) * width, np.int64)
        for words in _iter_word_ids(batches):
            np.add.at(flat_counts, words * width + np.roll(classes[words], -1), 1)
            np.add.at(
                flat_counts, words * width + num_classes + np.roll(classes[words], 1), 1
            )
        context_counts = flat_counts.reshape(-1, width)
        class_counts = [
            context_counts[classes == class_id].sum(axis=0)
            for class_id in range(num_classes)
        ]
        for block in range(num_blocks):
            counts = np.vstack(
                [class_counts, context_counts[block * _BLOCK_WORDS :][:_BLOCK_WORDS]]
            )
            yield pa.record_batch({"block": [block], "counts": [counts.tobytes()]})

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                ).reshape(-1, width)
        for block, counts in totals.items():
            words = block * _BLOCK_WORDS + np.arange(len(counts) - num_classes)
            best_classes = exchange_words(
                counts[num_classes:], classes[words], counts[:num_classes]
            )
            yield pa.record_batch({"word": words, "chosen": best_classes})

    # Each task emits fixed-size counts regardless of its input size, so coalesce to one task per core.
    assignments = (
        corpus_df.coalesce(corpus_df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(count_contexts, "block bigint, counts binary")
        .repartition("block")
        .mapInArrow(reassign_words, "word bigint, chosen bigint")
        .toArrow()
    )
    updated_classes = classes.copy()
    updated_classes[assignments["word"].to_numpy()] = assignments["chosen"].to_numpy()
    return updated_classes


def _iter_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return map(word_numbers, slice_batches(batches, "words"))


def _most_likely_classes(
    context_counts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the class that maximises each word's context likelihood, with add-one smoothing of the transitions."""
    smoothed = np.hstack([transitions, transitions.T]) + 1
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return np.einsum("tn,cn->tc", context_counts, log_probs).argmax(axis=1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
