"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.llm.joins import broadcast_if_small, join_findings
from tidefit.llm.phrase_index import PositionalIndex
from tidefit.llm.text import word_keys
from tidefit.sources.storage import materialized, scratch_tables

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_words, hit_words, item_ids)`` for each row of ``docs``.

    Every window of ``window_size`` words in a benchmark item ``(item_id, text)`` is looked up in a positional
    index of the documents; shorter items are matched whole. Matching ignores punctuation and ASCII case, and
    allows each word to be up to ``slop`` positions off. ``hit_words`` lists the zero-based word positions
    covered by a match, and ``item_ids`` lists the matched items. Both are sorted.

    Null or empty text on either side has no words and matches nothing. Benchmark rows that share an id count as
    one item; items with a null id produce hits but aren't listed. Duplicate documents and those with null ids
    each get their own result row, and other columns are ignored. Empty ``docs`` produces no rows, and an empty
    benchmark produces no hits.
    """
    with scratch_tables(docs.sparkSession) as store:
        windows = store(_windows(benchmark, window_size))
        index = PositionalIndex.build(
            docs, windows.select(F.explode("words").alias("word")), store
        )
        return materialized(_match_benchmark_windows(index, windows, slop, store))


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Like ``find_contamination``, but use a prebuilt index of all words to avoid rescanning text per benchmark."""
    with scratch_tables(benchmark.sparkSession) as store:
        return materialized(
            _match_benchmark_windows(
                index, store(_windows(benchmark, window_size)), slop, store
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    contaminated = find_contamination(docs, benchmark, window_size, slop).filter(
        "size(hit_words) > 0"
    )
    return join_findings(
        docs, materialized(contaminated.select("doc_id", "text_hash")), "anti"
    )


def _windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return ``(item_id, words, phrase_id)`` for each distinct word window of each benchmark item."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", word_keys().alias("words"))
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", "start", window_size).alias("words"))
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _match_benchmark_windows(
    index: PositionalIndex, windows: DataFrame, slop: int, store: Store
) -> DataFrame:
    hits = (
        index.search(windows, slop, store)
        .join(broadcast_if_small(windows).select("phrase_id", "item_id"), "phrase_id")
        .groupBy("doc")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    hit_positions = F.expr(
        "transform(spans, span -> sequence(greatest(span.start, 0), least(span.start + span.length, n_words) - 1))"
    )
    return index.documents.join(hits, "doc", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))), F.array()
        ).alias("hit_words"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
    )
