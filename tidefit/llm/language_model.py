"""A class-based bigram language model (Brown et al., 1992) for distinguishing fluent text from noise.

P(word | previous word) = P(its class | the previous word's class) * P(word | its class).

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Every training
token is counted exactly, in a table that stays distributed. Only the most frequent tokens (the head) are sent
to the tasks; the long tail, which has no hot keys, is looked up with a join. In this module, out-of-vocabulary
(OOV, or ``unlisted``) means absent from the head, so an OOV token may still be in the tail.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.llm.batches import (
    WHITE_SPACE,
    map_column,
    packed,
    slice_batches,
    split_words,
)
from tidefit.llm.joins import prefilter_by_bitmap
from tidefit.llm.word_classes import (
    OTHER_ID_DTYPE,
    WORD_ID_DTYPE,
    cluster_words,
    count_transitions,
    assign_token_classes,
    assign_word_classes,
    word_numbers,
)
from tidefit.sources.storage import Location, Materializer, materialized, scratch_tables
from tidefit.sources.versions import new_version, require_version

# The token hash table is rebuilt for every slice, so use larger slices than usual to amortize the cost.
_SLICE_BYTES = 4 * 2**20
_OOV_FIELDS = ["token", "previous", "before", "after"]
_OOV_SCHEMA = "struct<token: string, previous: string, before: int, after: int>"
_PARTIAL_SCHEMA = f"n_tokens bigint, log_counts double, log_steps double, unlisted array<{_OOV_SCHEMA}>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Hyperparameters that control the model size.

    Exchange clustering runs up to ``sweeps`` passes to group the ``clustered_words`` most frequent tokens into
    ``classes`` classes. One more pass assigns every remaining token, however many there are, to the class that
    best fits its context. Tokens seen fewer than ``min_count`` times have too little context to be assigned
    individually; they and all unknown tokens are clustered as one word, but keep their own emission probabilities.
    At most ``head_words`` tokens are sent to tasks, which affects scores only if it is below ``clustered_words``.
    """

    classes: int = 64
    sweeps: int = 4
    clustered_words: int = 30_000
    min_count: int = 10
    head_words: int = 250_000

    def __post_init__(self) -> None:
        if self.clustered_words > np.iinfo(WORD_ID_DTYPE).max:
            raise ValueError(
                f"at most {np.iinfo(WORD_ID_DTYPE).max} words can be clustered"
            )


@dataclass(frozen=True)
class FrequentTokens:
    """The part of the model sent to tasks. Index 0 of ``log_counts`` and ``classes`` represents all OOV tokens.

    ``log_counts`` holds log10(count + 1) per token. ``log_steps[a, b]`` is log10(P(b | a) / w), where w is the sum
    of the add-one counts in class b. A token's log-probability is the sum of its entries in the two arrays.
    """

    tokens: pa.Array
    log_counts: np.ndarray
    classes: np.ndarray
    log_steps: np.ndarray

    def partial_scores(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each text's token count, its sums of ``log_counts`` and ``log_steps``, and its OOV tokens."""
        tokens, bounds = _tokenize(texts)
        token_ids = _lookup_token_ids(self.tokens, tokens)
        classes = self.classes[token_ids]
        oov_positions = np.flatnonzero(token_ids == 0)
        occurrences = _build_oov_contexts(
            tokens.take(oov_positions), token_ids, bounds, self.classes
        )
        return (
            np.diff(bounds),
            np.add.reduceat(self.log_counts[token_ids], bounds[:-1]),
            np.add.reduceat(self.log_steps[np.roll(classes, 1), classes], bounds[:-1]),
            pa.ListArray.from_arrays(
                np.searchsorted(oov_positions, bounds), occurrences
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Replace the text column with its ``partial_scores``, and add a unique row ID and the OOV count."""
        partial_df = map_column(
            docs, "text", self.partial_scores, _PARTIAL_SCHEMA, _SLICE_BYTES
        )
        return partial_df.withColumns(
            {"row": F.monotonically_increasing_id(), "n_unlisted": F.size("unlisted")}
        )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted model: the head, a ``(token, n, word_class)`` tail table, and total and distinct token counts."""

    head: FrequentTokens
    tail: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: ClassModelSettings = ClassModelSettings(),
        store: Materializer = materialized,
    ) -> ClassLanguageModel:
        """Fit the model on every row's text, including duplicates. With no rows, every text gets probability 1.

        Emissions use add-one smoothing, with one extra count for the unknown token. Transitions use a Dirichlet
        prior proportional to the class sizes. The token counts are materialized with ``store``.
        """
        texts = docs.select("text")
        counts = texts.mapInArrow(_count_tokens, "token string, n bigint")
        vocabulary = store(counts.groupBy("token").agg(F.sum("n").alias("n")))

        # A histogram of at most 256 buckets gives the totals and the count cutoff that keeps the head within its limit.
        bucket = F.floor(4 * F.log2("n"))
        histogram = sorted(
            vocabulary.groupBy(bucket).agg(F.count("*"), F.sum("n")).collect(),
            reverse=True,
        )
        n_distinct, n_tokens = (sum(row[k] for row in histogram) for k in (1, 2))
        within_limit = np.cumsum([row[1] for row in histogram]) <= settings.head_words
        in_head = bucket > max(
            (row[0] for row, fits in zip(histogram, within_limit) if not fits),
            default=-1,
        )
        head = (
            vocabulary.filter(in_head)
            .toArrow()
            .sort_by([("n", "descending"), ("token", "ascending")])
        )
        tokens = head["token"].combine_chunks()
        head_counts = head["n"].to_numpy()

        classes, tail, transitions = _learn_classes(
            texts, head, vocabulary.filter(~in_head), settings, store
        )
        class_weights = np.bincount(
            classes, np.append(1, head_counts + 1), settings.classes
        )
        for word_class, weight in (
            tail.groupBy("word_class").agg(F.sum(F.col("n") + 1)).collect()
        ):
            class_weights[word_class] += weight
        smoothed = transitions + settings.classes * class_weights / class_weights.sum()
        scaled_probs = (
            smoothed
            / smoothed.sum(axis=1, keepdims=True)
            / np.maximum(class_weights, 1)
        )
        log_steps = np.log10(
            scaled_probs, out=np.zeros_like(scaled_probs), where=scaled_probs > 0
        )
        frequent_tokens = FrequentTokens(
            tokens, np.log10(np.append(1, head_counts + 1)), classes, log_steps
        )
        return cls(frequent_tokens, tail, n_tokens, n_distinct)

    def publish(self, output: Location) -> None:
        """Save the model, including its ``head`` and ``tail`` tables, as the latest version in ``output``.

        Raises ``ValueError`` if the model was fitted on no text.
        """
        if not self.n_tokens:
            raise ValueError(
                "no text was seen, so this model would give every text the same score"
            )
        with new_version(output) as version:
            self.word_classes().write.parquet((version.folder / "head").path)
            self.tail.write.parquet((version.folder / "tail").path)
            version.notes.update(
                n_tokens=self.n_tokens,
                n_distinct=self.n_distinct,
                log_steps=self.head.log_steps.tolist(),
            )

    @classmethod
    def read_published(cls, output: Location) -> ClassLanguageModel:
        """Load the latest model published to ``output``. The tail is not collected to the driver."""
        version = require_version(output)
        head_df, tail = (
            output.spark.read.parquet((version.folder / name).path)
            for name in ("head", "tail")
        )
        head = head_df.toArrow().sort_by("rank")
        frequent_tokens = FrequentTokens(
            tokens=head["token"].combine_chunks()[1:],
            log_counts=head["log_count"].to_numpy(),
            classes=head["word_class"].to_numpy(),
            log_steps=np.array(version.notes["log_steps"]),
        )
        if "word_class" not in tail.columns:
            tail = tail.withColumn("word_class", F.lit(int(frequent_tokens.classes[0])))
        return cls(
            frequent_tokens,
            tail,
            version.notes["n_tokens"],
            version.notes["n_distinct"],
        )

    def word_classes(self) -> DataFrame:
        """Return ``(rank, token, word_class, log_count)`` for the head. Rank 0 (null token) covers all OOV tokens."""
        columns = {
            "rank": np.arange(len(self.head.classes)),
            "token": pa.concat_arrays(
                [pa.nulls(1, self.head.tokens.type), self.head.tokens]
            ),
            "word_class": self.head.classes,
            "log_count": self.head.log_counts,
        }
        return self.tail.sparkSession.createDataFrame(pa.table(columns))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for each row.

        ``score`` is the text's log10 probability, and ``unigram_score`` is the same from smoothed counts alone.
        ``n_known`` counts the tokens seen in training. A null or empty text has only the end-of-text token.
        Duplicate rows and null IDs each get their own result, other columns are ignored, and empty input
        gives empty output.
        """
        with scratch_tables(docs.sparkSession) as store:
            partial_df = store(self.head.scan(docs.select("doc_id", "text")))
            log_steps = complex_literal(
                self.head.log_steps.ravel().tolist(), "array<double>"
            )
            shared_class = int(self.head.classes[0])
            n_classes = len(self.head.log_steps)
            delta = sum(
                sign * F.get(log_steps, cell)
                for cell, sign in _transition_deltas(shared_class, n_classes)
            )
            tail_scores = (
                _join_tail_classes(
                    partial_df.select("row", F.inline("unlisted")),
                    self.tail,
                    shared_class,
                )
                .groupBy("row")
                .agg(
                    F.count("*").alias("n_in_tail"),
                    F.sum(F.log10(F.col("n") + 1)).alias("tail_log_counts"),
                    F.sum(delta).alias("change"),
                )
            )
            n_tokens = F.col("n_tokens")
            log_counts = F.col("log_counts") + F.zeroifnull("tail_log_counts")
            score = log_counts + (F.col("log_steps") + F.zeroifnull("change"))
            return materialized(
                partial_df.join(tail_scores, "row", "left").select(
                    "doc_id",
                    "n_tokens",
                    (n_tokens - F.col("n_unlisted") + F.zeroifnull("n_in_tail")).alias(
                        "n_known"
                    ),
                    (
                        log_counts
                        - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
                    ).alias("unigram_score"),
                    score.alias("score"),
                    F.pow(10.0, -score / n_tokens).alias("perplexity"),
                )
            )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array, with an empty string ending each text, and the offsets of the text boundaries."""
    words = split_words(texts, WHITE_SPACE)
    offsets = np.insert(
        words.offsets, words.bounds[1:], words.offsets[words.bounds[1:]]
    )
    return packed(words.letters, offsets, pa.string()), words.bounds + np.arange(
        len(words.bounds)
    )


def _lookup_token_ids(vocabulary: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Return each token's 1-based index in the vocabulary, or 0 for OOV tokens."""
    return pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy() + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            _tokenize(batch["text"])[0].value_counts().flatten(), ["token", "n"]
        )


def _encode_texts(
    texts: DataFrame, vocabulary: pa.Array, n_clustered: int
) -> DataFrame:
    """Encode texts as IDs in ``words`` and ``others``. Tokens with ID 0 in both are kept as strings in ``unlisted``."""

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        tokens, bounds = _tokenize(batch)
        token_ids = _lookup_token_ids(vocabulary, tokens)
        word_ids = np.where(token_ids <= n_clustered, token_ids, 0)
        other_positions = np.flatnonzero(word_ids == 0)
        oov_positions = np.flatnonzero(token_ids == 0)
        return [
            packed(word_ids.astype(WORD_ID_DTYPE), bounds),
            packed(
                token_ids[other_positions].astype(OTHER_ID_DTYPE),
                np.searchsorted(other_positions, bounds),
            ),
            pa.ListArray.from_arrays(
                np.searchsorted(oov_positions, bounds), tokens.take(oov_positions)
            ),
        ]

    return map_column(
        texts,
        "text",
        encode_batch,
        "words binary, others binary, unlisted array<string>",
        _SLICE_BYTES,
    )


def _learn_classes(
    texts: DataFrame,
    head: pa.Table,
    tail: DataFrame,
    settings: ClassModelSettings,
    store: Materializer,
) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """Return the head's classes (OOV class first), the tail with its classes, and the transition counts.

    The texts are read once, and all passes run on their token IDs. Each token is assigned using the classes its
    neighbours had after clustering, so the result is the same whether it is in the head or the tail.
    """
    n_eligible = np.count_nonzero(head["n"].to_numpy() >= settings.min_count)
    n_clustered = min(settings.clustered_words, n_eligible)
    with scratch_tables(texts.sparkSession) as scratch:
        corpus = scratch(
            _encode_texts(texts, head["token"].combine_chunks(), n_clustered)
        )
        words = corpus.select("words")
        head_words = corpus.select("words", "others")
        cluster_labels = cluster_words(
            words, n_clustered + 1, settings.classes, settings.sweeps
        )
        shared_class = int(cluster_labels[0])
        classes = initial_classes = np.append(
            cluster_labels, np.full(len(head) - n_clustered, shared_class)
        )
        transitions = initial_transitions = count_transitions(
            words, cluster_labels, settings.classes
        )

        if remaining_ids := range(n_clustered + 1, n_eligible + 1):
            classes = assign_word_classes(
                head_words, initial_classes, remaining_ids, initial_transitions
            )
            transitions = count_transitions(head_words, classes, settings.classes)

        tail, is_eligible = (
            tail.withColumn("word_class", F.lit(shared_class)),
            F.col("n") >= settings.min_count,
        )
        if not (eligible := tail.filter(is_eligible)).isEmpty():
            occurrences = prefilter_by_bitmap(
                _extract_oov_occurrences(corpus, initial_classes), eligible, "token"
            )
            assigned = store(
                assign_token_classes(
                    occurrences, initial_transitions, settings.min_count
                )
            )
            tail = tail.filter(~is_eligible).unionByName(assigned)
            occurrences = scratch(
                prefilter_by_bitmap(
                    _extract_oov_occurrences(corpus, classes), assigned, "token"
                )
            )
            transitions = _adjust_transitions(
                transitions,
                _join_tail_classes(occurrences, assigned, shared_class),
                shared_class,
            )
    return classes, tail, transitions


def _build_oov_contexts(
    oov_tokens: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, classes: np.ndarray
) -> pa.Array:
    """Return each OOV token (ID 0) with the classes ``before`` and ``after`` it, wrapping around within ``bounds``.

    ``previous`` is the preceding token if that is also OOV, since its actual class may differ, and null otherwise.
    """
    positions = np.flatnonzero(token_ids == 0)
    next_ids = np.roll(token_ids, -1)
    next_ids[bounds[1:] - 1] = token_ids[bounds[:-1]]
    previous = oov_tokens.take(
        pa.array(
            np.roll(np.arange(len(positions)), 1), mask=token_ids[positions - 1] != 0
        )
    )
    context_classes = (
        pa.array(classes[ids], pa.int32())
        for ids in (token_ids[positions - 1], next_ids[positions])
    )
    return pc.make_struct(
        oov_tokens, previous, *context_classes, field_names=_OOV_FIELDS
    )


def _extract_oov_occurrences(corpus: DataFrame, classes: np.ndarray) -> DataFrame:
    """Return one row per OOV token occurrence in the encoded corpus, with its context."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            token_ids = word_numbers(batch)
            contexts = _build_oov_contexts(
                batch["unlisted"].flatten(),
                token_ids,
                np.array([0, len(token_ids)]),
                classes,
            )
            yield pa.RecordBatch.from_struct_array(contexts)

    return corpus.mapInArrow(extract_contexts, _OOV_SCHEMA)


def _join_tail_classes(
    occurrences: DataFrame, tail: DataFrame, shared_class: int
) -> DataFrame:
    """Inner-join occurrences to the tail for ``n`` and ``word_class``, and resolve ``before`` to its actual class."""
    reassigned = tail.filter(F.col("word_class") != shared_class).selectExpr(
        "token AS previous", "word_class AS actual"
    )
    preceded_by_oov = (
        occurrences.filter(F.isnotnull("previous"))
        .join(reassigned, "previous", "left")
        .withColumn("before", F.coalesce("actual", "before"))
        .drop("actual")
    )
    return (
        occurrences.filter(F.isnull("previous"))
        .unionByName(preceded_by_oov)
        .drop("previous")
        .join(tail, "token")
    )


def _transition_deltas(shared_class: int, n_classes: int) -> list[tuple[Column, int]]:
    """Return the transition matrix cells to increment (1) or decrement (-1) when a tail token leaves the shared class.

    A transition between two such tokens is adjusted twice: the first updates its source, and the second its target.
    """
    prev_class = F.col("before")
    word_class = F.col("word_class")
    next_class = F.col("after")
    return [
        (prev_class * n_classes + word_class, 1),
        (prev_class * n_classes + shared_class, -1),
        (word_class * n_classes + next_class, 1),
        (shared_class * n_classes + next_class, -1),
    ]


def _adjust_transitions(
    transitions: np.ndarray, tail_occurrences: DataFrame, shared_class: int
) -> np.ndarray:
    """Return the transition counts with these occurrences moved from the shared class to their assigned classes."""
    deltas = _transition_deltas(shared_class, len(transitions))
    delta_structs = F.array(
        *(F.struct(cell.alias("cell"), F.lit(sign).alias("n")) for cell, sign in deltas)
    )
    adjusted = transitions.copy()
    for cell, n in (
        tail_occurrences.select(F.inline(delta_structs))
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        adjusted.flat[cell] += n
    return adjusted
