"""Detect toxic passages and use them to score documents.

Each word is scored by its log-odds between toxic and clean texts, and a linear scan finds all maximal-scoring
segments. In clean text of n words, the number of segments that reach a score S is approximately Poisson
with mean K n exp(-lambda S) (Karlin and Altschul, 1990). This extreme value distribution, fitted to clean
examples, gives each passage a surprise score adjusted for document length. The scores are summed per
document, and a logistic curve converts the sum to a probability.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidefit.functions.scores import is_binary_label, probability_of
from tidefit.llm.batches import map_to_struct, map_column, slice_batches
from tidefit.llm.lexicon import (
    MIN_RATIO,
    PASSAGE_TYPE,
    TERM_LENGTHS,
    Lexicon,
    lower_case_words,
)
from tidefit.llm.text import text_hash, valid_utf8_text
from tidefit.operators import newton
from tidefit.sources.storage import Location, Materializer, scratch_tables
from tidefit.sources.versions import new_version, require_version

MAX_EXAMPLES = 50_000
SIGNIFICANCE = 0.05
TOXICITY_THRESHOLD = 0.5
# A term must account for at least 1 / _MAX_TERMS of all toxic occurrences, which caps the terms of each length.
_MAX_TERMS = 250_000
_MIN_DOC_FREQUENCY = 3
_NUM_FOLDS = 5
# Document frequency columns for a word: clean and toxic in the first fold, then in the second, and so on.
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]
_SCAN_SCHEMA = f"n_words bigint, passages array<{PASSAGE_TYPE}>"
# Pseudo-observations of (label, evidence) that keep the logistic curve increasing even with very few examples.
_PRIOR_EXAMPLES = [(0, 0.0), (1, math.log(50))]
_MODEL_FILE = "model.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Distribution of passage scores in clean text, with parameters lambda (``decay``) and ln K (``log_rate``)."""

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> ExtremeValueDistribution:
        """Fit an exponential tail above the minimum score, with one pseudo-passage at the theoretical lambda of 1."""
        num_words, num_passages, total_score, min_score = (
            clean_df.agg(
                F.sum("n_words"),
                F.sum(F.size("passages")),
                F.sum(
                    F.aggregate(
                        "passages.log_odds", F.lit(0.0), lambda acc, score: acc + score
                    )
                ),
                F.min(F.array_min("passages.log_odds")),
            )
            .toDF("words", "passages", "total", "lowest")
            .fillna(0)
            .first()
        )
        decay = (num_passages + 1) / (total_score - num_passages * min_score + 1)
        return cls(
            decay, math.log((num_passages + 1) / (num_words + 1)) + decay * min_score
        )

    def surprise(self, passage: Column) -> Column:
        """Return the negative log of the expected count of passages scoring this high in clean text of ``n_words``."""
        return self.decay * passage["log_odds"] - self.log_rate - F.log("n_words")

    def p_value(self, passage: Column) -> Column:
        return -F.expm1(-F.exp(-self.surprise(passage)))

    def evidence(self) -> Column:
        """Return ``log1p`` of the sum of the positive surprise scores of the row's ``passages``."""
        zero = F.lit(0.0)
        return F.log1p(
            F.aggregate(
                "passages",
                zero,
                lambda acc, x: acc + F.greatest(self.surprise(x), zero),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a null distribution of passage scores and logistic calibration."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels_df`` (doc_id, toxic).

        At most ``max_examples`` labels are sampled by a hash of the ID. Other labels and null IDs are
        ignored. Identical texts are deduplicated into one example, which is toxic if any of its labels is.
        The null distribution and the logistic curve are fitted on out-of-fold scores. If either class is
        missing, the model classifies nothing as toxic.
        """
        labelled_df = docs_df.select("doc_id", valid_utf8_text()).join(
            F.broadcast(_sample_labels(labels_df, max_examples)), "doc_id"
        )
        deduplicated_df = labelled_df.groupBy("text").agg(
            F.max("toxic").cast("int").alias("toxic")
        )
        with scratch_tables(docs_df.sparkSession) as materialize:
            examples_df = materialize(
                deduplicated_df.withColumn(
                    "fold", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS))
                )
            )
            lexicon, out_of_fold_lexicons = _learn_lexicons(examples_df, materialize)
            scanned_df = materialize(
                _scan_out_of_fold(examples_df, out_of_fold_lexicons)
            )
            null_dist = ExtremeValueDistribution.fit(scanned_df.where("toxic = 0"))
            points = scanned_df.select("toxic", null_dist.evidence()).toArrow()
        return cls(
            lexicon,
            null_dist,
            *_fit_logistic_curve(
                np.array([column.to_numpy() for column in points.columns])
            ),
        )

    def publish(self, output: Location) -> None:
        """Save the model as the latest version in ``output``. Raise ``ValueError`` if it has no toxic terms."""
        if not any(self.lexicon.marked.values()):
            raise ValueError(
                "no toxic term was learned, so this model would pass every text"
            )
        with new_version(output) as version:
            (version.folder / _MODEL_FILE).write_json(asdict(self))

    @classmethod
    def read_published(cls, output: Location) -> ToxicityModel:
        """Load the latest published model from ``output``."""
        model_data = (require_version(output).folder / _MODEL_FILE).read_json()
        toxic_terms = {
            int(length): terms
            for length, terms in model_data["lexicon"]["marked"].items()
        }
        lexicon = Lexicon(toxic_terms, model_data["lexicon"]["unmarked"])
        return cls(
            lexicon,
            ExtremeValueDistribution(**model_data["law"]),
            model_data["intercept"],
            model_data["slope"],
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, text_hash, n_words, score, passages)`` for each row, using only its text and no shuffle.

        ``score`` is the probability that the text is toxic. ``passages`` lists all significant passages, with
        zero-based ``start`` and ``end`` character offsets, ``log_odds`` and ``p_value``. Null or empty text
        has no passages and scores like any text without toxic terms. Duplicate rows and rows with null IDs
        each produce an output row, other columns are ignored, and empty input produces empty output.
        """
        texts_df = docs_df.select("doc_id", text_hash(), valid_utf8_text())
        with_p_values = F.transform(
            "passages",
            lambda passage: passage.withField("p_value", self.law.p_value(passage)),
        )
        return map_column(texts_df, "text", self.lexicon.passages, _SCAN_SCHEMA).select(
            "doc_id",
            "text_hash",
            "n_words",
            self._probability().alias("score"),
            F.filter(
                with_p_values, lambda passage: passage["p_value"] <= SIGNIFICANCE
            ).alias("passages"),
        )

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Uses a single scan with no join or shuffle."""
        scan = map_to_struct(valid_utf8_text(), self.lexicon.passages, _SCAN_SCHEMA)
        return (
            docs_df.select(F.struct(docs_df["*"]).alias("row"), scan.alias("scan"))
            .select("row", "scan.*")
            .where(self._probability() < threshold)
            .select("row.*")
        )

    def _probability(self) -> Column:
        return probability_of(self.intercept + self.slope * self.law.evidence())


def _sample_labels(labels_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` valid labels, prefiltering to about twice that before the single-task limit."""
    valid_df = labels_df.where(is_binary_label(F.col("toxic")) & F.isnotnull("doc_id"))
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_df.count(), 1)))
    sampled_df = (
        valid_df.where(hash_bucket < 2 * sample_size)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return sampled_df.orderBy(hash_bucket, "doc_id").limit(sample_size)


def _learn_lexicons(
    examples_df: DataFrame, materialize: Materializer
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all examples, and one per fold with that fold held out."""
    sum_exprs = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    schema = "word string, " + ", ".join(
        f"{column} bigint" for column in _COUNT_COLUMNS
    )
    word_counts_df = materialize(
        examples_df.mapInArrow(_count_doc_frequencies, schema)
        .groupBy("word")
        .agg(*sum_exprs)
    )
    totals = np.reshape(
        word_counts_df.agg(*sum_exprs).fillna(0).first(), (_NUM_FOLDS, 2)
    )
    total_clean, total_toxic = totals.sum(axis=0).astype(float).tolist()

    clean_count, toxic_count = (
        sum(map(F.col, _COUNT_COLUMNS[label::2])) for label in (0, 1)
    )
    candidates_df = (
        word_counts_df.withColumn("length", F.explode(F.lit(list(TERM_LENGTHS))))
        .groupBy("length", F.left("word", "length"))
        .agg(*sum_exprs)
        .where(toxic_count >= max(_MIN_DOC_FREQUENCY, total_toxic / _MAX_TERMS))
        .where(toxic_count * total_clean > MIN_RATIO * clean_count * total_toxic)
    )
    counts = {
        (length, prefix): np.reshape(freqs, (_NUM_FOLDS, 2))
        for length, prefix, *freqs in candidates_df.collect()
    }

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        return Lexicon.from_counts(
            {term: fold_mask @ freqs for term, freqs in counts.items()},
            fold_mask @ totals,
        )

    return build_lexicon(np.ones(_NUM_FOLDS, int)), [
        build_lexicon(mask) for mask in 1 - np.eye(_NUM_FOLDS, dtype=int)
    ]


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency by label and fold. A word counts at most once per text."""
    for chunk in slice_batches(batches, "text"):
        words, vocab, word_ids = lower_case_words(chunk["text"])
        pairs = np.sort(
            word_ids * np.int64(len(chunk))
            + np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
        )
        word_idx, doc_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(chunk))
        column_idx = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
        counts = np.bincount(
            column_idx[doc_idx] * len(vocab) + word_idx,
            minlength=len(_COUNT_COLUMNS) * len(vocab),
        )
        yield pa.record_batch(
            [vocab, *counts.reshape(len(_COUNT_COLUMNS), len(vocab))],
            ["word", *_COUNT_COLUMNS],
        )


def _scan_out_of_fold(
    examples_df: DataFrame, out_of_fold_lexicons: Sequence[Lexicon]
) -> DataFrame:
    schema = StructType.fromDDL(f"toxic int, {_SCAN_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))], "text"
                ):
                    yield pa.record_batch(
                        [chunk["toxic"], *lexicon.passages(chunk["text"])],
                        schema=arrow_schema,
                    )

    return examples_df.mapInArrow(scan, schema)


def _fit_logistic_curve(points: np.ndarray) -> list[float]:
    """Fit a logistic regression of the labels (row 0) on the evidence (row 1) and return the intercept and slope."""
    if not newton.compute_moments(points).both_labels:
        log.warning(
            "The labelled documents aren't both toxic and clean; nothing will be called toxic."
        )
        points = points[:, :0]
    block = np.hstack([points, np.transpose(_PRIOR_EXAMPLES)])
    moments = newton.compute_moments(block)
    solver = newton.search(
        moments, newton.SolverSettings(strength=0.1 / moments.n, l1_share=0.0)
    )
    return newton.complete(
        solver, lambda params: newton.compute_loss_terms(block, params, moments.mean)
    ).coefficients
