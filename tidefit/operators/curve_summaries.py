"""ROC curves and AUC from fixed-size summaries, computed in one scan without sorting the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.operators.curves import (
    merge_concordant_pairs,
    label_counts,
    tied_pair_credit,
    tpr_fpr_columns,
    auc_from_concordant_pairs,
)
from tidefit.operators.sketches import merge_bucket


def compute_approx_auc(
    scored_df: DataFrame, by: Sequence[str], num_quantiles: int = 2000
) -> DataFrame:
    """Compute exact ``positives`` and ``negatives``, and an ``approx_auc`` accurate to 2 / num_quantiles.

    The scores in each class and merge bucket are summarized by ``num_quantiles`` quantiles, whose
    CDF differs from the true one by at most 1 / num_quantiles. Unlike with equal-width bins, this
    bound holds even for tightly clustered or tied scores.
    """
    probabilities = complex_literal(
        [(k + 0.5) / num_quantiles for k in range(num_quantiles)], "array<double>"
    )
    # Each quantile is weighted by its bucket's full row count n, which inflates counts by a factor of num_quantiles.
    partials_df = (
        scored_df.groupBy(*by, "label", merge_bucket())
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("score", probabilities, 4 * num_quantiles).alias(
                "scores"
            ),
        )
        .repartition(*(by or [1]))
        .select(*by, "label", "n", F.explode("scores").alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.expr("sum(if(label = 1, n, 0)) AS pos"),
            F.expr("sum(if(label = 0, n, 0)) AS neg"),
        )
        .withColumn("won", tied_pair_credit())
    )
    return merge_concordant_pairs(partials_df, by, "score").select(
        *by,
        F.expr(f"pos div {num_quantiles} AS positives"),
        F.expr(f"neg div {num_quantiles} AS negatives"),
        auc_from_concordant_pairs().alias("approx_auc"),
    )


def score_histogram(scored_df: DataFrame, by: Sequence[str], steps: int) -> DataFrame:
    """Count ``pos`` and ``neg`` per bin, where the bin index ``cell`` is the largest k with k / steps <= score.

    Supports streaming DataFrames. ``steps`` must be a power of two so that the arithmetic is exact.
    """
    if steps.bit_count() != 1:
        raise ValueError(f"steps must be a power of two, not {steps}")
    return scored_df.groupBy(*by, F.expr(f"int(floor(score * {steps})) AS cell")).agg(
        *label_counts()
    )


def histogram_roc(histogram_df: DataFrame, by: Sequence[str], steps: int) -> DataFrame:
    """Compute exact ROC points ``(step, threshold, tp, fp, tpr, fpr)`` at the bin edges of a ``score_histogram``."""

    def cumulative_count_sql(count_field: str, step_col: str) -> str:
        return f"aggregate(cells, 0L, (total, c) -> total + if(c.cell >= {step_col}, c.{count_field}, 0))"

    return (
        histogram_df.groupBy(*by)
        .agg(
            F.collect_list(F.struct("cell", "pos", "neg")).alias("cells"),
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
        )
        .selectExpr("*", f"explode(sequence(0, {steps})) AS step")
        .selectExpr(
            "*",
            f"{cumulative_count_sql('pos', 'step')} AS tp",
            f"{cumulative_count_sql('neg', 'step')} AS fp",
        )
        .select(
            *by,
            "step",
            F.expr(f"step / {steps} AS threshold"),
            "tp",
            "fp",
            *tpr_fpr_columns(),
        )
    )
