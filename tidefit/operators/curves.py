"""Exact, scalable ROC and precision-recall curves and their AUCs (Fawcett, 2006).

Tied scores are aggregated before the shuffle, so a very frequent score causes no skew. The
distinct scores are then split into range buckets to distribute each model's curve across tasks.
Counts are multiplied as doubles, since their products overflow 64 bits at a few billion rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.functions.scores import DECISION_THRESHOLD, weighted_f1
from tidefit.operators.ordering import (
    RANGE_COLUMN,
    ROWS_PER_RANGE,
    assign_range_buckets,
    with_running_totals,
)

# Number of pairs of a negative at this point and a higher-scoring positive; ties count as half.
_CONCORDANT_PAIRS_EXPR = "neg * (tp - pos / 2)"
_IS_FIRST_POINT = "tp = pos AND fp = neg"
_F1_TIE_TOLERANCE = 1e-12


class ScoreRanking:
    """Ranks rows with a non-null ``score`` and a ``label`` of 0 or 1 within each ``by`` group.

    A row is predicted positive when its score is greater than or equal to the threshold. Scores
    need not be probabilities.

    The constructor scans the input once and materializes the label counts per score. All curves
    and AUCs are computed from those counts.
    """

    def __init__(
        self,
        scored_df: DataFrame,
        by: Sequence[str] = (),
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        self.by = list(by)
        self._counts = assign_range_buckets(
            scored_df.groupBy(*by, "score").agg(*label_counts()),
            "score",
            rows_per_range,
        )

    def points(self) -> DataFrame:
        """Return one curve point per group and distinct score, with the score as ``threshold``.

        ``pos`` and ``neg`` count the rows at that score, and ``next_pos`` and ``next_neg`` those at
        the next lower score. ``tp`` and ``fp`` are cumulative counts at or above the score, and
        ``positives`` and ``negatives`` are the group totals.
        """
        return _build_curve_points(self._counts, self.by).drop(RANGE_COLUMN)

    def areas(self, is_predicted_positive: Column | None = None) -> DataFrame:
        """Compute ``positives``, ``negatives`` and the exact ROC ``auc``, which is null if a class is absent.

        If ``is_predicted_positive``, a predicate on ``score``, is given, also count ``tp``, ``fp``, ``fn`` and ``tn``.
        """
        confusion_cols = {}
        if is_predicted_positive is not None:
            tp, fp = (
                F.when(is_predicted_positive, F.col(count_col)).otherwise(0)
                for count_col in ("pos", "neg")
            )
            confusion_cols = {
                "tp": tp,
                "fp": fp,
                "fn": F.col("pos") - tp,
                "tn": F.col("neg") - fp,
            }
        sum_exprs = [F.sum(name).alias(name) for name in confusion_cols]
        per_score_df = self._counts.withColumns(
            {"won": tied_pair_credit(), **confusion_cols}
        )
        per_range_df = merge_concordant_pairs(
            per_score_df, [RANGE_COLUMN, *self.by], "score", *sum_exprs
        )
        return merge_concordant_pairs(
            per_range_df, self.by, RANGE_COLUMN, *sum_exprs
        ).select(
            *self.by,
            F.zeroifnull("pos").alias("positives"),
            F.zeroifnull("neg").alias("negatives"),
            auc_from_concordant_pairs().alias("auc"),
            *confusion_cols,
        )

    def roc_curve(self, thinned: bool = False) -> DataFrame:
        """Return ``(threshold, tp, fp, tpr, fpr)`` for every point, plus the origin with a null threshold.

        If ``thinned``, drop interior points with equal incoming and outgoing deltas, which preserves the AUC.
        """
        points_df = self.points()
        if thinned:
            points_df = points_df.filter(
                f"({_IS_FIRST_POINT}) OR NOT (next_pos <=> pos AND next_neg <=> neg)"
            )
        return with_origin(points_df, self.by).select(
            *self.by, "threshold", "tp", "fp", *tpr_fpr_columns()
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return ``(threshold, n_called, tp, precision, recall)`` for every point, with its group's ``pr_auc``."""
        # Wrapping the group columns in a struct gives a null-safe join key. The AUC is joined per
        # range bucket, so the curve keeps its existing partitioning.
        points_df = _build_curve_points(
            self._counts.withColumn("_group", F.struct(F.lit(0), *self.by)), ["_group"]
        )
        auc_df = (
            points_df.groupBy(RANGE_COLUMN, "_group")
            .agg(precision_recall_auc().alias("area"))
            .select(
                RANGE_COLUMN,
                "_group",
                F.sum("area").over(Window.partitionBy("_group")).alias("pr_auc"),
            )
        )
        return points_df.join(auc_df, [RANGE_COLUMN, "_group"], "left").select(
            *(f"_group.{name}" for name in self.by),
            "threshold",
            F.expr("tp + fp AS n_called"),
            "tp",
            F.expr("tp / (tp + fp) AS precision"),
            F.try_divide("tp", "positives").alias("recall"),
            "pr_auc",
        )

    def best_thresholds(self) -> DataFrame:
        """Find the ``threshold`` that maximizes ``weighted_f1`` per group, choosing the highest among near ties.

        ``tp`` and ``fp`` are the counts at that threshold; ``default_f1`` is the F1 of predicting 1 above 0.5.
        Only each range bucket's best points and its lowest threshold above 0.5 are shuffled.
        """
        range_window = Window.partitionBy(RANGE_COLUMN, *self.by)
        group_window = Window.partitionBy(*self.by)
        f1, threshold = F.col("f1"), F.col("threshold")
        threshold_above_default = F.when(threshold > DECISION_THRESHOLD, threshold)
        candidates_df = (
            _with_f1(_build_curve_points(self._counts, self.by), "f1")
            .withColumns(
                {
                    "top": F.max(f1).over(range_window),
                    "last_above": F.min(threshold_above_default).over(range_window),
                }
            )
            .filter(
                (f1 >= F.col("top") - _F1_TIE_TOLERANCE)
                | (threshold == F.col("last_above"))
            )
            .withColumn("top", F.max(f1).over(group_window))
        )
        best_point = F.when(
            f1 >= F.col("top") - _F1_TIE_TOLERANCE,
            F.struct("threshold", "tp", "fp", f1.alias("weighted_f1")),
        )
        summary_df = candidates_df.groupBy(*self.by, "positives", "negatives").agg(
            F.max(best_point).alias("best"),
            *(
                F.zeroifnull(F.min_by(count_col, threshold_above_default)).alias(
                    count_col
                )
                for count_col in ("tp", "fp")
            ),
        )
        return _with_f1(summary_df, "default_f1").select(
            *self.by, "best.*", "default_f1"
        )


def label_counts() -> list[Column]:
    """Return aggregates that count the rows labelled 1 (``pos``) and 0 (``neg``)."""
    return [F.expr("count_if(label = 1) AS pos"), F.expr("count_if(label = 0) AS neg")]


def with_origin(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's origin (null threshold, no positive predictions) to ``ScoreRanking.points``."""
    point_struct = "struct(threshold, pos, neg, tp, fp)"
    origin_struct = (
        "struct(double(NULL) AS threshold, 0L AS pos, 0L AS neg, 0L AS tp, 0L AS fp)"
    )
    exploded_points = F.expr(
        f"inline(if({_IS_FIRST_POINT}, array({origin_struct}, {point_struct}), array({point_struct})))"
    )
    return points_df.select(*by, exploded_points, "positives", "negatives")


def tpr_fpr_columns() -> list[Column]:
    """Return the ``tpr`` and ``fpr`` columns. Each is null if its class has no rows."""
    return [
        F.try_divide("tp", "positives").alias("tpr"),
        F.try_divide("fp", "negatives").alias("fpr"),
    ]


def roc_area() -> Column:
    """Return an aggregate that computes the trapezoidal ROC AUC from a group's ``points``."""
    return F.expr(
        f"try_divide(sum({_CONCORDANT_PAIRS_EXPR}), double(max(positives)) * max(negatives))"
    )


def precision_recall_auc() -> Column:
    """Return an aggregate for the trapezoidal PR AUC of ``points``. Precision is constant up to the first point."""
    precision = "tp / (tp + fp)"
    prev_precision = f"coalesce(try_divide(tp - pos, tp + fp - pos - neg), {precision})"
    return F.expr(
        f"try_divide(sum(pos * ({precision} + {prev_precision}) / 2), max(positives))"
    )


def merge_concordant_pairs(
    partials_df: DataFrame, by: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates over disjoint score ranges into one row per group.

    Each partial has ``pos`` and ``neg`` counts and ``won``, its number of concordant pairs (the positive
    scores higher). Its positives are also concordant with the negatives of all partials lower in ``order_col``.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials_df.withColumn(
            "pos_above", F.zeroifnull(F.sum("pos").over(preceding_window))
        )
        .groupBy(*by)
        .agg(
            *map(
                F.expr,
                [
                    "sum(pos) AS pos",
                    "sum(neg) AS neg",
                    "sum(won + double(neg) * pos_above) AS won",
                ],
            ),
            *extra_aggs,
        )
    )


def tied_pair_credit() -> Column:
    """Return ``won`` for rows with the same score, counting each positive-negative pair as half."""
    return F.expr("neg * (pos / 2)")


def auc_from_concordant_pairs() -> Column:
    """Compute ROC AUC from the output of ``merge_concordant_pairs``; null if a class is absent."""
    return F.expr("try_divide(least(won, double(pos) * neg), double(pos) * neg)")


def downsample_roc_curve(
    points_df: DataFrame, by: Sequence[str], steps: int = 100
) -> DataFrame:
    """Downsample ``ScoreRanking.points`` to ``steps + 1`` rows per group for plotting.

    Each ``step`` has its ``fpr``, the maximum ``tpr`` up to that FPR and the ``chance`` diagonal, plus the
    exact ``auc``, ``positives`` and ``negatives``. If a class is absent, ``tpr`` and ``auc`` are null.
    """
    first_step = F.expr(
        f"(fp * {steps} + negatives - 1) div greatest(negatives, 1) AS step"
    )
    class_totals = [
        F.zeroifnull(F.max(name)).alias(name) for name in ("positives", "negatives")
    ]
    max_tp_sql = "aggregate(reached, 0L, (best, point) -> if(point.step <= step, greatest(best, point.tp), best))"
    return (
        points_df.groupBy(*by, first_step)
        .agg(
            F.max("tp").alias("tp"),
            F.expr(f"sum({_CONCORDANT_PAIRS_EXPR}) AS won"),
            *class_totals,
        )
        .groupBy(*by)
        .agg(
            F.collect_list(F.struct("step", "tp")).alias("reached"),
            F.sum("won").alias("won"),
            *class_totals,
        )
        .withColumn("auc", F.expr("try_divide(won, double(positives) * negatives)"))
        .withColumn("step", F.expr(f"explode(sequence(0, {steps}))"))
        .select(
            *by,
            "step",
            F.expr(f"step / {steps} AS fpr"),
            F.expr(f"if(auc IS NULL, NULL, {max_tp_sql} / positives) AS tpr"),
            F.expr(f"step / {steps} AS chance"),
            "auc",
            "positives",
            "negatives",
        )
    )


def _build_curve_points(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    counts_df = counts_df.select(
        *by, RANGE_COLUMN, F.col("score").alias("threshold"), "pos", "neg"
    )
    return with_running_totals(
        counts_df, by, "threshold", ["pos", "neg"], descending=True
    ).withColumnsRenamed(
        {
            "running_pos": "tp",
            "running_neg": "fp",
            "total_pos": "positives",
            "total_neg": "negatives",
        }
    )


def _with_f1(points_df: DataFrame, output_col: str) -> DataFrame:
    return points_df.selectExpr(
        "*", "positives - tp AS fn", "negatives - fp AS tn"
    ).withColumn(output_col, weighted_f1())
