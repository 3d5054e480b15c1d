"""Exact classification metrics for churn scores, computed for any number of models at once.

All metrics derive from a *score curve*: one row per group and distinct score, with cumulative
counts of positives (``churners``) and negatives (``stayers``) in descending score order. Each row
therefore gives the confusion matrix at one threshold, and every metric is a simple aggregate over
those rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.columns import alias_columns
from lapsewatch.functions.numbers import clip, is_finite, ratio_or_zero, sum_where
from lapsewatch.operators.joins import lookup
from lapsewatch.operators.quantiles import quantile
from lapsewatch.operators.running import with_running_totals

MODEL_WINDOW_KEY = ["model_name", "window_name"]
RISK_PERCENTILES = (50, 80, 95)
DEFAULT_THRESHOLD = 0.5


def build_score_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build the score curve from rows with a ``churn`` label and a finite ``p_churn``."""
    counts_df = (
        scored_df.filter(is_finite(col("p_churn")))
        .groupBy(*group_cols, "p_churn")
        .agg(
            F.sum("churn").alias("churners"),
            count_if(col("churn") == 0).alias("stayers"),
        )
        .withColumn("points", lit(1))
    )
    return with_running_totals(
        counts_df, group_cols, [desc("p_churn")], ["churners", "stayers", "points"]
    )


def select_decision_thresholds(curve_df: DataFrame) -> DataFrame:
    """Select the threshold that maximizes F1 per model and window, breaking ties by lowest score.

    The test window uses the model's validation ``threshold`` when available, to avoid leaking test
    labels into threshold selection.
    """
    f1 = expr(
        "2 * churners_through / (churners_through + stayers_through + churners_total)"
    )
    best_threshold = max_by("p_churn", struct(f1, -col("p_churn")))
    window_name = col("window_name")
    window_threshold = col("own")
    val_threshold = F.max(when(window_name == "val", window_threshold)).over(
        Window.partitionBy("model_name")
    )
    threshold = coalesce(when(window_name == "test", val_threshold), window_threshold)
    thresholds_df = curve_df.groupBy(*MODEL_WINDOW_KEY).agg(best_threshold.alias("own"))
    return thresholds_df.select(*MODEL_WINDOW_KEY, threshold.alias("threshold"))


def compute_score_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute ranking, calibration and threshold metrics per ``model_name`` and ``window_name``."""
    curve_df = build_score_curve(scored_df, MODEL_WINDOW_KEY)
    return _aggregate_metrics(
        lookup(curve_df, select_decision_thresholds(curve_df), MODEL_WINDOW_KEY),
        MODEL_WINDOW_KEY,
    )


def compute_threshold_metrics(
    scored_df: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the same metrics as ``compute_score_metrics`` at each given threshold.

    ``threshold_no`` is the 1-based position in ``thresholds``.
    """
    exploded_thresholds = posexplode(
        lit(list(map(float, thresholds))).cast("array<double>")
    )
    curve_df = build_score_curve(scored_df, MODEL_WINDOW_KEY).select(
        "*", exploded_thresholds.alias("place", "threshold")
    )
    numbered_df = curve_df.withColumn("threshold_no", col("place") + 1)
    return _aggregate_metrics(numbered_df, [*MODEL_WINDOW_KEY, "threshold_no"])


def compute_segment_metrics(
    scored_df: DataFrame, percentiles: Sequence[int] = RISK_PERCENTILES
) -> DataFrame:
    """Compute one model's metrics for the customers at or above each score percentile.

    A segment is a prefix of the score curve, so it can reuse the curve's cumulative counts. Every
    customer in a segment is predicted to churn, so precision equals the segment's churn rate.
    """
    curve_df = build_score_curve(scored_df, [])
    quantile_exprs = [
        quantile(
            percentile, col("p_churn"), _customers_below_score(), _total_customers()
        )
        for percentile in percentiles
    ]
    segments = [
        struct(
            lit(percentile).alias("quantile_pct"),
            lit(threshold).cast("double").alias("threshold"),
        )
        for percentile, threshold in zip(
            percentiles, curve_df.agg(*quantile_exprs).first(), strict=True
        )
    ]
    segments_df = curve_df.select("*", inline(array(*segments))).filter(
        "p_churn >= threshold"
    )
    return _aggregate_metrics(segments_df, ["quantile_pct"])


def compute_roc_points(curve_df: DataFrame) -> DataFrame:
    """Compute ROC points and AUC per ``model_name``, skipping models with only one class."""
    tpr, fpr = (
        expr(f"{class_name}_through / {class_name}_total")
        for class_name in ("churners", "stayers")
    )
    trapezoid_area = expr(
        "stayers / stayers_total * (churners_through - churners / 2) / churners_total"
    )
    valid_df = curve_df.filter("churners_total > 0 AND stayers_total > 0")
    return _build_curve_points(
        valid_df, {"fpr": (fpr, 0.0), "tpr": (tpr, 0.0)}, trapezoid_area
    )


def compute_precision_recall_points(curve_df: DataFrame) -> DataFrame:
    """Compute precision-recall points and trapezoidal AUC per ``model_name``."""
    prev_tp = expr("churners_through - churners")
    prev_fp = expr("stayers_through - stayers")
    prev_precision = coalesce(try_divide(prev_tp, prev_tp + prev_fp), lit(1.0))
    trapezoid_area = (
        expr("churners / churners_total") * (prev_precision + _precision()) / 2
    )
    recall = expr("churners_through / churners_total")
    axes = {"recall": (recall, 0.0), "precision": (_precision(), 1.0)}
    return _build_curve_points(
        curve_df.filter("churners_total > 0"), axes, trapezoid_area
    )


def compute_calibration_bins(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score (clipped to [0, 1]) and churn rate per model and quantile bin.

    Each bin edge is the score at a fixed rank. A score exceeds an edge exactly when the number of
    rows below that score exceeds the edge's rank, so edge values never need to be looked up and
    tied scores share a bin.
    """
    clipped_df = scored_df.withColumn("p_churn", clip(col("p_churn"), 0.0, 1.0))
    above_edge_flags = [
        (edge * (_total_customers() - 1) < _customers_below_score() * num_bins).cast(
            "int"
        )
        for edge in range(1, num_bins)
    ]
    customer_count = F.sum(_customers_at_score())
    return (
        build_score_curve(clipped_df, ["model_name"])
        .groupBy("model_name", sum(above_edge_flags).alias("bin_no"))
        .agg(
            customer_count.alias("customers"),
            (F.sum(col("p_churn") * _customers_at_score()) / customer_count).alias(
                "mean_score"
            ),
            (F.sum("churners") / customer_count).alias("churn_rate"),
        )
    )


def get_deployed_threshold(metrics_df: DataFrame, model_name: str) -> float:
    """Return a model's test threshold from a thresholds or metrics table, defaulting to 0.5."""
    condition = (col("model_name") == model_name) & (col("window_name") == "test")
    row = metrics_df.filter(condition).select("threshold").first()
    return row.threshold if row else DEFAULT_THRESHOLD


def with_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add a ``threshold`` column and a ``predicted`` flag that is 1 for scores at or above it."""
    predicted = (col("p_churn") >= threshold).cast("int")
    return scored_df.withColumns({"threshold": lit(threshold), "predicted": predicted})


def compute_confusion_matrix(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute all four cells of one model's confusion matrix, including zero counts."""
    cells = [
        struct(
            lit(label).alias("churn"),
            lit(predicted).alias("predicted"),
            expr(f"count_if(churn = {label} AND predicted = {predicted})").alias(
                "customers"
            ),
        )
        for label in (0, 1)
        for predicted in (0, 1)
    ]
    matrix_df = with_predictions(scored_df, threshold).agg(array(*cells).alias("cells"))
    return matrix_df.select(inline("cells"), lit(threshold).alias("threshold"))


def _aggregate_metrics(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate score curve rows into metrics per group, using their ``threshold`` column."""
    positives = col("churners")
    negatives = col("stayers")
    score = col("p_churn")
    total_positives = F.sum(positives)
    customer_count = F.sum(_customers_at_score())
    meets_threshold = score >= col("threshold")
    probability = clip(score, 0.0, 1.0)
    true_positives = sum_where(meets_threshold, positives)
    predicted_positives = sum_where(meets_threshold, _customers_at_score())
    mann_whitney_u = F.sum(negatives * (col("churners_through") - positives / 2))
    metrics = {
        "customers": customer_count,
        "auc_roc": try_divide(
            mann_whitney_u, total_positives.cast("double") * F.sum(negatives)
        ),
        "pr_auc": try_divide(F.sum(positives * _precision()), total_positives),
        "brier_score": F.sum(
            positives * (1 - probability) ** 2 + negatives * probability**2
        )
        / customer_count,
        "threshold": F.max("threshold"),
        "precision": ratio_or_zero(true_positives, predicted_positives),
        "recall": ratio_or_zero(true_positives, total_positives),
        "f1": ratio_or_zero(2 * true_positives, predicted_positives + total_positives),
        "positive_rate": predicted_positives / customer_count,
        "base_rate": total_positives / customer_count,
    }
    return curve_df.groupBy(*group_cols).agg(*alias_columns(metrics))


def _build_curve_points(
    curve_df: DataFrame, axes: dict[str, tuple[Column, float]], trapezoid_area: Column
) -> DataFrame:
    """Return each model's curve points and total area, prepending an origin as point 0.

    ``axes`` maps each axis name to its expression and its value at the origin.
    """
    areas_df = curve_df.groupBy("model_name").agg(F.sum(trapezoid_area).alias("area"))
    point_number = col("points_through")
    is_score_point = col("point_no") > 0
    point_numbers = sequence(
        when(point_number == 1, 0).otherwise(point_number), point_number
    )
    coordinates = {
        axis: when(is_score_point, value).otherwise(origin)
        for axis, (value, origin) in axes.items()
    }
    threshold = when(is_score_point, col("p_churn")).alias("threshold")
    return (
        lookup(curve_df, areas_df, ["model_name"])
        .withColumn("point_no", explode(point_numbers))
        .select(
            "model_name", "point_no", threshold, *alias_columns(coordinates), "area"
        )
    )


def _customers_at_score() -> Column:
    return col("churners") + col("stayers")


def _total_customers() -> Column:
    return col("churners_total") + col("stayers_total")


def _customers_below_score() -> Column:
    return _total_customers() - col("churners_through") - col("stayers_through")


def _precision() -> Column:
    return expr("churners_through / (churners_through + stayers_through)")
