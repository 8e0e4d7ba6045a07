"""Evaluation aggregates over a scored table ``(label, prediction, score)``.

Every operator takes grouping columns, so one job evaluates every model, split
and fold at once.  Counts come from a single partial aggregate; rank-based
results (ROC-AUC, ROC and precision-recall curves) first collapse rows to one
per distinct score and then use exact running totals computed in score
buckets, so no group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.ranking import ROWS_PER_TASK, null_safe_join, range_bucket, running_totals
from riskline.functions.stats import safe_div
from riskline.schema import CANDIDATE_ORDER, METRICS
from riskline.session import shared_dir

def _zero():
    return F.lit(0.0)


def confusion_counts(scored: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, tn, fp, fn, tp per group (class 1 positive)."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def accuracy(c=None) -> Column:
    return safe_div(F.col("tp") + F.col("tn"), F.col("rows"), _zero())


def precision() -> Column:
    return safe_div(F.col("tp"), F.col("tp") + F.col("fp"), _zero())


def recall() -> Column:
    return safe_div(F.col("tp"), F.col("tp") + F.col("fn"), _zero())


def f1() -> Column:
    return safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"), _zero())


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and class-1 precision, recall and F1; a zero denominator gives 0."""
    return counts.select(
        "*", accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"), f1().alias("f1")
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group and actual class with predicted_0 and predicted_1, zeros included."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
        F.struct(F.lit(1).alias("actual"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")),
    )
    return counts.select(*by, F.inline(cells))


def _score_counts(scored: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )


def roc_auc(scored: DataFrame, by: Sequence[str], label: str = "label", score: str = "score", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """positives, negatives and exact ROC-AUC per group over rows with a score.

    AUC = sum over distinct scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N):
    each (positive, negative) pair counts 1 when the positive scores higher
    and 1/2 on a tie.  Null when a class is absent.  Groups whose rows all
    lack a score still get a row.
    """
    by = list(by)
    per = range_bucket(_score_counts(scored, by, label, score), [*by, "score"], "__bucket", rows_per_task)
    cum = running_totals(per, by, "__bucket", ["score"], ["neg"], ascending=True)
    # Twice the pair credit, kept integral: 2 * pos * neg_below + pos * neg.
    # Products of two counts outgrow 64 bits on large groups.
    below = (2 * F.col("cum_neg") - F.col("neg")).cast("decimal(19,0)")
    credit = cum.groupBy(*by).agg(F.sum(F.col("pos").cast("decimal(18,0)") * below).alias("__twice"))
    sizes = scored.groupBy(*by).agg(
        F.count_if(F.col(score).isNotNull() & (F.col(label) == 1)).alias("positives"),
        F.count_if(F.col(score).isNotNull() & (F.col(label) == 0)).alias("negatives"),
    )
    joined = null_safe_join(sizes, credit, by, "left")
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("__twice").cast("double") / (2.0 * F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return joined.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def evaluate(scored: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction", score: str = "score") -> DataFrame:
    """Confusion counts, the four count metrics and ROC-AUC per group."""
    metrics = with_binary_metrics(confusion_counts(scored, by, label, prediction))
    auc = roc_auc(scored, by, label, score).select(*by, "roc_auc")
    return null_safe_join(metrics, auc, list(by), "left")


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    p0, r0 = safe_div(tn, tn + fn, _zero()), safe_div(tn, tn + fp, _zero())
    p1, r1 = safe_div(tp, tp + fp, _zero()), safe_div(tp, tp + fn, _zero())
    f0, f1_ = safe_div(2 * p0 * r0, p0 + r0, _zero()), safe_div(2 * p1 * r1, p1 + r1, _zero())
    s0, s1 = tn + fp, tp + fn
    acc = safe_div(tp + tn, n, _zero())
    none = F.lit(None).cast("double")

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        row(
            "weighted avg",
            safe_div(p0 * s0 + p1 * s1, n, _zero()),
            safe_div(r0 * s0 + r1 * s1, n, _zero()),
            safe_div(f0 * s0 + f1_ * s1, n, _zero()),
            n,
        ),
    )
    return counts.select(*by, F.inline(rows))


def _descending_counts(scored: DataFrame, by: Sequence[str], label: str, score: str, rows_per_task: int) -> DataFrame:
    """Per distinct score, descending: tp and fp = positives and negatives scoring at or above it."""
    per = range_bucket(_score_counts(scored, by, label, score), [*by, "score"], "__bucket", rows_per_task)
    return running_totals(per, by, "__bucket", ["score"], ["pos", "neg"], ascending=False).withColumnRenamed(
        "cum_pos", "tp"
    ).withColumnRenamed("cum_neg", "fp")


def precision_recall_curve(scored: DataFrame, by: Sequence[str], label: str = "label", score: str = "score", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Precision and recall at every distinct score threshold, plus the end
    point (null threshold, precision 1, recall 0) per group."""
    by = list(by)
    cum = _descending_counts(scored, by, label, score, rows_per_task)
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("__P"))
    cum = null_safe_join(cum, totals, by)
    points = cum.select(
        *by,
        F.col("score").alias("threshold"),
        safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.when(F.col("__P") > 0, F.col("tp") / F.col("__P")).otherwise(F.lit(1.0)).alias("recall"),
    )
    ends = totals.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def roc_curve(scored: DataFrame, by: Sequence[str], label: str = "label", score: str = "score", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """ROC points in descending threshold order, collinear interior points
    dropped, preceded by (0, 0) with a null threshold.  ``point`` numbers them
    from 0."""
    by = list(by)
    shared_dir(scored.sparkSession)
    cum = _descending_counts(scored, by, label, score, rows_per_task).checkpoint()  # read six times below
    keys = [*by, "seq"]
    prev = cum.select(*by, (F.col("seq") + 1).alias("seq"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = cum.select(*by, (F.col("seq") - 1).alias("seq"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    linked = null_safe_join(null_safe_join(cum, prev, keys, "left"), nxt, keys, "left")
    interior = F.col("tp_prev").isNotNull() & F.col("tp_next").isNotNull()
    flat = (
        (F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev") == 0)
        & (F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev") == 0)
    )
    kept = linked.where(~(interior & flat)).select(*by, "score", "__bucket", "tp", "fp")
    numbered = running_totals(kept, by, "__bucket", ["score"], [], ascending=False, seq_col="__kept")
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
    numbered = null_safe_join(numbered, totals, by)
    points = numbered.select(
        *by,
        (F.col("__kept") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        safe_div(F.col("fp"), F.col("__N")).alias("fpr"),
        safe_div(F.col("tp"), F.col("__P")).alias("tpr"),
    )
    origin = totals.select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("__N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("__P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def metric_summary(per_fold: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS) -> DataFrame:
    """Mean and population std over folds of each metric; nulls left out."""
    long = per_fold.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
    )
    return long.groupBy(*by, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.count("value").alias("folds")
    )


def candidate_position(model: Column | str = "model_name", order: Sequence[str] = CANDIDATE_ORDER) -> Column:
    """1-based place of a model in the candidate order, null for other names."""
    col = F.col(model) if isinstance(model, str) else model
    return F.array_position(F.array(*[F.lit(m) for m in order]), col).cast("int")


def with_positions(models: DataFrame, model: str = "model_name", order: Sequence[str] = CANDIDATE_ORDER) -> DataFrame:
    """Add ``position``: the candidate order first, other names after it by name.

    ``models`` has one row per model (a table as small as the candidate
    list), so ranking the unknown names in one window is bounded."""
    known = candidate_position(model, order)
    rank = F.dense_rank().over(Window.orderBy(F.when(known == 0, F.col(model)).asc_nulls_last()))
    return models.withColumn("position", F.when(known > 0, known).otherwise(F.lit(len(order)) + rank).cast("int"))


def select_best(compared: DataFrame, score: str = "roc_auc") -> DataFrame:
    """The row with the highest non-null ``score``; the smallest position wins a tie."""
    return compared.where(F.col(score).isNotNull()).orderBy(F.col(score).desc(), F.col("position").asc()).limit(1)
