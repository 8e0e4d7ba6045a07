"""Is one model's ROC-AUC really better than another's?  A paired test on the records that both have scored.

A positive record's placement is the share of negatives that score lower, ties
counting half; its mean over the positives is the ROC-AUC.  A negative's is the
share of positives that score higher.  How much the difference of two models'
placements varies from record to record gives the standard error of the
difference of their ROC-AUCs (DeLong's method).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.ranking import ROWS_PER_TASK, range_bucket, running_totals

PAIR = ["model_a", "model_b"]


def paired_scores(scored: DataFrame) -> DataFrame:
    """model_a, model_b, record_id, label, score_a, score_b for each record that both models scored exactly once, with equal labels."""
    once = scored.groupBy("record_id", "model_name").agg(F.count("*").alias("n"), F.min("label").alias("label"), F.min("score").alias("score")).where("n = 1")
    # A record's group has one entry for each model.
    models = F.sort_array(F.collect_list(F.struct("model_name", "label", "score")))
    records = once.groupBy("record_id").agg(models.alias("m"))
    pairs = F.flatten(F.transform("m", lambda a: F.transform(
        F.filter("m", lambda b: (b["model_name"] > a["model_name"]) & (b["label"] == a["label"])),
        lambda b: F.struct(a["model_name"].alias("model_a"), b["model_name"].alias("model_b"), a["label"].alias("label"), a["score"].alias("score_a"), b["score"].alias("score_b")),
    )))
    return records.select("record_id", F.inline(pairs))


def placements(pairs: DataFrame, score: str, name: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per pair of models and value of ``score``: the placement ``name`` of the positives and of the negatives with that score."""
    counts = pairs.groupBy(*PAIR, score).agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    totals = running_totals(range_bucket(counts, [*PAIR, score], "bucket", rows_per_task), PAIR, "bucket", [score], ["pos", "neg"])
    sizes = counts.groupBy(*PAIR).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    lower = F.try_divide(2 * F.col("cum_neg") - F.col("neg"), 2 * F.col("negatives"))
    higher = F.try_divide(2 * (F.col("positives") - F.col("cum_pos")) + F.col("pos"), 2 * F.col("positives"))
    by_label = F.array(F.struct(F.lit(1).alias("label"), lower.alias(name)), F.struct(F.lit(0).alias("label"), higher.alias(name)))
    return totals.join(sizes, PAIR).select(*PAIR, score, F.inline(by_label))


def compare_pairs(scored: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per two models of ``scored`` (record_id, model_name, label, score), with both ROC-AUCs over their common records.

    ``significant`` says that the difference exceeds 1.96 standard errors.
    Results are null with fewer than two positives or negatives."""
    names = sorted(r["model_name"] for r in scored.select("model_name").distinct().collect())
    every = scored.sparkSession.createDataFrame(list(combinations(names, 2)), "model_a string, model_b string")
    pairs = paired_scores(scored).checkpoint()
    placed = pairs
    for side in "ab":
        placed = placed.join(placements(pairs, f"score_{side}", f"place_{side}", rows_per_task), [*PAIR, f"score_{side}", "label"])
    positive, gap = F.col("label") == 1, F.col("place_a") - F.col("place_b")
    stats = placed.groupBy(*PAIR).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"),
        F.avg(F.when(positive, F.col("place_a"))).alias("auc_a"), F.avg(F.when(positive, F.col("place_b"))).alias("auc_b"),
        F.var_samp(F.when(positive, gap)).alias("var_pos"), F.var_samp(F.when(~positive, gap)).alias("var_neg"),
    )
    enough = lambda c: F.when((F.col("positives") > 1) & (F.col("negatives") > 1), c)
    tested = every.join(stats, PAIR, "left").select(
        *PAIR, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("positives", "negatives")],
        enough(F.col("auc_a")).alias("auc_a"), enough(F.col("auc_b")).alias("auc_b"), enough(F.col("auc_a") - F.col("auc_b")).alias("difference"),
        enough(F.sqrt(F.try_divide("var_pos", "positives") + F.try_divide("var_neg", "negatives"))).alias("std_error"),
    )
    return tested.withColumn("significant", F.abs("difference") > 1.96 * F.col("std_error"))
