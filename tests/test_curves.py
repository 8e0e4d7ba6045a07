"""ROC and precision-recall results whose running totals go over many parts."""

from pyspark.sql import functions as F

from riskline.functions.ranking import range_bucket
from riskline.operators.evaluation import precision_recall_curve, roc_auc, roc_curve


def scores(spark):
    """One large group, a small one, one of a single class and one without a name; many ties."""
    draw = lambda n, k: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(k))
    rows = spark.range(3000).select(
        F.when(F.col("id") < 2700, "large").when(F.col("id") < 2900, "small").when(F.col("id") < 2950, "single").alias("model"),
        (draw(1, 700) / 700.0).alias("score"), draw(2, 2).cast("int").alias("label"),
    )
    return rows.withColumn("label", F.when(F.col("model") == "single", 1).otherwise(F.col("label"))).checkpoint()


def test_parts_keep_the_order_and_their_size(spark):
    rows = range_bucket(scores(spark).select("model", "score").distinct(), ["model", "score"], "part", 100)
    parts = rows.groupBy("part").agg(F.count("*").alias("n"), F.min(F.struct("model", "score")).alias("low"), F.max(F.struct("model", "score")).alias("high"))
    parts = parts.orderBy("part").collect()
    key = lambda r: (r["model"] or "", r["score"])
    assert len(parts) > 5 and max(p.n for p in parts) < 300
    assert all(key(a.high) < key(b.low) for a, b in zip(parts, parts[1:]))


def test_results_do_not_depend_on_the_parts(spark):
    rows = scores(spark)
    for compute in (roc_auc, roc_curve, precision_recall_curve):
        whole, parted = (sorted(map(str, compute(rows, ["model"], rows_per_task=n).collect())) for n in (10**6, 100))
        assert whole == parted and len(whole) >= 4


def test_auc_counts_pairs(spark):
    rows = scores(spark)
    found = {r.model: r.roc_auc for r in roc_auc(rows, ["model"], rows_per_task=50).collect()}
    own = [(r.score, r.label) for r in rows.where("model = 'small'").collect()]
    high, low = [s for s, y in own if y], [s for s, y in own if not y]
    assert abs(found["small"] - sum((a > b) + (a == b) / 2 for a in high for b in low) / len(high) / len(low)) < 1e-12
    assert found["single"] is None
