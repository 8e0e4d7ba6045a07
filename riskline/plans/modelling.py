"""Jobs that prepare features, split, train, tune, evaluate and persist models
on the exam table, plus the end-to-end training command
(``python -m riskline train``)."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskline.functions.parsing import binary_label
from riskline.functions.ranking import null_safe_join
from riskline.operators import evaluation as E
from riskline.operators import features as FT
from riskline.operators import sampling as SM
from riskline.operators import training as TR
from riskline.operators.deep_forests import forest_scores
from riskline.operators.forests import Cut, cut_forest
from riskline.operators.scoring import confidence
from riskline.plans.common import read_table, typed_exams
from riskline.plans.scoring import accepted_records
from riskline.schema import MEASUREMENTS, METRICS
from riskline.session import fresh_path, table_path
from riskline.sources import csv as csv_io
from riskline.sources import models as MD
from riskline.sources import records as R
from riskline.sources import runs as RN
from riskline.sources.exams import exam_records

log = logging.getLogger(__name__)

SEED = 42
FOLDS = 5

# The tuning grid: 2 x 3 x 2 x 2 = 24 candidates.
GRID = {
    "n_estimators": [100, 200],
    "max_depth": [None, 5, 10],
    "min_samples_split": [2, 4],
    "min_samples_leaf": [1, 2],
}


def grid_candidates(grid: dict = GRID) -> list[TR.ForestParams]:
    """Candidates in search order: parameter names sorted, the last varying fastest."""
    names = sorted(grid)
    combos = [{}]
    for n in names:
        combos = [{**c, n: v} for c in combos for v in grid[n]]
    return [TR.ForestParams(**c) for c in combos]


def labelled_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir)
    return exams.select("record_id", *MEASUREMENTS, binary_label("target").alias("label"))


# ------------------------------------------------------------------ features

def infer_feature_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    exams = typed_exams(spark, tables_dir)
    return FT.roles_table(spark, FT.infer_roles(exams, MEASUREMENTS, count_all=True))


def _fit_on_exams(spark: SparkSession, tables_dir: str) -> FT.FittedFeatures:
    exams = typed_exams(spark, tables_dir)
    roles = FT.infer_roles(exams, MEASUREMENTS)
    return FT.fit_features(exams, roles.numeric, roles.categorical)


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = _fit_on_exams(spark, tables_dir)
    rows = [(i, name, col) for i, (name, col) in enumerate(fitted.slots())]
    return spark.createDataFrame(rows, "position int, feature_name string, column_name string")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records encoded with category levels fitted on exam records."""
    exams = typed_exams(spark, tables_dir)
    cats = FT.infer_roles(exams, MEASUREMENTS).categorical
    levels = FT.one_hot_levels(exams, cats)
    recs = R.records_scan(read_table(spark, tables_dir, "score_requests"))
    return recs.select("request_id", "item", FT.one_hot_array(levels, cats).alias("encoded"))


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records turned into design vectors by preprocessing fitted on exam records."""
    fitted = _fit_on_exams(spark, tables_dir)
    recs = R.records_scan(read_table(spark, tables_dir, "score_requests"))
    return recs.select("request_id", "item", fitted.array_column().alias("features"))


# ------------------------------------------------------------------ sampling

def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.stratified_split(labelled_exams(spark, tables_dir), "record_id", "label", 0.2, SEED)


def _split_exams(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test exam records (the split is checkpointed once)."""
    exams = labelled_exams(spark, tables_dir)
    split = SM.stratified_split(exams, "record_id", "label", 0.2, SEED).select("record_id", "split").checkpoint()
    joined = exams.join(split, "record_id").checkpoint()
    return joined.where(F.col("split") == "train").drop("split"), joined.where(F.col("split") == "test").drop("split")


def stratified_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _split_exams(spark, tables_dir)
    return SM.stratified_kfold(train, "record_id", "label", FOLDS, SEED)


# ------------------------------------------------------------------ fitting

def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of preprocessing + L2 logistic regression fitted on all records."""
    exams = labelled_exams(spark, tables_dir).checkpoint()
    roles = FT.infer_roles(exams, MEASUREMENTS)
    fitted = TR.fit_candidate(
        "logistic_regression", exams, roles.numeric, roles.categorical, lambda n: TR.logistic(n), {})
    lr = fitted.pipeline.stages[-1]
    names = [n for n, _ in fitted.features.slots()]
    rows = [(n, float(w)) for n, w in zip(names, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default forest fitted on the training split, scores for held-out records."""
    train, test = _split_exams(spark, tables_dir)
    roles = FT.infer_roles(train, MEASUREMENTS)
    return _forest_scores(train, test, roles, TR.ForestParams())


def _forest_scores(train: DataFrame, test: DataFrame, roles: FT.Roles, params: TR.ForestParams) -> DataFrame:
    """Scores and predictions of ``test`` by preprocessing and a forest fitted on ``train``, without a model to keep."""
    prep = FT.fit_features(train, roles.numeric, roles.categorical).pipeline_model()
    scores = forest_scores(prep.transform(train), prep.transform(test), params, SEED).drop("cut")
    return test.join(scores, "record_id").select("record_id", "label", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out records with their scores and the number of training records that have the same measurements."""
    train, test = _split_exams(spark, tables_dir)
    roles = FT.infer_roles(train, MEASUREMENTS)
    fitted = TR.fit_candidate("logistic_regression", train, roles.numeric, roles.categorical, TR.logistic, {})
    scored = count_twins(TR.score(fitted.pipeline, test, ["record_id", "label", *MEASUREMENTS]), train).drop(*MEASUREMENTS).checkpoint()
    for r in leakage_report(scored).collect():
        log.info("%s", r)
    return scored


def count_twins(test: DataFrame, train: DataFrame) -> DataFrame:
    """``test`` with ``twins``, the training records with the same measurements, and ``same_label_twins``, those with its label too.

    Missing values are equal to each other.  Training records are counted per
    measurements first, so frequent ones are joined once."""
    counts = train.groupBy(*MEASUREMENTS).agg(F.count_if(F.col("label") == 0).alias("twins_0"), F.count_if(F.col("label") == 1).alias("twins_1"))
    same = F.when(F.col("label") == 1, F.col("twins_1")).otherwise(F.col("twins_0"))
    return null_safe_join(test, counts, MEASUREMENTS, "left").select(
        *test.columns, F.coalesce(F.col("twins_0") + F.col("twins_1"), F.lit(0)).alias("twins"), F.coalesce(same, F.lit(0)).alias("same_label_twins"),
    )


def leakage_report(scored: DataFrame) -> DataFrame:
    """Test metrics over ``all`` held-out records and over those ``without twins``."""
    sets = F.array_compact(F.array(F.lit("all"), F.when(F.col("twins") == 0, F.lit("without twins"))))
    return E.evaluate(scored.withColumn("records", F.explode(sets)), ["records"]).select("records", "rows", *METRICS)


@dataclass
class FoldData:
    fold: int
    train: DataFrame
    test: DataFrame


def _folds(train: DataFrame, k: int = FOLDS, fit_rows: int | None = None) -> list[FoldData]:
    """Seeded folds.  Fits read all rows of the other folds, or a seeded share of about ``fit_rows`` rows, equal in both
    classes; held-out folds are always scored whole."""
    folds = SM.stratified_kfold(train, "record_id", "label", k, SEED).select("record_id", "fold")
    tagged = train.join(folds, "record_id").checkpoint()
    read = F.lit(True)
    if fit_rows is not None:
        share = min(1.0, fit_rows * k / max(tagged.count() * (k - 1), 1))
        read = F.pmod(F.xxhash64(F.lit(SEED), "record_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    return [
        FoldData(f, tagged.where((F.col("fold") != f) & read).drop("fold"), tagged.where(F.col("fold") == f).drop("fold"))
        for f in range(k)
    ]


def held_out_scores(spark: SparkSession, tasks: list[Callable[[], DataFrame]]) -> DataFrame:
    """Scores of independent fits, each written as soon as its model is there, so that no plan holds many models."""
    path = fresh_path(spark, "fold_scores")

    def written(number: int, task: Callable[[], DataFrame]) -> None:
        task().write.parquet(f"{path}/fit={number}")

    TR.run_parallel([partial(written, i, task) for i, task in enumerate(tasks)], workers=min(8, spark.sparkContext.defaultParallelism))
    return spark.read.parquet(path).drop("fit")


def _cv_scores(spark, folds: list[FoldData], roles: FT.Roles, candidates: dict[str, tuple]) -> DataFrame:
    """Held-out scores of every candidate on every fold; preprocessing and
    model are refitted on the other folds each time."""

    def task(name: str, fd: FoldData) -> DataFrame:
        make, params = candidates[name]
        if name == "random_forest":
            scored = _forest_scores(fd.train, fd.test, roles, TR.ForestParams())
        else:
            fitted = TR.fit_candidate(name, fd.train, roles.numeric, roles.categorical, make, params)
            scored = TR.score(fitted.pipeline, fd.test, ["record_id", "label"])
        return scored.select(F.lit(name).alias("model_name"), F.lit(fd.fold).alias("fold"), "label", "score", "prediction")

    return held_out_scores(spark, [partial(task, name, fd) for name in candidates for fd in folds])


def _base_candidates() -> dict[str, tuple]:
    return {
        "logistic_regression": (lambda n: TR.logistic(n), {"C": "1.0", "max_iter": "1000", "random_state": str(SEED)}),
        "random_forest": (lambda n: TR.forest(TR.ForestParams(), SEED), {**TR.ForestParams().as_params(), "random_state": str(SEED)}),
    }


def cross_validate(spark: SparkSession, tables_dir: str, fit_rows: int | None = None) -> DataFrame:
    """Per candidate and fold: metrics of a whole refit pipeline on the held-out fold.  ``fit_rows`` bounds the rows of each fit."""
    train, _ = _split_exams(spark, tables_dir)
    roles = FT.infer_roles(train, MEASUREMENTS)
    scored = _cv_scores(spark, _folds(train, fit_rows=fit_rows), roles, _base_candidates()).checkpoint()
    ev = E.evaluate(scored, ["model_name", "fold"])
    return ev.select("model_name", "fold", "rows", *METRICS)


@dataclass
class GridResult:
    table: DataFrame
    best: TR.ForestParams
    cv: dict[str, float]
    refit: TR.FittedModel | None = None


def _cut(c: TR.ForestParams) -> Cut:
    return Cut(c.n_estimators, c.max_depth, c.needed_rows(), c.min_samples_leaf)


def forest_fold_scores(spark: SparkSession, folds: list[FoldData], roles: FT.Roles, candidates: list[TR.ForestParams]) -> DataFrame:
    """Held-out scores of every candidate on every fold; ``forest`` is the text of its cut.

    Each fold grows one forest with the most trees and the greatest depth; all candidates are cut out of it."""
    depths = [c.max_depth for c in candidates]
    widest = TR.ForestParams(max(c.n_estimators for c in candidates), None if None in depths else max(depths))
    cuts = sorted(set(map(_cut, candidates)), key=str)

    def task(fd: FoldData) -> DataFrame:
        prep = FT.fit_features(fd.train, roles.numeric, roles.categorical).pipeline_model()
        scores = forest_scores(prep.transform(fd.train), prep.transform(fd.test), widest, SEED, cuts)
        forest = F.element_at(F.array(*[F.lit(str(c)) for c in cuts]), F.col("cut") + 1)
        return fd.test.join(scores, "record_id").select(
            forest.alias("forest"), F.lit(fd.fold).alias("fold"), "label", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))

    return held_out_scores(spark, [partial(task, fd) for fd in folds])


def run_grid_search(
    spark: SparkSession, train: DataFrame, roles: FT.Roles, grid: dict = GRID, refit: bool = True, fit_rows: int | None = None,
    scored: DataFrame | None = None,
) -> GridResult:
    """Cross-validate every forest of the grid on accuracy and ROC-AUC.

    The best mean ROC-AUC (earliest candidate on ties) is refitted on all
    training rows.  ``fit_rows`` bounds the rows of each fold's fits.
    ``scored`` are the candidates' :func:`forest_fold_scores`, if known."""
    cands = grid_candidates(grid)
    if scored is None:
        scored = forest_fold_scores(spark, _folds(train, fit_rows=fit_rows), roles, cands)
    per_fold = E.evaluate(scored, ["forest", "fold"])
    summary: dict[str, dict[str, float]] = {}
    for r in E.metric_summary(per_fold, ["forest"]).collect():
        summary.setdefault(r["forest"], {}).update({f"mean_{r['metric']}": r["mean"], f"std_{r['metric']}": r["std"]})

    found = lambda c: summary[str(_cut(c))]
    means = [found(c)["mean_roc_auc"] for c in cands]
    if all(m is None for m in means):
        raise ValueError("no candidate has a ROC-AUC: held-out folds need rows of both classes")
    best = max(range(len(cands)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    metrics = ("mean_accuracy", "std_accuracy", "mean_roc_auc", "std_roc_auc")
    table = spark.createDataFrame(
        [(c.n_estimators, c.max_depth, c.min_samples_split, c.min_samples_leaf, *[found(c)[m] for m in metrics], i == best) for i, c in enumerate(cands)],
        "n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int, "
        "mean_accuracy double, std_accuracy double, mean_roc_auc double, std_roc_auc double, best boolean",
    )
    chosen = cands[best]
    result = GridResult(table, chosen, found(chosen))
    if refit:
        result.refit = fit_forest("random_forest_tuned", train, roles, chosen)
    return result


def _forest_params(params: TR.ForestParams) -> dict[str, str]:
    return {**params.as_params(), "random_state": str(SEED)}


def fit_forest(name: str, train: DataFrame, roles: FT.Roles, params: TR.ForestParams) -> TR.FittedModel:
    """Preprocessing and a forest fitted on ``train``, as a model to keep."""
    fitted = TR.fit_candidate(name, train, roles.numeric, roles.categorical, lambda n: TR.forest(params, SEED), _forest_params(params))
    if params.needed_rows() > 2:
        *before, grown = fitted.pipeline.stages
        fitted.pipeline = PipelineModel(stages=[*before, cut_forest(grown, fresh_path(train.sparkSession, "forest"), min_rows=params.needed_rows())])
    return fitted


def tuned_forest(spark: SparkSession, tables_dir: str, grid: dict = GRID, fit_rows: int | None = None) -> GridResult:
    train, _ = _split_exams(spark, tables_dir)
    return run_grid_search(spark, train, FT.infer_roles(train, MEASUREMENTS), grid, fit_rows=fit_rows)


def grid_search(spark: SparkSession, tables_dir: str, grid: dict = GRID, fit_rows: int | None = None) -> DataFrame:
    return tuned_forest(spark, tables_dir, grid, fit_rows).table


def feature_importance(spark: SparkSession, tables_dir: str, grid: dict = GRID, fit_rows: int | None = None) -> DataFrame:
    """The 20 most important encoded slots of the tuned forest."""
    return importance_table(spark, tuned_forest(spark, tables_dir, grid, fit_rows).refit)


def importance_table(spark: SparkSession, fitted: TR.FittedModel, top: int = 20) -> DataFrame:
    model = fitted.pipeline.stages[-1]
    names = [n for n, _ in fitted.features.slots()]
    pairs = sorted(zip(names, model.featureImportances.toArray()), key=lambda p: (-p[1], p[0]))[:top]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(pairs)], "rank int, feature_name string, importance double")


# ------------------------------------------------------------ full training

@dataclass
class TrainingResult:
    comparison: DataFrame
    cv_summary: DataFrame
    grid: DataFrame
    selected: str
    model_path: str
    run_ids: list[str] = field(default_factory=list)


def compare_candidates(scores: dict[str, DataFrame], order: list[str]) -> tuple[DataFrame, list[Row], str]:
    """All held-out scores, the metrics of each candidate in ``order``, and the one of the highest ROC-AUC, the earliest on ties."""
    scored = reduce(DataFrame.unionByName, [scores[name].withColumn("model", F.lit(name)) for name in order]).checkpoint()
    sizes = scored.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1).alias("positives"))
    rows = E.evaluate(scored, ["model"]).join(sizes, "model").select("model", "test_rows", "positives", *METRICS).collect()
    rows = sorted(rows, key=lambda r: order.index(r["model"]))
    ranked = [r for r in rows if r["roc_auc"] is not None]
    return scored, rows, max(ranked, key=lambda r: r["roc_auc"])["model"] if ranked else order[0]


def run_training(
    spark: SparkSession, raw_path: str, out_dir: str, grid: dict = GRID, fmt: str = "parquet", fit_rows: int | None = None
) -> TrainingResult:
    """Split, cross-validate, tune, evaluate on held-out rows, select the best
    model, save it with its metadata, log one run per candidate and write the
    comparison table and classification reports under ``out_dir``.
    ``fit_rows`` bounds the rows of each cross-validation fit."""
    exams = exam_records(spark, raw_path, fmt).select("record_id", *MEASUREMENTS, binary_label("target").alias("label"))
    split = SM.stratified_split(exams, "record_id", "label", 0.2, SEED).select("record_id", "split")
    tagged = exams.join(split, "record_id").checkpoint()
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    roles = FT.infer_roles(train, MEASUREMENTS)

    # Cross-validation of the two base candidates and of the grid, whose forests also hold the default one.
    folds, base = _folds(train, fit_rows=fit_rows), _base_candidates()
    default = TR.ForestParams()
    forests = forest_fold_scores(spark, folds, roles, [*grid_candidates(grid), default])
    cv_scored = _cv_scores(spark, folds, roles, {"logistic_regression": base["logistic_regression"]}).unionByName(
        forests.where(F.col("forest") == str(_cut(default))).withColumn("model_name", F.lit("random_forest")).drop("forest"))
    cv_summary = E.metric_summary(E.evaluate(cv_scored, ["model_name", "fold"]), ["model_name"]).checkpoint()
    tuned = run_grid_search(spark, train, roles, grid, refit=False, scored=forests)

    # Final fits on the whole training split.  Only the winner has to be kept: a forest that wins is fitted as a model, and
    # that one is judged.
    order = ["logistic_regression", "random_forest", "random_forest_tuned"]
    final = {"random_forest": default, "random_forest_tuned": tuned.best}
    fitted = {order[0]: TR.fit_candidate(order[0], train, roles.numeric, roles.categorical, *base[order[0]])}
    scores = {order[0]: TR.score(fitted[order[0]].pipeline, test, ["record_id", "label"])}
    scores |= {name: _forest_scores(train, test, roles, forest) for name, forest in final.items()}
    scored, comp, selected = compare_candidates(scores, order)
    while selected not in fitted:
        fitted[selected] = fit_forest(selected, train, roles, final[selected])
        scores[selected] = TR.score(fitted[selected].pipeline, test, ["record_id", "label"])
        scored, comp, selected = compare_candidates({name: scored.where(F.col("model") == name).drop("model") for name in order} | {selected: scores[selected]}, order)
    comparison = spark.createDataFrame(
        [(r["model"], r["test_rows"], r["positives"], *[r[m] for m in METRICS], r["model"] == selected) for r in comp],
        "model string, test_rows bigint, positives bigint, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, selected boolean",
    )

    # Persist the winner with its metadata document.
    model_path = f"{out_dir}/model"
    win = fitted[selected]
    win_row = next(r for r in comp if r["model"] == selected)
    MD.save_model(
        spark, win.pipeline, model_path,
        algorithm=selected,
        hyperparameters=win.params,
        metrics={m: win_row[m] for m in METRICS},
        feature_names=roles.order,
        trained_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    )

    # Reports: comparison table and per-model classification reports.
    csv_io.write_csv(comparison, f"{out_dir}/comparison_table")
    report = E.classification_report(E.confusion_counts(scored, ["model"]), ["model"])
    csv_io.write_csv(report, f"{out_dir}/classification_reports")

    # One run record per candidate, with its own CV and test metrics.
    run_ids = []
    tests = {r["model"]: r for r in comp}
    cv_rows = cv_summary.collect()
    params = {order[0]: base[order[0]][1]} | {name: _forest_params(forest) for name, forest in final.items()}
    for name in order:
        found = {f"{k}_{r['metric']}": r[k] for r in cv_rows if r["model_name"] == name for k in ("mean", "std")} or tuned.cv
        metric_rows = [(f"{k}_cv_{m}", found[f"{k}_{m}"]) for m in METRICS for k in ("mean", "std")]
        metric_rows += [(m, tests[name][m]) for m in METRICS]
        mdf = spark.createDataFrame(metric_rows, "metric string, value double")
        run_ids.append(RN.append_run(spark, f"{out_dir}/runs", name, mdf, {**params[name], "cv_folds": str(FOLDS), "selected": str(name == selected)}))
    log.info("training finished: selected %s, model saved to %s", selected, model_path)
    return TrainingResult(comparison, cv_summary, tuned.table, selected, model_path, run_ids)


def trained(spark: SparkSession, tables_dir: str) -> TrainingResult:
    return run_training(spark, table_path(tables_dir, "exam_records"), fresh_path(spark, "training"))


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained(spark, tables_dir).comparison


def model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MD.load_metadata(spark, trained(spark, tables_dir).model_path)


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all records, save, reload, and compare scores before and after."""
    exams = labelled_exams(spark, tables_dir).checkpoint()
    roles = FT.infer_roles(exams, MEASUREMENTS)
    fitted = TR.fit_candidate("logistic_regression", exams, roles.numeric, roles.categorical, lambda n: TR.logistic(n), {})
    path = fresh_path(spark, "saved_model")
    MD.save_model(spark, fitted.pipeline, path, "LogisticRegression", {"C": "1.0"}, {}, roles.order, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    loaded = MD.load_model(path)
    before = TR.score(fitted.pipeline, exams, ["record_id"]).withColumnRenamed("score", "score_saved").withColumnRenamed("prediction", "p_saved")
    after = TR.score(loaded, exams, ["record_id"]).withColumnRenamed("score", "score_loaded").withColumnRenamed("prediction", "p_loaded")
    both = before.join(after, "record_id")
    same = (F.col("score_saved") == F.col("score_loaded")) & (F.col("p_saved") == F.col("p_loaded"))
    return both.select("record_id", "score_saved", "score_loaded", F.coalesce(same, F.lit(False)).alias("same"))


def train_on_lines(spark: SparkSession, lines_path: str, model_path: str) -> None:
    """Fit a logistic model on headerless exam lines (13 measurements and the target) and save it with its preprocessing."""
    lines = csv_io.read_headerless_csv(spark, lines_path, [*MEASUREMENTS, "target"], doubles=MEASUREMENTS, ints=["target"])
    train = lines.select(F.xxhash64(*lines.columns).alias("line"), *MEASUREMENTS, binary_label("target").alias("label")).checkpoint()
    roles = FT.infer_roles(train, MEASUREMENTS)
    fitted = TR.fit_candidate("logistic_regression", train, roles.numeric, roles.categorical, TR.logistic, {"C": "1.0"}, id_col="line")
    MD.save_model(spark, fitted.pipeline, model_path, fitted.name, fitted.params, {}, roles.order, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def score_with_saved_model(requests: DataFrame, model_path: str) -> DataFrame:
    """Score the accepted records of JSON requests with a saved pipeline."""
    scored = TR.score(MD.load_model(model_path), accepted_records(requests), ["request_id", "item"])
    return scored.withColumn("confidence", confidence(F.col("score")))


# -------------------------------------------------------------- run history

def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RN.run_summary(read_table(spark, tables_dir, "model_runs"), read_table(spark, tables_dir, "run_metrics"))


def run_history_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RN.best_runs(read_table(spark, tables_dir, "model_runs"), read_table(spark, tables_dir, "run_metrics"))


def log_scored_runs(spark: SparkSession, scored: DataFrame, table: str, params: dict[str, dict[str, str]]) -> list[str]:
    """Append one run per model that has cross-validation scores: its CV means
    and stds, its held-out metrics, and its parameters from ``params``."""
    cv = scored.where(F.col("split") == "cv")
    folds = E.evaluate(cv, ["model_name", "fold"])
    summary = E.metric_summary(folds, ["model_name"])
    cv_long = summary.select("model_name", F.inline(F.array(
        F.struct(F.concat(F.lit("mean_cv_"), F.col("metric")).alias("metric"), F.col("mean").alias("value")),
        F.struct(F.concat(F.lit("std_cv_"), F.col("metric")).alias("metric"), F.col("std").alias("value")),
    )))
    test = E.evaluate(scored.where(F.col("split") == "test"), ["model_name"])
    test_long = test.select("model_name", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])))
    models = [r["model_name"] for r in cv.select("model_name").distinct().collect()]
    rows = cv_long.unionByName(test_long.join(cv.select("model_name").distinct(), "model_name")).checkpoint()
    run_ids = []
    for m in sorted(models):
        run_ids.append(RN.append_run(spark, table, m, rows.where(F.col("model_name") == m).select("metric", "value"), {**params.get(m, {}), "cv_folds": str(FOLDS)}))
    return run_ids


def logged_parameters(runs: DataFrame) -> dict[str, dict[str, str]]:
    """Parameters of each model's last finished run."""
    last = runs.where("status = 'FINISHED'").groupBy("model_name").agg(F.max_by("params", F.struct("start_ts", "run_id")).alias("params"))
    return {r["model_name"]: {p["key"]: (p["value"] or "").strip() for p in r["params"] or []} for r in last.collect()}


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fresh_path(spark, "run_log")
    known = {name: params for name, (_, params) in _base_candidates().items()}
    ids = log_scored_runs(spark, read_table(spark, tables_dir, "scored_rows"), table, known | logged_parameters(read_table(spark, tables_dir, "model_runs")))
    runs = RN.read_run(spark, table, ids).where(F.col("kind") == "metric")
    return runs.select("run_name", F.col("key").alias("metric"), "value")
