"""Stunting-model jobs: split, features, classifiers, evaluation, selection and scoring.

All jobs start from the analytic table with its stratified split, written
once per input folder into the shared work folder and read back, so a run of
many jobs builds the table only once and every model sees the same rows.
Encoders, weights and oversampling are fitted on training rows only.
"""

from __future__ import annotations

import json
import math
import random
import statistics
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.ml import classifiers as clf
from tallakit.ml import evaluate as ev
from tallakit.ml.boosting import Boosting, Trees, bin_edges, grow_all, summarize
from tallakit.ml.neighbours import neighbours_of_rows
from tallakit.ml.prepare import KEY, FeatureEncoder, class_weights, encode, seeded_hash
from tallakit.ml.smote import smote
from tallakit.operators.ranking import global_order, rank_within
from tallakit.plans import analytic, publish
from tallakit.session import WORK_DIR_CONF, shared_dir, work_dir
from tallakit.sources.csv import path_complete, path_exists

def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic table with ``split``, materialized once per input folder."""
    return analytic.stored_analytic(spark, data_dir)


def encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureEncoder]:
    rows = split_table(spark, data_dir)
    encoder = FeatureEncoder().fit(rows.filter(F.col("split") == "train"))
    return encode(rows, encoder), encoder


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, FeatureEncoder]:
    enc, encoder = encoded(spark, data_dir)
    enc = enc.persist(StorageLevel.MEMORY_AND_DISK)
    return enc.filter(F.col("split") == "train"), enc.filter(F.col("split") == "test"), encoder


# --- preparation -----------------------------------------------------------

def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every analytic row, stratified by the stunting label."""
    return split_table(spark, data_dir).select(KEY, spec.LABEL, "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features centred and scaled with the training mean and population deviation."""
    rows = split_table(spark, data_dir)
    encoder = FeatureEncoder().fit(rows.filter(F.col("split") == "train"))
    return rows.select(KEY, "split", *encoder.scaled())


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the training categories of every coded feature."""
    rows = split_table(spark, data_dir)
    encoder = FeatureEncoder().fit(rows.filter(F.col("split") == "train"))
    return rows.select(KEY, "split", encoder.onehot().alias("onehot"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled numerics then one-hot indicators, fitted on training rows."""
    enc, _ = encoded(spark, data_dir)
    return enc.select(KEY, "split", "label", "features")


def fitted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned category list of every coded feature with its encoding position."""
    rows = split_table(spark, data_dir)
    return FeatureEncoder().fit(rows.filter(F.col("split") == "train")).fitted_categories(spark)


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training class counts and balancing weights."""
    rows = split_table(spark, data_dir).filter(F.col("split") == "train")
    return class_weights(rows.select(F.col(spec.LABEL).alias("label")))


def smote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows grown to class parity with synthetic stunted rows."""
    train, _, _ = train_test(spark, data_dir)
    return smote(train).select(KEY, "label", "features", "synthetic")


# --- classifiers -----------------------------------------------------------

def _predictions(model: clf.Classifier, test: DataFrame, threshold: float = 0.5) -> DataFrame:
    scored = model.score(test)
    return scored.select(KEY, "label", "probability",
                         (F.col("probability") >= F.lit(threshold)).cast("int").alias("prediction"))


def fit_and_score(spark: SparkSession, data_dir: str, name: str, oversample: bool = False) -> DataFrame:
    train, test, _ = train_test(spark, data_dir)
    fit_rows = smote(train) if oversample else train
    return _predictions(clf.make(name).fit(fit_rows), test)


def clf_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic regression scores of the test rows."""
    return fit_and_score(spark, data_dir, "logistic")


def clf_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant scores of the test rows."""
    return fit_and_score(spark, data_dir, "lda")


def clf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel SVM scores (calibrated margins) of the test rows."""
    return fit_and_score(spark, data_dir, "svm")


def clf_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour vote of the test rows, exact search."""
    return fit_and_score(spark, data_dir, "knn")


def clf_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes scores of the test rows."""
    return fit_and_score(spark, data_dir, "gaussian_nb")


def clf_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted decision tree scores of the test rows."""
    return fit_and_score(spark, data_dir, "decision_tree")


def clf_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest scores of the test rows."""
    return fit_and_score(spark, data_dir, "random_forest")


def clf_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree scores of the test rows."""
    return fit_and_score(spark, data_dir, "gbt")


def clf_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural network scores of the test rows."""
    return fit_and_score(spark, data_dir, "mlp")


def clf_weighted_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the three class-weighted boosting presets."""
    train, test, _ = train_test(spark, data_dir)
    parts = []
    for preset in clf.WEIGHTED_GBT_PRESETS:
        pred = _predictions(clf.weighted_gbt(preset).fit(train), test)
        parts.append(pred.select(F.lit(preset).alias("preset"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clf_knn_approx(spark: SparkSession, data_dir: str, leaf_rows: int = 512, probes: int = 12,
                   measure_recall: bool = False) -> DataFrame:
    """Neighbour vote from an approximate search.

    Training rows are held in leaves of about ``leaf_rows`` rows; a test row is compared with the
    ``probes`` leaves nearest to it, and the five nearest rows found vote. ``measure_recall`` also runs
    the exact search; without it ``recall_at_5`` is null.
    """
    train, test, _ = train_test(spark, data_dir)
    top = neighbours_of_rows(test, train, 5, leaf_rows=leaf_rows, probes=probes)
    recall = F.lit(None).cast("double")
    if measure_recall:
        exact = neighbours_of_rows(test, train, 5, carry=()).select("q_key", "ref_key", F.lit(1).alias("_hit"))
        top = top.join(exact, ["q_key", "ref_key"], "left")
        recall = F.count("_hit") / F.lit(5.0)
    votes = top.groupBy("q_key").agg(F.avg("label").cast("double").alias("probability"), recall.alias("recall_at_5"))
    out = test.select(KEY, "label").join(votes.withColumnRenamed("q_key", KEY), KEY, "left")
    return out.select(KEY, "label", "probability",
                      (F.col("probability") >= 0.5).cast("int").alias("prediction"), "recall_at_5")


# --- evaluation over the stand-in score ------------------------------------

def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytic rows with a fixed logistic score of mother's height and birth weight."""
    rows = split_table(spark, data_dir)
    z = F.lit(0.2) * (F.col("talla_madre_cm") - 150) + F.lit(2.0) * (F.col("peso_nacer_kg") - 3) + F.lit(1.5)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
    return rows.select(KEY, F.col(spec.LABEL).alias("label"), p.alias("score"),
                       (p >= 0.5).cast("int").alias("prediction"), "peso_nacer_kg", "talla_madre_cm")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four (actual, predicted) cells of the stand-in score."""
    return ev.confusion_matrix(stand_in_scores(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in score."""
    return ev.binary_metrics(stand_in_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged metrics of the stand-in score."""
    return ev.classification_report(stand_in_scores(spark, data_dir))


def roc_curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and AUC of the stand-in score."""
    return ev.roc_curve(stand_in_scores(spark, data_dir))


def pr_curve_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points, average precision and baseline of the stand-in score."""
    return ev.pr_curve(stand_in_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at every distinct stand-in score and the best threshold."""
    return ev.f1_curve(stand_in_scores(spark, data_dir))


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from a probability, a margin and a hard label output of the stand-in model."""
    rows = stand_in_scores(spark, data_dir)
    prob = rows.select(KEY, F.col("score").alias("value"))
    margin = rows.select(KEY, F.log(F.col("score") / (F.lit(1.0) - F.col("score"))).alias("value"))
    hard = rows.select(KEY, F.col("prediction").cast("double").alias("value"))
    parts = [(name, df, ev.normalize_scores(df, name)) for name, df in
             (("probability", prob), ("margin", margin), ("label", hard))]
    out = [df.select(F.lit(name).alias("source"), KEY, expr.alias("score")) for name, df, expr in parts]
    return out[0].unionByName(out[1]).unionByName(out[2])


def risk_band(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Risk band of the stand-in score against a decision threshold."""
    rows = stand_in_scores(spark, data_dir)
    return rows.select(KEY, F.col("score").alias("p"), ev.risk_band("score", threshold).alias("risk_band"))


def anthropometric_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low or adequate birth weight and mother's height flags."""
    rows = split_table(spark, data_dir)
    w, h = F.col("peso_nacer_kg"), F.col("talla_madre_cm")
    return rows.select(
        KEY, "peso_nacer_kg",
        F.when(w < 2.5, F.lit("Bajo peso al nacer")).when(w >= 3.0, F.lit("Peso adecuado")).alias("peso_flag"),
        "talla_madre_cm",
        F.when(h < 145, F.lit("Talla baja")).when(h >= 150, F.lit("Talla adecuada")).alias("talla_flag"))


# --- selection, final fit and scoring --------------------------------------

def _test_metrics(pred: DataFrame) -> dict:
    pred = pred.persist(StorageLevel.MEMORY_AND_DISK)
    m = ev.binary_metrics(pred).first().asDict()
    m["roc_auc"] = ev.auc_value(pred, score="probability")
    m["avg_precision"] = ev.average_precision(pred, score="probability")
    pred.unpersist()
    return m


#: Models of the tournament that are fitted at the same time.
CONCURRENT_FITS = 6


def model_tournament(spark: SparkSession, data_dir: str, entrants=clf.ENTRANTS, out_dir: str | None = None
                     ) -> DataFrame:
    """Every classifier with and without SMOTE, ranked on held-out positive-class F1."""
    train, test, _ = train_test(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    oversampled = smote(train).persist(StorageLevel.MEMORY_AND_DISK)
    preds = {}

    def entered(entrant: tuple[str, bool]) -> tuple:
        name, use_smote = entrant
        start = time.time()
        model = clf.make(name).fit(oversampled if use_smote else train)
        seconds = time.time() - start
        pred = preds[entrant] = _predictions(model, test)
        m = _test_metrics(pred)
        return (name, use_smote, m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"], m["avg_precision"], seconds)

    oversampled.count()  # before the fits share it
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        rows = list(pool.map(entered, [(name, use_smote) for use_smote in (True, False) for name in entrants]))
    rows.sort(key=lambda r: (-r[5], r[0], r[1]))
    ranked = [(*r, i) for i, r in enumerate(rows, start=1)]
    board = spark.createDataFrame(ranked, "model string, smote boolean, accuracy double, precision double, "
                                          "recall double, f1 double, roc_auc double, avg_precision double, "
                                          "seconds double, rank int")
    target = out_dir or work_dir(spark, "tournament")
    board.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{target}/leaderboard")
    top = [preds[(r[0], r[1])].select(F.lit(f"{r[0]}{'+smote' if r[1] else ''}").alias("model"), "*")
           for r in ranked[:4]]
    cms = top[0]
    for t in top[1:]:
        cms = cms.unionByName(t)
    ev.confusion_matrix(cms, group="model").write.mode("overwrite").parquet(f"{target}/confusion_top4")
    return board


SHIPPED_MODEL = "gbt_smote"
# Boosting parameters used when no random search has been run for the input.
SHIPPED_PARAMS = {"n_trees": 100, "learning_rate": 0.1, "max_depth": 3, "subsample": 1.0}


def final_model_fit(spark: SparkSession, data_dir: str, params: dict | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Boosted model on SMOTE-grown training rows, F1-optimal threshold on the test rows, saved."""
    train, test, encoder = train_test(spark, data_dir)
    p = params or searched_params(spark, data_dir) or SHIPPED_PARAMS
    model = clf.gbt(p["n_trees"], p["learning_rate"], p["max_depth"], p["subsample"]).fit(smote(train))
    scored = _predictions(model, test)
    threshold, f1 = ev.best_threshold(scored, score="probability")
    target = out_dir or bundle_dir(spark, data_dir)
    meta = {"name": SHIPPED_MODEL, "f1_test": f1, "optimal_threshold": threshold}
    clf.save_bundle(spark, model, encoder.to_json(), meta, target)
    return spark.createDataFrame([(SHIPPED_MODEL, f1, threshold)],
                                 "model_name string, f1_test double, optimal_threshold double")


def bundle_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{publish.published_dir(spark, data_dir)}/modelo_final"


def load_bundle(spark: SparkSession, path: str):
    """(model, encoder, threshold): threshold 0.5 when no metadata was saved."""
    model = clf.load_gbt(spark, path)
    encoder = FeatureEncoder.from_json(clf.read_text(spark, f"{path}/encoder.json"))
    threshold = 0.5
    if path_exists(spark, f"{path}/metadata.json"):
        threshold = float(json.loads(clf.read_text(spark, f"{path}/metadata.json")).get("optimal_threshold", 0.5))
    return model, encoder, threshold


def score_rows(model, encoder: FeatureEncoder, threshold: float, rows: DataFrame) -> DataFrame:
    """Probability, label at the threshold and risk band of analytic-shaped rows."""
    scored = model.score(rows.select(KEY, encoder.features().alias("features")))
    return scored.select(KEY, "probability", (F.col("probability") >= F.lit(threshold)).cast("int").alias("prediction"),
                         ev.risk_band("probability", threshold).alias("risk_band"))


def saved_model(spark: SparkSession, data_dir: str):
    """The saved model of this input with its encoder and threshold; fitted first if none was saved yet."""
    path = bundle_dir(spark, data_dir)
    if not path_complete(spark, f"{path}/metadata.json"):
        final_model_fit(spark, data_dir)
    return load_bundle(spark, path)


def batch_score(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Scores of every analytic row with the saved model bundle, written out."""
    model, encoder, threshold = saved_model(spark, data_dir)
    scored = score_rows(model, encoder, threshold, split_table(spark, data_dir))
    target = out_path or f"{work_dir(spark, 'scores')}/puntajes.parquet"
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save with metadata, reload, and score the test rows with both models."""
    train, test, encoder = train_test(spark, data_dir)
    model = clf.gbt().fit(train)
    scored = _predictions(model, test)
    threshold, f1 = ev.best_threshold(scored, score="probability")
    target = work_dir(spark, "round-trip")
    clf.save_bundle(spark, model, encoder.to_json(), {"name": "gbt", "f1_test": f1,
                                                      "optimal_threshold": threshold}, target)
    fresh = spark.newSession()
    fresh.conf.set(WORK_DIR_CONF, shared_dir(spark))
    reloaded, enc2, t2 = load_bundle(fresh, target)
    rows = split_table(fresh, data_dir).filter(F.col("split") == "test")
    again = score_rows(reloaded, enc2, t2, rows).select(KEY, F.col("probability").alias("probability_reloaded"))
    return scored.select(KEY, F.col("probability").alias("probability_saved")).join(again, KEY).select(
        KEY, "probability_saved", "probability_reloaded", F.lit(t2).alias("threshold_reloaded"))


def permuted_importance(rows: DataFrame, model, encoder: FeatureEncoder, shuffles: int = 5, seed: int = 42) -> DataFrame:
    """``predictor, base_auc, importance, rank``: ROC-AUC lost when the values of one predictor are shuffled.

    Rows stand in a seeded order by key. A shuffle gives the row at place r the value of the row at place
    (a r + b) mod n, with a prime to n, so every value is used once. All predictors and shuffles are scored
    in one pass.
    """
    predictors = [*encoder.numeric, *encoder.categorical]
    ordered = global_order(rows.select(KEY, spec.LABEL, *predictors), [seeded_hash(KEY, seed), F.col(KEY)]).withColumn(
        "_rank", F.col("_rank") - 1).persist(StorageLevel.MEMORY_AND_DISK)
    n, rng = max(ordered.count(), 1), random.Random(seed)
    steps = []
    while len(steps) < shuffles:
        a = rng.randrange(1, n + 1)
        if math.gcd(a, n) == 1:
            steps.append((len(steps), a, rng.randrange(n)))
    shuffle = F.explode(F.array(*[F.struct(*[F.lit(v).cast("decimal(38,0)").alias(c) for c, v in zip("kab", s)]) for s in steps])).alias("s")
    place = ((F.col("s.a") * F.col("_rank") + F.col("s.b")) % F.lit(n)).cast("long")
    donors = ordered.select(F.col("_rank").alias("_from"), *[F.col(c).alias(f"_{c}") for c in predictors])
    mixed = ordered.select("*", shuffle).withColumn("_from", place).join(donors, "_from")
    variants = F.explode(F.array(*[F.struct(F.concat(F.lit(f"{p}:"), F.col("s.k").cast("string")).alias("_variant"), *[
        F.col(f"_{c}" if c == p else c).alias(c) for c in predictors]) for p in predictors])).alias("v")
    tried = mixed.select(spec.LABEL, variants).select(spec.LABEL, "v.*").unionByName(
        ordered.select(spec.LABEL, F.lit("").alias("_variant"), *predictors))
    scored = model.score(tried.select("_variant", F.col(spec.LABEL).alias("label"), encoder.features().alias("features")))
    found = {r["_variant"]: r["auc"] for r in ev.auc_by_group(scored, "_variant", score="probability").collect()}
    ordered.unpersist()
    base = found.get("")
    lost = [(p, None if base is None else math.fsum(base - found[f"{p}:{k}"] for k, *_ in steps) / shuffles) for p in predictors]
    lost.sort(key=lambda x: (-(x[1] or 0.0), x[0]))
    return rows.sparkSession.createDataFrame([(p, base, x, i) for i, (p, x) in enumerate(lost, 1)],
                                             "predictor string, base_auc double, importance double, rank int")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the saved model loses on the test rows when one predictor's values are shuffled."""
    model, encoder, _ = saved_model(spark, data_dir)
    return permuted_importance(split_table(spark, data_dir).filter(F.col("split") == "test"), model, encoder)


# --- tuning ----------------------------------------------------------------

SEARCH_RESULT = "busqueda_gbt.parquet"


def search_draws(n: int = 25, seed: int = 42) -> list[dict]:
    """Seeded parameter draws: trees in [100, 799], rate in [0.01, 0.21], depth in [3, 9], subsample in [0.7, 1]."""
    rng = np.random.default_rng(seed)
    return [{"draw": i, "n_trees": int(rng.integers(100, 800)), "learning_rate": float(rng.uniform(0.01, 0.21)),
             "max_depth": int(rng.integers(3, 10)), "subsample": float(rng.uniform(0.7, 1.0))}
            for i in range(1, n + 1)]


def stratified_folds(train: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Fold number 0..folds-1 dealt round-robin inside each class in seeded order."""
    ranked = rank_within(train, spec.LABEL, [seeded_hash(KEY, seed + 1), F.col(KEY)], rank_col="_fr")
    return ranked.withColumn("fold", ((F.col("_fr") - 1) % F.lit(folds)).cast("int")).drop("_fr")


def random_search_cv(spark: SparkSession, data_dir: str, draws: int = 25, folds: int = 3, seed: int = 42) -> DataFrame:
    """Boosting tuned by seeded random draws and stratified folds on F1; the best draw is refitted.

    Encoder and SMOTE are fitted for each fold on the other folds only. These rows and the held-out ones
    are counted once per combination of feature bins; then all draws and folds are grown at once, a task each.
    """
    rows = stratified_folds(split_table(spark, data_dir).filter(F.col("split") == "train"), folds, seed)
    path = f"{work_dir(spark, 'search')}/folds.parquet"
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    fitted, held_out = [], []
    for fold in range(folds):
        others = rows.filter(F.col("fold") != fold)
        encoder = FeatureEncoder().fit(others)
        grown = smote(encode(others, encoder)).persist(StorageLevel.MEMORY_AND_DISK)
        edges = bin_edges(grown)
        fitted.append(summarize(grown, edges))
        held_out.append(summarize(encode(rows.filter(F.col("fold") == fold), encoder), edges))
        grown.unpersist()
    grid = search_draws(draws, seed)
    wanted = [(fold, Boosting(d["n_trees"], d["learning_rate"], d["max_depth"], d["subsample"])) for d in grid for fold in range(folds)]

    def f1(number: int, trees: Trees) -> dict:
        held = held_out[wanted[number][0]]
        (_, fp), (fn, tp) = (np.bincount(trees.margins(held.bins) >= 0, held.counts[:, label], 2) for label in (0, 1))
        return {"draw": grid[number // folds]["draw"], "f1": float(2 * tp / (2 * tp + fp + fn)) if tp else 0.0}

    scores = grow_all(spark, fitted, wanted, f1, "draw bigint, f1 double").groupBy("draw").agg(
        F.sort_array(F.collect_list("f1")).alias("f1")).collect()
    by_draw = {r["draw"]: r["f1"] for r in scores}
    table = [(d["draw"], d["n_trees"], d["learning_rate"], d["max_depth"], d["subsample"],
              statistics.fmean(by_draw[d["draw"]]), statistics.pstdev(by_draw[d["draw"]])) for d in grid]
    table.sort(key=lambda r: (-r[5], r[0]))
    ranked = [(*r, i) for i, r in enumerate(table, start=1)]
    result = spark.createDataFrame(ranked, "draw int, n_trees int, learning_rate double, max_depth int, "
                                           "subsample double, mean_f1 double, std_f1 double, rank int")
    result.write.mode("overwrite").parquet(f"{publish.published_dir(spark, data_dir)}/{SEARCH_RESULT}")
    best = ranked[0]
    final_model_fit(spark, data_dir, {"n_trees": best[1], "learning_rate": best[2], "max_depth": best[3],
                                      "subsample": best[4]})
    return result


def searched_params(spark: SparkSession, data_dir: str) -> dict | None:
    """Parameters of the best draw of the last search over this input, if one was run."""
    path = f"{publish.published_dir(spark, data_dir)}/{SEARCH_RESULT}"
    if not path_complete(spark, path):
        return None
    best = spark.read.parquet(path).filter(F.col("rank") == 1).first()
    return {"n_trees": best["n_trees"], "learning_rate": best["learning_rate"], "max_depth": best["max_depth"],
            "subsample": best["subsample"]}
