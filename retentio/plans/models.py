"""Churn-model jobs: train with early stopping, store, score, explain and compare."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import attribution, churn_model, evaluation
from retentio.operators.matrix import BEHAVIOURAL_FEATURES, FULL_FEATURES
from retentio.operators.sampling import stratified_split
from retentio.plans.features import feature_matrix
from retentio.plans.inputs import delivery, state_root, store
from retentio.plans.segments import fitted_segments, segment_subscribers
from retentio.session import scratch_path
from retentio.sources.schemas import SUBSCRIBER_TABLES
from retentio.sources.sinks import latest_version, materialize, new_version, read_table

#: Feature list and round limit of each churn model.
MODELS = {
    "behavioral": (list(BEHAVIOURAL_FEATURES), 500),
    "full": (list(FULL_FEATURES), 1000),
}


def stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix, built from the raw tables once for all steps of a run that read it."""
    return materialize(feature_matrix(spark, data_dir), "feature-matrix")


def split_matrix(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> DataFrame:
    """The feature matrix (built from the raw tables unless given) with each user's
    reproducible split, stored once (``feature_matrix_split``) so that training,
    validation and scoring read it from storage instead of rebuilding it."""
    source = matrix if matrix is not None else stored_matrix(spark, data_dir)
    return store(spark, data_dir, stratified_split(source), "feature_matrix_split")


def newest_models(spark: SparkSession, data_dir: str, for_new_data: bool = False) -> str | None:
    """The newest complete set of stored models, if any.

    Models are judged on users whom they did not see. Another delivery of the tables splits the
    users anew, so models of an earlier one only serve ``for_new_data``: to score, not to judge.
    """
    root = state_root(spark, "churn_models", data_dir)
    newest = latest_version(spark, root, "rounds/_SUCCESS")
    if newest and not for_new_data:
        trained_on = spark.read.parquet(f"{newest}/rounds").first()["trained_on"]
        newest = newest if trained_on == delivery(spark, data_dir, *SUBSCRIBER_TABLES) else None
    return newest


def model_folder(spark: SparkSession, data_dir: str, for_new_data: bool = False, matrix: DataFrame | None = None) -> str:
    """The set of models that :func:`newest_models` finds, trained first when there is none: on
    ``matrix``, a stored feature matrix, or else on one built from the raw tables."""
    if newest_models(spark, data_dir, for_new_data) is None:
        fit_models(spark, data_dir, split_matrix(spark, data_dir, matrix))
    return newest_models(spark, data_dir, for_new_data)


def fit_models(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> dict[str, churn_model.ChurnModel]:
    """Train both models on the train split with early stopping on validation and
    store them; the two fits run as concurrent Spark jobs."""
    m = matrix if matrix is not None else split_matrix(spark, data_dir)
    train = m.where(F.col("split") == "train")
    val = m.where(F.col("split") == "validation")

    def fit(name: str):
        feats, max_rounds = MODELS[name]
        return churn_model.train_with_early_stopping(name, train, val, feats, max_rounds)

    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        fitted = dict(zip(MODELS, pool.map(fit, MODELS)))
    version = new_version(state_root(spark, "churn_models", data_dir))
    trained_on = delivery(spark, data_dir, *SUBSCRIBER_TABLES)
    for name, model in fitted.items():
        churn_model.save_model(model, f"{version}/{name}")
    spark.createDataFrame([(n, fm.n_rounds, trained_on) for n, fm in fitted.items()],
                          "model string, n_rounds int, trained_on string").write.parquet(f"{version}/rounds")
    return fitted


def stored_models(spark: SparkSession, data_dir: str, for_new_data: bool = False,
                  matrix: DataFrame | None = None) -> dict[str, churn_model.ChurnModel]:
    """The stored models, as :func:`model_folder` finds them."""
    folder = model_folder(spark, data_dir, for_new_data, matrix)
    return {name: churn_model.load_model(name, feats, f"{folder}/{name}") for name, (feats, _) in MODELS.items()}


def _scores(models: dict, rows: DataFrame) -> DataFrame:
    """Long table (model, split, msno, is_churn, score) for every model."""
    parts = []
    for name, fm in models.items():
        scored = churn_model.churn_probability(fm.model, rows, fm.features, out="score")
        parts.append(scored.select(F.lit(name).alias("model"), "split", "msno", "is_churn", "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality(models: dict, matrix: DataFrame) -> DataFrame:
    evaluated = matrix.where(F.col("split").isin("validation", "test"))
    scores = materialize(_scores(models, evaluated), "model-scores")
    a = evaluation.auroc(scores, score_col="score", group_cols=("model", "split"))
    ap = evaluation.average_precision(scores, score_col="score", group_cols=("model", "split"))
    return a.select("model", "split", "auroc").join(ap.select("model", "split", "average_precision"), ["model", "split"])


def train_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store and evaluate both churn models: rounds used, AUROC and average
    precision on validation and test."""
    matrix = split_matrix(spark, data_dir)
    models = fit_models(spark, data_dir, matrix)
    rounds = spark.createDataFrame([(n, m.n_rounds) for n, m in models.items()], "model string, n_rounds int")
    return _quality(models, matrix).join(rounds, "model").select("model", "split", "n_rounds", "auroc", "average_precision")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC and average precision per model and split, the demographic lift (full
    minus behavioural on the same split) and the validation-to-test gap."""
    matrix = stored_matrix(spark, data_dir)
    q = _quality(stored_models(spark, data_dir, matrix=matrix), split_matrix(spark, data_dir, matrix))
    lift = q.groupBy("split").agg(
        (F.max(F.when(F.col("model") == "full", F.col("auroc"))) - F.max(F.when(F.col("model") == "behavioral", F.col("auroc")))).alias("lift"))
    gap = q.groupBy("model").agg(
        (F.max(F.when(F.col("split") == "test", F.col("auroc"))) - F.max(F.when(F.col("split") == "validation", F.col("auroc")))).alias("gap"))
    return q.join(lift, "split").join(gap, "model").select("model", "split", "auroc", "average_precision", "lift", "gap")


def score_subscribers(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> DataFrame:
    """Score test users with both stored models and store the prediction table with
    segment, label and the 0.30 risk flag. With ``matrix``, a stored feature matrix, the users are
    clustered anew; without, it is built from the raw tables and their stored segments are used."""
    features = stored_matrix(spark, data_dir) if matrix is None else matrix
    models = stored_models(spark, data_dir, matrix=features)
    test = split_matrix(spark, data_dir, features).where(F.col("split") == "test")
    b, f = models["behavioral"], models["full"]
    scored = churn_model.churn_probability(b.model, test, b.features, out="prob_churn_behavioral")
    scored = churn_model.churn_probability(f.model, scored, f.features, out="prob_churn_full")
    segs = fitted_segments(spark, data_dir, features) if matrix is None else segment_subscribers(spark, data_dir, matrix)
    out = scored.join(segs.drop("is_churn"), "msno", "left").select(
        "msno", "segment", "segment_name", "is_churn", "prob_churn_behavioral", "prob_churn_full",
        F.when(F.col("prob_churn_full") >= 0.30, 1).otherwise(0).alias("flagged_0_30"),
    )
    return store(spark, data_dir, out, "predictions")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each model again, reload it and confirm it scores every matrix row
    exactly as the original does."""
    matrix = stored_matrix(spark, data_dir)
    models = stored_models(spark, data_dir, matrix=matrix)
    root = scratch_path(spark, "model-roundtrip")
    parts = []
    for name, fm in models.items():
        path = f"{root}/{name}"
        churn_model.save_model(fm, path)
        again = churn_model.load_model(name, fm.features, path)
        a = churn_model.churn_probability(fm.model, matrix, fm.features, out="_a")
        both = churn_model.churn_probability(again.model, a, fm.features, out="_b")
        parts.append(both.agg(F.count(F.lit(1)).alias("n_scored"), F.max(F.abs(F.col("_a") - F.col("_b"))).alias("max_abs_diff"))
                     .select(F.lit(name).alias("model"), "n_scored", "max_abs_diff"))
    return parts[0].unionByName(parts[1])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's twelve features with the highest average gain per split."""
    folder = model_folder(spark, data_dir)
    parts = [churn_model.gain_importance(spark, f"{folder}/{name}", feats)
             .select(F.lit(name).alias("model"), "feature", "avg_gain", "n_splits", "rank")
             for name, (feats, _) in MODELS.items()]
    return parts[0].unionByName(parts[1])


def attribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user, per-feature log-odds contributions of the full model (not stored)."""
    matrix = stored_matrix(spark, data_dir)
    trees = attribution.model_trees(spark, f"{model_folder(spark, data_dir, matrix=matrix)}/full")
    return attribution.attributions(matrix, MODELS["full"][0], trees)


def score_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of every matrix user's churn log-odds, stored as ``score_attributions`` for
    each set of models."""
    table = attribution_table(spark, data_dir)
    return store(spark, data_dir, table, _attribution_name(spark, data_dir))


def _attribution_name(spark: SparkSession, data_dir: str) -> str:
    return f"score_attributions/{model_folder(spark, data_dir).rpartition('/')[2]}"


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance, direction and rank of each feature from the stored per-user attributions,
    which are worked out first when the present models have none."""
    def stored() -> str:
        return state_root(spark, _attribution_name(spark, data_dir), data_dir)

    if newest_models(spark, data_dir) is None or latest_version(spark, stored()) is None:
        score_attributions(spark, data_dir)
    return attribution.attribution_summary(read_table(spark, stored()))


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users scored by both stored models (no segments attached)."""
    matrix = stored_matrix(spark, data_dir)
    models = stored_models(spark, data_dir, matrix=matrix)
    test = split_matrix(spark, data_dir, matrix).where(F.col("split") == "test")
    b, f = models["behavioral"], models["full"]
    scored = churn_model.churn_probability(b.model, test, b.features, out="prob_churn_behavioral")
    return churn_model.churn_probability(f.model, scored, f.features, out="prob_churn_full")


def model_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin calibration of each stored model on the test users: mean score and
    observed churn per non-empty bin, as behind the calibration plot."""
    preds = _test_predictions(spark, data_dir)
    parts = [evaluation.calibration_curve(preds, score_col=f"prob_churn_{m}").select(F.lit(m).alias("model"), "*")
             for m in MODELS]
    return parts[0].unionByName(parts[1])


def model_confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the full model's test scores at 0.30."""
    return evaluation.confusion_at_threshold(_test_predictions(spark, data_dir), score_col="prob_churn_full")


def model_segment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against the full model's mean predicted churn per fitted segment, on
    the test users; a difference above five points marks the segment suspect."""
    preds = score_subscribers(spark, data_dir)
    return evaluation.segment_calibration(preds, score_col="prob_churn_full")
