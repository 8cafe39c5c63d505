"""Feature and model jobs: first-week dataset, encoding, split, scaling, fits, evaluation."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DEFAULT, SIGNAL_EVENTS, AnalysisConfig
from usagelens.operators import evaluation as V
from usagelens.operators import features as FE
from usagelens.operators import journeys as J
from usagelens.operators import model as M
from usagelens.operators.events import signup_anchor
from usagelens.operators.ranking import global_rank
from usagelens.plans.common import canonical_events, with_events
from usagelens.plans.events import EVENT_ZONE_SQL
from usagelens.session import run_dir

LASSO_C = 0.01
RIDGE_C = 0.001


def _stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical events, written once for jobs that need them several times."""
    path = run_dir(spark, "model_events")
    canonical_events(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _dataset(spark: SparkSession, data_dir: str, cfg: AnalysisConfig = DEFAULT):
    ev = _stored_events(spark, data_dir)
    vocab = FE.vocabulary_list(FE.event_vocabulary(ev, cfg.vocabulary_size))
    return ev, vocab, FE.model_dataset(ev, vocab, cfg)


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.event_vocabulary(canonical_events(spark, data_dir), DEFAULT.vocabulary_size)


def event_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _stored_events(spark, data_dir)
    vocab = FE.vocabulary_list(FE.event_vocabulary(ev, DEFAULT.vocabulary_size))
    return FE.event_count_features(ev, vocab)


def write_model_dataset(spark: SparkSession, data_dir: str, out: str, cfg: AnalysisConfig = DEFAULT) -> list[str]:
    """Write the dataset to ``out/dataset`` with its vocabulary and feature order; return the vocabulary."""
    _, vocab, ds = _dataset(spark, data_dir, cfg)
    return _write_dataset(spark, ds, vocab, out, cfg)


def _write_dataset(spark: SparkSession, ds: DataFrame, vocab: list[str], out: str, cfg: AnalysisConfig) -> list[str]:
    ds.repartition("person_id").write.mode("errorifexists").parquet(f"{out}/dataset")
    meta = {"vocabulary": vocab, "feature_order": FE.feature_columns(vocab), "window_days": cfg.window_days}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(f"{out}/vocabulary")
    return vocab


def read_vocabulary(spark: SparkSession, out: str) -> dict:
    return json.loads(spark.read.text(f"{out}/vocabulary").first()["value"])


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature job: write the per-user dataset and its vocabulary, return the table."""
    out = run_dir(spark, "model_dataset")
    write_model_dataset(spark, data_dir, out)
    return spark.read.parquet(f"{out}/dataset")


def leakage_free_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`model_dataset`, with event columns chosen by first-week events only."""
    ev = _stored_events(spark, data_dir)
    vocab = FE.vocabulary_list(FE.first_week_vocabulary(ev, DEFAULT.vocabulary_size))
    out = run_dir(spark, "leakage_free_dataset")
    _write_dataset(spark, FE.model_dataset(ev, vocab), vocab, out, DEFAULT)
    return spark.read.parquet(f"{out}/dataset")


def event_return_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.event_return_lift(canonical_events(spark, data_dir))


def score_new_signups(spark: SparkSession, data_dir: str, recent_days: int = 30, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Rank recent sign-ups by how likely they are to return after their first week.

    The model learns from events before the cut (``recent_days`` before the latest event), on
    persons whose first week had ended by then. Written under one run folder: the model with its
    vocabulary, feature order and scaling, the ranked list, and its AUC so far.
    """
    out = run_dir(spark, "score_new_signups")
    canonical_events(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/events")
    ev = spark.read.parquet(f"{out}/events")
    last = ev.select(F.max("ts")).scalar()
    cut = last - F.expr(f"interval {24 * recent_days} hours")
    week_end = F.col("signup_dt") + F.expr(f"interval {24 * cfg.window_days} hours")

    past = ev.where(F.col("ts") < cut)
    past = past.join(signup_anchor(past).where(week_end < cut), "person_id", "left_semi")
    vocab = FE.vocabulary_list(FE.first_week_vocabulary(past, cfg.vocabulary_size, cfg))
    FE.encode_features(FE.model_dataset(past, vocab, cfg), vocab).write.mode("errorifexists").parquet(f"{out}/training")
    train = spark.read.parquet(f"{out}/training")
    M.scaling_stats(train).write.mode("errorifexists").parquet(f"{out}/scaling")
    stats = spark.read.parquet(f"{out}/scaling")
    labels = [r["label"] for r in train.select("label").distinct().collect()]

    new = ev.join(signup_anchor(ev).where((F.col("signup_dt") >= cut) & (week_end <= last)), "person_id", "left_semi")
    rows = FE.encode_features(FE.model_dataset(new, vocab, cfg), vocab)
    if len(labels) == 2:
        model = M.fit_logistic(M.standardize(train, stats), LASSO_C, "l1")
        M.coefficients_frame(model, FE.feature_columns(vocab)).write.mode("errorifexists").parquet(f"{out}/model")
        scored = M.score_model(M.standardize(rows, stats), model)
    else:  # one label is everyone's probability; without any training person nobody is known to return
        scored = rows.select("person_id", "label", F.lit(float(max(labels, default=0))).alias("probability"))
        spark.createDataFrame([("intercept", float(max(labels, default=0)), False)], "feature string, coef double, selected boolean").write.parquet(f"{out}/model")
    meta = {"vocabulary": vocab, "feature_order": FE.feature_columns(vocab), "window_days": cfg.window_days}
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.text(f"{out}/vocabulary")

    scored = scored.select("person_id", "label", "probability", (-F.col("probability")).alias("order"))
    ranked = global_rank(scored, [], "order", ["person_id"], name="before")
    ranked = ranked.select("person_id", "probability", (F.col("before") + 1).cast("long").alias("rank"), F.col("label").alias("returned"))
    ranked.write.mode("errorifexists").parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    V.roc_auc(ranked.withColumnRenamed("returned", "label")).write.mode("errorifexists").json(f"{out}/auc")
    return ranked


def first_week_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-week visits, time to the first core action and furthest stage of every user.

    Also measures what they add to the return model; see :func:`compare_journey_features`.
    """
    out = run_dir(spark, "first_week_journeys")
    compare_journey_features(spark, canonical_events(spark, data_dir), out)
    return spark.read.parquet(f"{out}/journeys")


def compare_journey_features(spark: SparkSession, ev: DataFrame, out: str, c: float = LASSO_C, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Write ``out/journeys`` and ``out/auc``: the test AUC of the L1 model without and with them.

    Both models learn from the same users and are tested on the same others. With few users a
    small ``c`` leaves no coefficient, and so an AUC of 0.5. The AUC is null
    where the training users share one label, or the test users do.
    """
    ev.write.mode("errorifexists").parquet(f"{out}/events")
    ev = spark.read.parquet(f"{out}/events")
    J.first_week_journeys(ev, cfg).write.mode("errorifexists").parquet(f"{out}/journeys")
    vocab = FE.vocabulary_list(FE.first_week_vocabulary(ev, cfg.vocabulary_size, cfg))
    FE.encode_features(FE.model_dataset(ev, vocab, cfg), vocab).write.mode("errorifexists").parquet(f"{out}/features")
    usual = spark.read.parquet(f"{out}/features")  # the split and the join both read it
    split = M.stratified_split(usual, cfg.test_fraction, cfg.seed).select("person_id", "split")
    journeys = J.encode_journeys(spark.read.parquet(f"{out}/journeys"), vocab, cfg)
    both = usual.join(split, "person_id").join(journeys, "person_id")
    both.select("person_id", "label", "split", "features", F.concat("features", "journey").alias("extended")).write.parquet(f"{out}/training")
    users = spark.read.parquet(f"{out}/training")
    train, test = (users.where(F.col("split") == part) for part in ("train", "test"))
    learnable = train.select("label").distinct().count() == 2
    aucs = []
    for name, column in (("usual", "features"), ("with_journeys", "extended")):
        auc = None
        if learnable:
            stats = M.scaling_stats(train, column)
            model = M.fit_logistic(M.standardize(train, stats, column), c, "l1")
            auc = V.roc_auc(M.score_model(M.standardize(test, stats, column), model)).first()["auc"]
        aucs.append((name, auc))
    spark.createDataFrame(aucs, "features string, test_auc double").coalesce(1).write.parquet(f"{out}/auc")
    return spark.read.parquet(f"{out}/auc")


def dataset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, vocab, ds = _dataset(spark, data_dir)
    return FE.dataset_audit(ds, FE.window_event_counts(ev), len(FE.feature_columns(vocab)))


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, ds = _dataset(spark, data_dir)
    return FE.feature_distribution(ds)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocab, ds = _dataset(spark, data_dir)
    return FE.encode_features(ds, vocab)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_split(encode_features(spark, data_dir), DEFAULT.test_fraction, DEFAULT.seed)


@dataclass
class Prepared:
    """A written training table (person_id, label, split, features, scaled) and its metadata."""

    path: str
    table: DataFrame
    feature_names: list[str]
    mean: list[float]
    std: list[float]

    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")


def prepare_training(spark: SparkSession, data_dir: str, cfg: AnalysisConfig = DEFAULT, out: str | None = None) -> Prepared:
    """Dataset -> encoded -> split -> scaled with training statistics, written once.

    The written table cuts the lineage back to the raw export, so the many fits of a
    search re-read a small materialised table; the scaling statistics are saved beside it.
    """
    out = out or run_dir(spark, "training")
    vocab = write_model_dataset(spark, data_dir, out, cfg)
    ds = spark.read.parquet(f"{out}/dataset")
    enc = FE.encode_features(ds, vocab)
    split = M.stratified_split(enc, cfg.test_fraction, cfg.seed)
    joined = enc.join(split.select("person_id", "split"), "person_id")
    stats = M.scaling_stats(joined.where(F.col("split") == "train"))
    stats.write.mode("errorifexists").json(f"{out}/scaling")
    stats = spark.read.json(f"{out}/scaling")
    scaled = M.standardize(joined, stats).select("person_id", "label", "split", "features", "scaled")
    scaled.write.mode("errorifexists").parquet(f"{out}/prepared")
    row = stats.first()
    return Prepared(
        path=out,
        table=spark.read.parquet(f"{out}/prepared"),
        feature_names=FE.feature_columns(vocab),
        mean=[float(x) for x in row["mean"]],
        std=[float(x) for x in row["std"]],
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_training(spark, data_dir).table.select("person_id", "split", "scaled")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare_training(spark, data_dir)
    return M.stratified_folds(prep.train().select("person_id", "label"), DEFAULT.folds, DEFAULT.seed)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare_training(spark, data_dir)
    return M.balanced_weights(prep.train().select("person_id", "label"))


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare_training(spark, data_dir)
    train = prep.train()
    folds = M.stratified_folds(train.select("person_id", "label"), DEFAULT.folds, DEFAULT.seed)
    return M.cv_grid_search(train, folds, DEFAULT.c_grid)


def _fit(spark: SparkSession, data_dir: str, penalty: str, c: float):
    prep = prepare_training(spark, data_dir)
    model = M.fit_logistic(prep.train(), c, penalty)
    return prep, model


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    prep, model = _fit(spark, data_dir, "l1", LASSO_C)
    return M.coefficients_frame(model, prep.feature_names)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    prep, model = _fit(spark, data_dir, "l2", RIDGE_C)
    return M.coefficients_frame(model, prep.feature_names).select("feature", "coef")


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users scored by the L1 model at C = 0.01."""
    prep, model = _fit(spark, data_dir, "l1", LASSO_C)
    return M.score_model(prep.test(), model)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.roc_auc(score_users(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.roc_curve(score_users(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.confusion_matrix(score_users(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.classification_report(V.confusion_matrix(score_users(spark, data_dir)))


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.coefficient_table(fit_lasso(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of the L1 (C = 0.01) and L2 (C = 0.001) models and the pick between them."""
    prep = prepare_training(spark, data_dir)
    aucs = []
    for name, penalty, c in (("l1", "l1", LASSO_C), ("l2", "l2", RIDGE_C)):
        model = M.fit_logistic(prep.train(), c, penalty)
        aucs.append((name, V.roc_auc(M.score_model(prep.test(), model)).first()["auc"]))
    return M.select_model(spark.createDataFrame(aucs, "model string, auc double"))


def train_return_model(spark: SparkSession, data_dir: str, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Whole model job: features, split, scaling, search, L1 and L2 fits, test evaluation.

    Written under one run folder: the dataset with its vocabulary and feature order, the
    scaling statistics, both fitted models, the scored test users, the coefficient table,
    the search results, and the confusion matrix with per-class metrics of each model.
    """
    prep = prepare_training(spark, data_dir, cfg)
    out = prep.path
    train, test = prep.train(), prep.test()
    folds = M.stratified_folds(train.select("person_id", "label"), cfg.folds, cfg.seed)
    search = M.cv_grid_search(train, folds, cfg.c_grid)
    search.write.mode("errorifexists").parquet(f"{out}/search")
    search = spark.read.parquet(f"{out}/search")
    chosen = {r["penalty"]: float(r["c"]) for r in search.where("is_best").collect()}
    rows = []
    for name in ("l1", "l2"):
        c = chosen[name]
        model = M.fit_logistic(train, c, name)
        scored = M.score_model(test, model)
        scored.write.mode("errorifexists").parquet(f"{out}/scored/{name}")
        scored = spark.read.parquet(f"{out}/scored/{name}")
        coefs = M.coefficients_frame(model, prep.feature_names)
        coefs.write.mode("errorifexists").parquet(f"{out}/models/{name}")
        M.coefficient_table(coefs).write.mode("errorifexists").parquet(f"{out}/coefficients/{name}")
        cm = V.confusion_matrix(scored)
        cm.write.mode("errorifexists").json(f"{out}/confusion/{name}")
        V.classification_report(cm).write.mode("errorifexists").json(f"{out}/report/{name}")
        rows.append((name, c, V.roc_auc(scored).first()["auc"]))
    aucs = spark.createDataFrame(rows, "model string, c double, auc double")
    picked = M.select_model(aucs.select("model", "auc"), cfg.auc_target)
    result = aucs.join(picked.drop("auc"), "model").select(
        "model", "c", F.col("auc").alias("test_auc"), "is_best", "meets_target"
    )
    result.write.mode("errorifexists").json(f"{out}/result")
    return spark.read.schema(result.schema).json(f"{out}/result")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB over the view ``telemetry``).

VOCAB_CTE = """
, voc AS (SELECT row_number() OVER (ORDER BY n DESC, event ASC) AS rank, event, n,
                 'evt_' || regexp_replace(event, '[ -]', '_', 'g') AS feature
          FROM (SELECT event, count(*) AS n FROM ev GROUP BY event ORDER BY n DESC, event ASC LIMIT 15) t)
"""

EVENT_VOCABULARY_SQL = with_events(VOCAB_CTE + "SELECT CAST(rank AS INTEGER) AS rank, event, n, feature FROM voc")

WINDOW_CTE = f"""
, s AS (SELECT person_id, min(created_at) AS signup_dt FROM ev GROUP BY person_id)
, w AS (
  SELECT ev.*, {EVENT_ZONE_SQL} AS zone,
         CASE WHEN epoch_us(ev.ts) - epoch_us(s.signup_dt) BETWEEN 0 AND 604800000000 THEN 'predictor'
              WHEN epoch_us(ev.ts) - epoch_us(s.signup_dt) > 604800000000 THEN 'outcome' END AS win
  FROM ev JOIN s USING (person_id))
, pmode AS (SELECT person_id, lib AS platform FROM (
    SELECT person_id, lib, row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, lib) rn
    FROM w WHERE win = 'predictor' AND lib IS NOT NULL GROUP BY 1, 2) t WHERE rn = 1)
, omode AS (SELECT person_id, os FROM (
    SELECT person_id, os, row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, os) rn
    FROM w WHERE win = 'predictor' AND os IS NOT NULL GROUP BY 1, 2) t WHERE rn = 1)
, ds AS (
  SELECT a.person_id, a.activated_post7d, a.depth_score_7d, a.total_events_7d, pmode.platform, omode.os
  FROM (SELECT person_id, CAST(max(CASE WHEN win = 'outcome' THEN 1 ELSE 0 END) AS INTEGER) AS activated_post7d,
               count(DISTINCT CASE WHEN win = 'predictor' THEN zone END) AS depth_score_7d,
               count(*) FILTER (WHERE win = 'predictor') AS total_events_7d
        FROM w GROUP BY person_id) a
  LEFT JOIN pmode USING (person_id) LEFT JOIN omode USING (person_id))
"""

MODEL_DATASET_SQL = with_events(WINDOW_CTE + "SELECT * FROM ds")

# The shown columns; those of the vocabulary follow the data.
LEAKAGE_FREE_DATASET_SQL = MODEL_DATASET_SQL

EVENT_RETURN_LIFT_SQL = with_events(VOCAB_CTE + WINDOW_CTE + """
, d AS (SELECT DISTINCT event, person_id FROM w WHERE win = 'predictor')
, t AS (SELECT count(*) AS users, sum(activated_post7d) AS back FROM ds)
, p AS (SELECT event, count(*) AS n, sum(activated_post7d) AS r FROM d JOIN ds USING (person_id) GROUP BY event)
SELECT event, n AS users_with, CAST(r AS BIGINT) AS returned_with, 100.0 * r / n AS rate_with,
       CASE WHEN users > n THEN 100.0 * (back - r) / (users - n) END AS rate_without,
       CASE WHEN back > 0 THEN (r / n) / (back / users) END AS lift, event IN (SELECT event FROM voc) AS in_vocabulary
FROM p, t""")

FIRST_WEEK_JOURNEYS_SQL = with_events(WINDOW_CTE + f"""
, f AS (SELECT w.*, epoch_us(ts) - epoch_us(signup_dt) AS off, event IN {SIGNAL_EVENTS} AS signal
        FROM w JOIN s USING (person_id) WHERE win = 'predictor')
, g AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY person_id ORDER BY ts, uuid)) > 1800000000, true) AS fresh FROM f)
, n AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY person_id ORDER BY ts, uuid) AS visit FROM g)
, v AS (SELECT person_id, visit, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS minutes, coalesce(bool_or(signal), false) AS acted
        FROM n GROUP BY person_id, visit)
, pv AS (SELECT person_id, count(*) AS sessions, avg(minutes) AS minutes, count(*) FILTER (acted) AS acted FROM v GROUP BY person_id)
, pe AS (SELECT person_id, count(DISTINCT CAST(ts AS DATE)) AS days, min(off) FILTER (signal) / 86400000000.0 AS days_to_action FROM f GROUP BY person_id)
, le AS (SELECT person_id, event FROM f QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY ts DESC, uuid DESC) = 1)
SELECT ds.person_id, activated_post7d, coalesce(sessions, 0) AS sessions, coalesce(days, 0) AS active_days, minutes AS mean_session_minutes,
       days_to_action, CAST(CASE WHEN sessions IS NULL THEN 0 WHEN acted = 0 THEN 1 WHEN acted = 1 THEN 2 ELSE 3 END AS INTEGER) AS stage,
       le.event AS last_event
FROM ds LEFT JOIN pv USING (person_id) LEFT JOIN pe USING (person_id) LEFT JOIN le USING (person_id)""")

DATASET_AUDIT_SQL = with_events(VOCAB_CTE + WINDOW_CTE + """
SELECT * FROM (VALUES
  ('users', (SELECT count(*) FROM ds)::DOUBLE),
  ('positives', (SELECT count(*) FROM ds WHERE activated_post7d = 1)::DOUBLE),
  ('negatives', (SELECT count(*) FROM ds WHERE activated_post7d = 0)::DOUBLE),
  ('base_rate', (SELECT avg(activated_post7d) FROM ds)::DOUBLE),
  ('features', (SELECT 8 + count(*) FROM voc)::DOUBLE),
  ('nulls_platform', (SELECT count(*) FROM ds WHERE platform IS NULL)::DOUBLE),
  ('nulls_os', (SELECT count(*) FROM ds WHERE os IS NULL)::DOUBLE),
  ('predictor_events', (SELECT count(*) FROM w WHERE win = 'predictor')::DOUBLE),
  ('outcome_events', (SELECT count(*) FROM w WHERE win = 'outcome')::DOUBLE)) t(metric, value)""")

FEATURE_DISTRIBUTION_SQL = with_events(WINDOW_CTE + """
, long AS (SELECT 'platform' AS feature, platform AS value FROM ds
           UNION ALL SELECT 'os', os FROM ds
           UNION ALL SELECT 'depth_score_7d', CAST(depth_score_7d AS VARCHAR) FROM ds)
, c AS (SELECT feature, value, count(*) AS users,
               row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value ASC NULLS FIRST) AS r
        FROM long GROUP BY 1, 2)
SELECT feature, value, users, 100.0 * users / (SELECT count(*) FROM ds) AS pct
FROM c WHERE feature = 'depth_score_7d' OR r <= 5""")

ENCODE_FEATURES_SQL = with_events(WINDOW_CTE + """
SELECT person_id, activated_post7d AS label,
  coalesce(CAST(lower(trim(platform)) = 'web' AS INTEGER), 0) AS plat_web,
  coalesce(CAST(lower(trim(platform)) = 'posthog-python' AS INTEGER), 0) AS plat_posthog_python,
  coalesce(CAST(trim(os) = 'Windows' AS INTEGER), 0) AS os_windows,
  coalesce(CAST(trim(os) = 'Linux' AS INTEGER), 0) AS os_linux,
  coalesce(CAST(trim(os) = 'Mac OS X' AS INTEGER), 0) AS os_mac_osx,
  coalesce(CAST(trim(os) = 'Android' AS INTEGER), 0) AS os_android
FROM ds""")
