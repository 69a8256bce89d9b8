"""Training jobs: random forests for arrival delay, recorded with the data version they used.

Each run reads one version of the gold feature table, fits the category codes
on all its rows, flags an exact seeded 20 percent holdout, fits an MLlib
forest on the rest, scores the holdout and saves codes and forest together as
one ``PipelineModel``. A run record (parameters, metrics, feature-table
version, model path) is appended to the lake's run table, so any run can be
repeated from the version it names.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import gold, modeling, shuffled_inputs, silver
from contrail.plans import silver_jobs, stages
from contrail.plans.reports import DELAY_FEATURES_SQL
from contrail.sources import lake as lk
from contrail.sources import tables

EXPERIMENT = "Flight_Delay_Prediction"
REGRESSION = "RandomForest_Regression"
CLASSIFICATION = "RandomForest_Classification"

NUM_TREES = 50
MAX_DEPTH = 10
FOREST_SEED = 42
# Codes are ordered numbers, so finer bins let splits separate more airports.
MAX_BINS = 128
# Features tried per split: all eight for regression, floor(sqrt(8)) for classification.
SUBSET_STRATEGY = {REGRESSION: "all", CLASSIFICATION: "2"}
LABEL = {REGRESSION: "ArrDelay", CLASSIFICATION: "is_delayed"}

RUNS_SCHEMA = ("experiment string, run_name string, run_id string, gold_table_version bigint, "
               "params map<string,string>, metrics map<string,double>, model_path string, "
               "started_at timestamp")


@dataclass
class Prepared:
    """Feature rows of one version with their vectors, holdout flags and fitted codes."""

    encoder: PipelineModel
    rows: DataFrame
    version: int
    n: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))


@dataclass
class Run:
    name: str
    run_id: str
    version: int
    model: PipelineModel
    model_path: str
    metrics: dict
    n_train: int
    n_test: int
    extra: dict


# A forest draws its samples per partition, so partitions may depend on the rows alone. Each of them
# sends statistics of every open node in every pass, so more than enough for the cores only adds shuffle.
PARTITION_ROWS, LEAST_PARTITIONS, MOST_PARTITIONS = 50_000, 16, 48


def spread(df: DataFrame, n: int) -> DataFrame:
    """``n`` rows dealt out and ordered by their values, alike on every cluster.

    The same rows then give the same forest whatever the number of cores and files.
    """
    plain = [name for name, kind in df.dtypes if kind != "vector"]
    parts = min(max(LEAST_PARTITIONS, -(-n // PARTITION_ROWS)), MOST_PARTITIONS)
    return df.repartition(parts, F.xxhash64(*plain)).sortWithinPartitions(*plain)


def prepare(features: DataFrame, version: int) -> Prepared:
    """Codes fitted on all rows, then the exact seeded holdout, then the input vectors.

    The prepared rows are kept (memory, spilling to disk) because both
    forests, their scoring and the holdout counts read them.
    """
    n = features.count()
    encoder = modeling.fit_encoder(features)
    split = modeling.holdout_split(features, n=n)
    rows = spread(modeling.encoded(encoder, split), n).persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(encoder, rows, version, n)


# Node statistics gathered per pass; more lets a pass split more nodes of the 50 trees.
MAX_MEMORY_MB = 512


def forest(task: str):
    """A forest of the fixed parameters.

    Each pass walks the trees anew: keeping a node id per row and tree takes more room than the rows.
    """
    common = dict(featuresCol="features", labelCol=LABEL[task], numTrees=NUM_TREES,
                  maxDepth=MAX_DEPTH, seed=FOREST_SEED, maxBins=MAX_BINS,
                  featureSubsetStrategy=SUBSET_STRATEGY[task], maxMemoryInMB=MAX_MEMORY_MB)
    if task == REGRESSION:
        return RandomForestRegressor(**common)
    return RandomForestClassifier(**common)


def _models_dir(lake: lk.Lake) -> str:
    return f"{lake.root}/ml/models"


def fit(lake: lk.Lake, prepared: Prepared, task: str) -> Run:
    """Fit one forest on the training rows, score the holdout and save the whole model."""
    train = prepared.train.withColumn("is_delayed", F.col("is_delayed").cast("double")) \
        if task == CLASSIFICATION else prepared.train
    fitted = forest(task).fit(train)
    model = PipelineModel(stages=[*prepared.encoder.stages, fitted])
    scored = fitted.transform(prepared.test)
    counts = prepared.rows.agg(F.count_if("is_test").alias("t"), F.count(F.lit(1)).alias("n")).first()
    n_test, n_train = counts.t, counts.n - counts.t
    if task == REGRESSION:
        m = modeling.regression_metrics(scored)
        train_mean = prepared.train.agg(F.avg("ArrDelay")).first()[0]
        base = prepared.test.agg(F.sqrt(F.avg((F.col("ArrDelay") - F.lit(train_mean)) ** 2))).first()[0]
        metrics = {"rmse": m["rmse"], "mae": m["mae"]}
        extra = {"baseline_rmse": base}
    else:
        m = modeling.classification_counts(scored)
        positives = m["tp"] + m["fn"]
        majority = max(positives, n_test - positives) / n_test if n_test else 0.0
        metrics = {"accuracy": m["accuracy"], "f1_score": m["f1"]}
        extra = {"majority_share": majority}
    run_id = uuid.uuid4().hex
    path = f"{_models_dir(lake)}/{run_id}"
    model.write().save(path)
    return Run(task, run_id, prepared.version, model, path, metrics, n_train, n_test, extra)


def record(lake: lk.Lake, runs: list[Run]) -> None:
    """Append one record per run to the lake's run table."""
    spark = lake.spark
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(EXPERIMENT, r.name, r.run_id, r.version,
             {"n_estimators": str(NUM_TREES), "max_depth": str(MAX_DEPTH)},
             {k: float(v) for k, v in r.metrics.items()}, r.model_path, now) for r in runs]
    spark.createDataFrame(rows, RUNS_SCHEMA).write.mode("append").parquet(f"{lake.root}/{lk.RUNS}")


def read_runs(lake: lk.Lake) -> DataFrame:
    return lake.spark.read.parquet(f"{lake.root}/{lk.RUNS}")


def train(lake: lk.Lake, tasks: list[str], version: int | None = None) -> list[Run]:
    """Train the given forests on one feature-table version (latest by default) and record them."""
    features, v = stages.read_features(lake, version)
    prepared = prepare(features, v)
    try:
        runs = [fit(lake, prepared, t) for t in tasks]
    finally:
        prepared.rows.unpersist()
    record(lake, runs)
    return runs


def _lake_with_features(spark: SparkSession, data_dir: str) -> lk.Lake:
    lake = stages.new_lake(spark)
    bronze = tables.flight_records(spark, data_dir)
    lake.table(lk.GOLD_FEATURES).write(gold.delay_features(silver.clean_flights(bronze)))
    return lake


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.delay_features(silver.clean_flights(tables.flight_records(spark, data_dir)))


# -------------------------------------------------------------------- jobs

def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train(_lake_with_features(spark, data_dir), [REGRESSION])[0]
    return spark.createDataFrame(
        [(run.name, run.n_train, run.n_test, run.metrics["rmse"], run.metrics["mae"],
          run.extra["baseline_rmse"])],
        "model string, n_train bigint, n_test bigint, rmse double, mae double, baseline_rmse double")


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train(_lake_with_features(spark, data_dir), [CLASSIFICATION])[0]
    return spark.createDataFrame(
        [(run.name, run.n_train, run.n_test, run.metrics["accuracy"], run.metrics["f1_score"],
          run.extra["majority_share"])],
        "model string, n_train bigint, n_test bigint, accuracy double, f1 double, "
        "majority_share double")


def record_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake_with_features(spark, data_dir)
    train(lake, [REGRESSION, CLASSIFICATION])
    return read_runs(lake).drop("started_at")


def importance_table(spark: SparkSession, run: Run) -> DataFrame:
    weights = run.model.stages[-1].featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(modeling.INPUT_NAMES, weights)]
    return spark.createDataFrame(rows, "Feature string, Importance double") \
        .orderBy("Importance", "Feature")


def feature_importance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_table(spark, train(_lake_with_features(spark, data_dir), [REGRESSION])[0])


def feature_importance_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_table(spark, train(_lake_with_features(spark, data_dir), [CLASSIFICATION])[0])


def permutation_losses(test: DataFrame, regressor: PipelineModel, classifier: PipelineModel) -> DataFrame:
    """How much worse both models get on ``test`` when the values of one input are dealt out anew.

    One row per input: the rise of the regressor's root mean squared error and the drop of the
    classifier's accuracy.
    """
    spark = test.sparkSession
    rows = shuffled_inputs.randomly_numbered(test.select(*gold.FEATURE_COLUMNS), gold.FEATURE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        versions = [rows.withColumn("Feature", F.lit(""))]
        versions += [shuffled_inputs.dealt_anew(rows, name, n).withColumn("Feature", F.lit(name)) for name in modeling.INPUT_NAMES]
        changed = functools.reduce(DataFrame.unionByName, versions)
        delays = regressor.transform(changed).select("Feature", *gold.FEATURE_COLUMNS, F.col("prediction").alias("delay"))
        scored = classifier.transform(delays)
        losses = {r.Feature: r for r in scored.groupBy("Feature").agg(
            F.sqrt(F.avg((F.col("delay") - F.col("ArrDelay")) ** 2)).alias("rmse"),
            F.avg((F.col("prediction") == F.col("is_delayed")).cast("double")).alias("accuracy")).collect()}
    finally:
        rows.unpersist()
    return spark.createDataFrame([(name, losses[name].rmse - losses[""].rmse, losses[""].accuracy - losses[name].accuracy)
                                  for name in modeling.INPUT_NAMES if losses], "Feature string, rmse_rise double, accuracy_drop double")


def load_models(lake: lk.Lake) -> tuple[PipelineModel, PipelineModel]:
    """The regressor and classifier of the last recorded runs, read from where these saved them."""
    runs = read_runs(lake).groupBy("run_name").agg(F.max_by("model_path", "started_at").alias("path")).collect()
    paths = {r.run_name: r.path for r in runs}
    return PipelineModel.load(paths[REGRESSION]), PipelineModel.load(paths[CLASSIFICATION])


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model input really adds to the forecasts on the holdout, by the saved models."""
    lake = _lake_with_features(spark, data_dir)
    train(lake, [REGRESSION, CLASSIFICATION])
    holdout = modeling.holdout_split(stages.read_features(lake)[0]).filter("is_test")
    return permutation_losses(holdout, *load_models(lake))


def score(features: DataFrame, regressor: PipelineModel, classifier: PipelineModel) -> DataFrame:
    """Both predictions for raw feature rows; unseen categories are coded -1 and still scored."""
    reg = regressor.transform(features).select(*gold.FEATURE_COLUMNS,
                                               F.col("prediction").alias("pred_arr_delay"))
    return classifier.transform(reg).select(*gold.FEATURE_COLUMNS, "pred_arr_delay",
                                            F.col("prediction").cast("int").alias("pred_delayed"))


def score_flights_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature rows scored by the two models read back from where their runs saved them."""
    lake = _lake_with_features(spark, data_dir)
    train(lake, [REGRESSION, CLASSIFICATION])
    paths = {r.run_name: r.model_path for r in read_runs(lake).select("run_name", "model_path").collect()}
    regressor = PipelineModel.load(paths[REGRESSION])
    classifier = PipelineModel.load(paths[CLASSIFICATION])
    features, _ = stages.read_features(lake)
    return score(features, regressor, classifier)


def train_on_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forests retrained on version 0 of a two-version feature table."""
    table = silver_jobs._two_feature_versions(spark, data_dir)
    lake = lk.Lake(spark, table.path.rsplit("/" + lk.GOLD_FEATURES, 1)[0])
    runs = train(lake, [REGRESSION, CLASSIFICATION], version=0)
    n = stages.read_features(lake, 0)[0].count()
    return spark.createDataFrame(
        [(r.name, r.version, n, {k: float(v) for k, v in r.metrics.items()}) for r in runs],
        "run_name string, gold_table_version bigint, n_rows bigint, metrics map<string,double>")


def sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.sample_rows(_features(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    encoder = modeling.fit_encoder(_features(spark, data_dir))
    return spark.createDataFrame(modeling.category_codes(encoder),
                                 "column_name string, value string, code double")


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    rows = modeling.encoded(modeling.fit_encoder(features), features)
    return rows.select(vector_to_array("features").alias("features"), "ArrDelay", "is_delayed")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.holdout_split(_features(spark, data_dir))


def regression_metrics_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.baseline_regression(_features(spark, data_dir))


def classification_metrics_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.baseline_classification(_features(spark, data_dir))


# ------------------------------------------------------------ DuckDB statements

REGRESSION_METRICS_BASELINE_SQL = f"""
SELECT count(*) AS n, sqrt(avg((ArrDelay - DepDelay) ^ 2)) AS rmse, avg(abs(ArrDelay - DepDelay)) AS mae
FROM ({DELAY_FEATURES_SQL})
"""

CLASSIFICATION_METRICS_BASELINE_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE is_delayed = 1 AND DepDelay > 15) AS tp,
         count(*) FILTER (WHERE is_delayed = 0 AND DepDelay > 15) AS fp,
         count(*) FILTER (WHERE is_delayed = 1 AND NOT DepDelay > 15) AS fn,
         count(*) FILTER (WHERE is_delayed = 0 AND NOT DepDelay > 15) AS tn
  FROM ({DELAY_FEATURES_SQL})
)
SELECT tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
"""

ENCODE_CATEGORIES_SQL = f"""
WITH f AS ({DELAY_FEATURES_SQL}),
v AS (SELECT DISTINCT 'Airline' AS column_name, Airline AS value FROM f
      UNION ALL SELECT DISTINCT 'Origin', Origin FROM f
      UNION ALL SELECT DISTINCT 'Dest', Dest FROM f)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS DOUBLE) AS code
FROM v
"""
