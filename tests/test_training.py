"""Model preparation and training jobs: exact splits, codes, metrics and saved models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import modeling
from contrail.plans import training as T
from tests.oracle import assert_same_bag, duck

CASES = [
    (T.regression_metrics_baseline, T.REGRESSION_METRICS_BASELINE_SQL),
    (T.classification_metrics_baseline, T.CLASSIFICATION_METRICS_BASELINE_SQL),
    (T.encode_categories, T.ENCODE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_prep_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_bag(job(spark, data_dir), duck(data_dir), sql)


def _bag(rows):
    return sorted(map(tuple, rows), key=str)


def test_kth_smallest_matches_sorting(spark):
    values = [5, -3, 7, 7, 7, 2**40, -(2**50), 0, 0, 9]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    ordered = sorted(values)
    for k in range(1, len(values) + 1):
        value, take = modeling.kth_smallest(df, "v", k)
        assert value == ordered[k - 1]
        assert take == k - ordered.index(value)


def test_holdout_is_exact_and_independent_of_partitioning(spark, odd_dir):
    features = T._features(spark, odd_dir)
    n = features.count()
    a = modeling.holdout_split(features)
    b = modeling.holdout_split(features.repartition(7))
    assert a.filter("is_test").count() == math.ceil(0.2 * n)
    assert a.count() == n
    assert _bag(a.collect()) == _bag(b.collect())


def test_sample_is_a_sub_bag_of_the_right_size(spark, small_dir):
    features = T._features(spark, small_dir)
    drawn = modeling.sample_rows(features, size=500, seed=42)
    again = modeling.sample_rows(features.repartition(5), size=500, seed=42)
    assert drawn.count() == 500
    assert _bag(drawn.collect()) == _bag(again.collect())
    left = drawn.groupBy(*features.columns).count().withColumnRenamed("count", "k")
    full = features.groupBy(*features.columns).count()
    over = left.join(full, features.columns, "left").filter(
        F.col("count").isNull() | (F.col("k") > F.col("count")))
    assert over.count() == 0


def test_unseen_categories_code_minus_one(spark, small_dir):
    features = T._features(spark, small_dir)
    encoder = modeling.fit_encoder(features)
    row = features.limit(1).withColumn("Origin", F.lit("zzz unseen"))
    vec = modeling.encoded(encoder, row).first().features
    assert vec[1] == -1.0


def test_forests_pass_their_bounds_and_saved_models_score_alike(spark, small_dir):
    runs = T.record_training_runs(spark, small_dir).collect()
    by_name = {r.run_name: r for r in runs}
    assert set(by_name) == {T.REGRESSION, T.CLASSIFICATION}
    assert len({r.run_id for r in runs}) == 2
    assert all(r.gold_table_version == 0 for r in runs)
    reg = T.train_delay_regressor(spark, small_dir).first()
    assert reg.rmse < reg.baseline_rmse / 2 and reg.mae < reg.rmse
    assert math.isclose(reg.rmse, by_name[T.REGRESSION].metrics["rmse"], rel_tol=1e-9)
    cls = T.train_delay_classifier(spark, small_dir).first()
    assert cls.accuracy > max(0.85, cls.majority_share) and cls.f1 > 0.7
    imp = T.feature_importance_regression(spark, small_dir).collect()
    assert imp[-1].Feature == "DepDelay"
    assert abs(sum(r.Importance for r in imp) - 1) < 1e-6
    scored = T.score_flights_with_saved_models(spark, small_dir)
    assert scored.count() == T._features(spark, small_dir).count()


def test_forests_get_no_more_partitions_for_ever_more_rows(spark):
    rows = spark.range(100).toDF("DepDelay")
    assert T.spread(rows, 1_000).rdd.getNumPartitions() == T.LEAST_PARTITIONS
    assert T.spread(rows, 100_000_000).rdd.getNumPartitions() == T.MOST_PARTITIONS
