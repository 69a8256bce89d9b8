"""Model preparation on the feature table: exact seeded selections, encoding, metrics.

Selections (holdout split, fixed-size sample) give every row a seeded 64-bit
hash of its values and keep the rows with the k smallest hashes. The k-th
smallest hash is found by narrowing 16-bit digit ranges: each step is one
grouped count of at most 65,536 buckets, so only counts reach the driver and
no task sorts the table. Identical rows share a hash; ties at the boundary are
broken by a per-row id, which is itself narrowed the same way. Because tied
rows are identical, the selected bag does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.gold import FEATURE_COLUMNS
from contrail.session import fresh_dir

CATEGORICAL = ["Airline", "Origin", "Dest"]
NUMERIC_INPUTS = ["month", "day_of_week", "hour", "season", "DepDelay"]
INPUT_NAMES = [*CATEGORICAL, *NUMERIC_INPUTS]
CODE_SUFFIX = "_code"
UNSEEN_CODE = -1.0

SPLIT_SEED = 42
TEST_SHARE = 0.2
SAMPLE_SIZE = 100_000

_DIGITS = (48, 32, 16, 0)


def row_hash(columns: list[str], seed: int, salt: str) -> Column:
    """A seeded 64-bit hash of the row's values; equal rows hash equally."""
    return F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(c) for c in columns])


def _digit(c: Column, shift: int) -> Column:
    shifted = F.shiftright(c, shift)
    return shifted if shift == 48 else shifted.bitwiseAND(0xFFFF)


def kth_smallest(df: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The k-th smallest value (1-based, repeats counted) of a bigint column.

    Returns ``(value, r)``: ``r`` of the rows equal to ``value`` are needed to
    make up k together with all rows below it. Four grouped counts over the
    narrowing range; requires ``1 <= k <= count``.
    """
    c = F.col(column)
    cond = F.lit(True)
    remaining = k
    value = 0
    for shift in _DIGITS:
        counts = (df.filter(cond).groupBy(_digit(c, shift).alias("d"))
                  .agg(F.count(F.lit(1)).alias("n")).orderBy("d").collect())
        below = 0
        for row in counts:
            if below + row.n >= remaining:
                chosen = row.d
                break
            below += row.n
        else:
            raise ValueError(f"k={k} exceeds the row count")
        remaining -= below
        value += chosen << shift
        cond = cond & (_digit(c, shift) == chosen)
    return value, remaining


def flag_smallest(df: DataFrame, key: Column, k: int, flag: str) -> DataFrame:
    """``df`` with boolean ``flag`` true on exactly k rows: those with the smallest keys.

    The rows are stored in the shared folder first, so the per-row ids used for
    ties cannot change between the counts and the flags.
    """
    folder = fresh_dir(df.sparkSession, "flagged")
    df.withColumn("__key", key).withColumn("__id", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = df.sparkSession.read.parquet(folder)
    if k <= 0:
        return keyed.withColumn(flag, F.lit(False)).drop("__key", "__id")
    bound, take = kth_smallest(keyed, "__key", k)
    ties = keyed.filter(F.col("__key") == bound)
    last_id, _ = kth_smallest(ties, "__id", take)
    chosen = (F.col("__key") < bound) | ((F.col("__key") == bound) & (F.col("__id") <= last_id))
    return keyed.withColumn(flag, chosen).drop("__key", "__id")


def holdout_split(features: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED,
                  n: int | None = None) -> DataFrame:
    """Feature rows with ``is_test`` true on exactly ceil(share * n) of them."""
    n = features.count() if n is None else n
    k = math.ceil(share * n - 1e-9)
    return flag_smallest(features, row_hash(FEATURE_COLUMNS, seed, "holdout"), k, "is_test")


def sample_rows(features: DataFrame, size: int = SAMPLE_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly min(size, n) rows, each row equally likely, the same for a seed on any layout."""
    n = features.count()
    if size >= n:
        return features
    flagged = flag_smallest(features, row_hash(features.columns, seed, "sample"), size, "__pick")
    return flagged.filter("__pick").drop("__pick")


# ---------------------------------------------------------------- encoding

def fit_encoder(features: DataFrame, numeric_inputs: list[str] = NUMERIC_INPUTS) -> PipelineModel:
    """Fit ordinal codes on all rows; returns the indexer, -1 mapping and assembler as one model.

    StringIndexer sorts labels ascending and gives unseen values the code k;
    the SQL step turns k into -1 and, as a plain expression, drops the
    categorical marker so forests treat codes as ordered numbers.
    """
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__idx" for c in CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(features)
    sizes = [len(labels) for labels in indexer.labelsArray]
    mapped = ", ".join(
        f"CASE WHEN `{c}__idx` >= {k} THEN {UNSEEN_CODE} ELSE `{c}__idx` END AS `{c}{CODE_SUFFIX}`"
        for c, k in zip(CATEGORICAL, sizes))
    unseen = SQLTransformer(statement=f"SELECT *, {mapped} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}{CODE_SUFFIX}" for c in CATEGORICAL] + numeric_inputs,
                                outputCol="features")
    return PipelineModel(stages=[indexer, unseen, assembler])


def category_codes(encoder: PipelineModel) -> list[tuple[str, str, float]]:
    """(column, value, code) for every fitted value."""
    indexer = encoder.stages[0]
    return [(c, v, float(i)) for c, labels in zip(CATEGORICAL, indexer.labelsArray)
            for i, v in enumerate(labels)]


def encoded(encoder: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows with their ``features`` vector; helper columns are dropped."""
    out = encoder.transform(df)
    helpers = [f"{c}__idx" for c in CATEGORICAL] + [f"{c}{CODE_SUFFIX}" for c in CATEGORICAL]
    return out.drop(*helpers)


# ---------------------------------------------------------------- metrics

def regression_metrics(scored: DataFrame, label: str = "ArrDelay",
                       prediction: str = "prediction") -> dict[str, float]:
    err = F.col(label) - F.col(prediction)
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                     F.avg(F.abs(err)).alias("mae")).first()
    return {"n": row.n, "rmse": row.rmse, "mae": row.mae}


def classification_counts(scored: DataFrame, label: str = "is_delayed",
                          prediction: str = "prediction") -> dict[str, float]:
    """tp, fp, fn, tn, accuracy and class-1 F1 (0 when undefined) from one aggregate."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    row = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                     F.count_if((y == 0) & (p == 1)).alias("fp"),
                     F.count_if((y == 1) & (p == 0)).alias("fn"),
                     F.count_if((y == 0) & (p == 0)).alias("tn")).first()
    tp, fp, fn, tn = row.tp, row.fp, row.fn, row.tn
    n = tp + fp + fn + tn
    denom = 2 * tp + fp + fn
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn,
            "accuracy": (tp + tn) / n if n else 0.0,
            "f1": 2 * tp / denom if denom else 0.0}


SCORE_CUTS = 200


def ranking_quality(scored: DataFrame, label: str, score: str) -> float | None:
    """The chance that a row of label 1 scores above one of label 0, ties counting half (AUC).

    Rows are counted per distinct score, and scores are ranked within ranges of about as many rows
    each, so no task sorts them all. None unless both labels occur.
    """
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    cuts = sorted(set(scored.approxQuantile(score, [i / SCORE_CUTS for i in range(1, SCORE_CUTS)], 1 / SCORE_CUTS / 2)))
    ranged = counts.withColumn("part", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("score"))) if cuts else F.lit(0))
    lower = Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("zeros").over(lower), F.lit(0)) + F.col("zeros") / 2
    parts = (ranged.withColumn("won", F.col("ones") * beaten).groupBy("part")
             .agg(F.sum("won").alias("won"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).orderBy("part").collect())
    won = ones = zeros = 0.0
    for part in parts:  # one row per range
        won, ones, zeros = won + part.won + part.ones * zeros, ones + part.ones, zeros + part.zeros
    return won / (ones * zeros) if ones and zeros else None


def baseline_regression(features: DataFrame) -> DataFrame:
    """RMSE and MAE of predicting ArrDelay as DepDelay, as one row."""
    err = F.col("ArrDelay") - F.col("DepDelay")
    return features.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                        F.avg(F.abs(err)).alias("mae"))


def baseline_classification(features: DataFrame, threshold: float = 15) -> DataFrame:
    """Outcome counts, accuracy and F1 of predicting a delay when DepDelay exceeds 15."""
    y = F.col("is_delayed")
    p = (F.col("DepDelay") > threshold).cast("int")
    counts = features.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                          F.count_if((y == 0) & (p == 1)).alias("fp"),
                          F.count_if((y == 1) & (p == 0)).alias("fn"),
                          F.count_if((y == 0) & (p == 0)).alias("tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.select(
        *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
        ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
        F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)).alias("f1"))
