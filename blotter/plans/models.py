"""Learned models over clean incidents.

``weapon_use_model`` fits a distributed logistic regression (Spark ML) on
one-hot incident attributes.  ``age_imputation_model`` fills missing victim
ages with boosted regression trees over six incident attributes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import hour_of_day
from blotter.session import materialize

# Token standing for a missing categorical value.
MISSING = "(missing)"

WEAPON_FEATURES = ["area_id", "hour", "premise_code", "crime_code", "age_band", "victim_sex",
                   "victim_descent"]


def _categorical(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c)


def weapon_use_model(clean: DataFrame, last_train_year: int = 2023, score_year: int = 2024,
                     reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Probability that a weapon was used, trained on earlier years and scored on ``score_year``.

    Returns (case_number, armed, probability) for every scored row.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = clean.select(
        "case_number", F.year("date_occurred").alias("year"),
        (F.col("weapon_code") != 0).alias("armed"),
        hour_of_day("time_occurred").alias("hour"),
        F.floor(F.col("victim_age") / 10).alias("age_band"),
        "area_id", "premise_code", "crime_code", "victim_sex", "victim_descent",
    ).where(F.col("armed").isNotNull())
    feats = rows.select("case_number", "year", "armed", F.col("armed").cast("double").alias("label"),
                        *[_categorical(c) for c in WEAPON_FEATURES])
    # One indexer for all features: their label lists are found in one pass.
    indexer = StringIndexer(inputCols=WEAPON_FEATURES, outputCols=[f"{c}_ix" for c in WEAPON_FEATURES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in WEAPON_FEATURES],
                            outputCols=[f"{c}_oh" for c in WEAPON_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in WEAPON_FEATURES], outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0)
    train = feats.where(F.col("year") <= last_train_year)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(feats.where(F.col("year") == score_year))
    return scored.select("case_number", "armed",
                         vector_to_array("probability")[1].alias("probability"))


# Training rows that one task holds in memory at most.
ROWS_PER_TASK = 1_000_000


def spread_rows(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``count`` rows dealt by ``key`` so that no task holds many more than ``ROWS_PER_TASK``; few rows stay as they are."""
    tasks = math.ceil(count / ROWS_PER_TASK)
    return rows.repartition(tasks, key) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


AGE_FEATURES = ["crime_code", "area_id", "premise_code", "victim_sex", "victim_descent", "hour"]


def age_imputation_model(clean_unfilled: DataFrame, holdout_mod: int = 10, trees: int = 10,
                         depth: int = 5) -> DataFrame:
    """Predicted ages for held-out known ages and for missing ages.

    Known ages of rows with case_number % ``holdout_mod`` == 0 are held out; the
    other known ages train ``trees`` boosted trees on all of ``AGE_FEATURES``, a
    missing value being a category of its own.  Predictions are rounded into
    1..120; without any age to learn from they are null.
    """
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    known = F.col("victim_age").isNotNull()
    held = known & (F.col("case_number") % holdout_mod == 0)
    rows = materialize(clean_unfilled.withColumn("hour", hour_of_day("time_occurred")).select(
        "case_number", held.alias("held_out"), F.col("victim_age").cast("int").alias("true_age"),
        *[_categorical(c) for c in AGE_FEATURES]), "age_rows")
    train = rows.where(~F.col("held_out") & F.col("true_age").isNotNull())
    targets = rows.where(F.col("held_out") | F.col("true_age").isNull())
    result = ["case_number", "held_out", "true_age"]
    known_rows = train.count()
    if not known_rows:
        return targets.select(*result, F.lit(None).cast("int").alias("predicted_age"))

    indexer = StringIndexer(inputCols=AGE_FEATURES, outputCols=[f"{c}_ix" for c in AGE_FEATURES],
                            handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in AGE_FEATURES], outputCol="features")
    # Written rows are small, but learning keeps them in memory in a longer form.
    train = spread_rows(train, "case_number", known_rows)
    categories = max(map(len, indexer.labelsArray)) + 1  # one more for values not seen in training
    model = GBTRegressor(labelCol="true_age", maxIter=trees, maxDepth=depth, maxBins=max(32, categories), seed=0).fit(
        assembler.transform(indexer.transform(train)))
    scored = model.transform(assembler.transform(indexer.transform(targets)))
    predicted = F.least(F.greatest(F.round("prediction"), F.lit(1)), F.lit(120)).cast("int")
    return scored.select(*result, predicted.alias("predicted_age"))


def mode_baseline_error(clean_unfilled: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Mean absolute error on held-out ages of the training rows' per-code mode (ties smallest)."""
    known = F.col("victim_age").isNotNull()
    held = known & (F.col("case_number") % holdout_mod == 0)
    train = clean_unfilled.where(known & ~held)
    counts = train.groupBy("crime_code", "victim_age").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy("crime_code").agg(
        F.min(F.struct((-F.col("_n")).alias("a"), F.col("victim_age").alias("v")))["v"].alias("_mode"))
    rows = clean_unfilled.where(held).join(modes, "crime_code", "left")
    return rows.agg(F.avg(F.abs(F.col("victim_age") - F.col("_mode"))).alias("mae"))
