"""Boosted-tree contrail model on Spark ML.

The saved artifact is one ``PipelineModel``: a string indexer holding the
vocabulary (labels in code order), a SQL step that turns indices into plain
ordered numbers (so the trees treat codes as ordered values, not as
categorical splits limited by ``maxBins``), a vector assembler fixing the
feature order, and the boosted trees.  Scoring is ``transform``: it runs in
the executors with no shuffle, and the prediction is a column of its row.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.functions.hashing import hash_bucket, unit_hash
from trailcast.operators.features import CATEGORY_COLUMNS, FEATURES, LABEL, PREDICTION

SPLIT_SEED = 42
TEST_SHARE = 0.2
FOLD_SEED = 7
VECTOR = "features_vector"


@dataclass
class BoostedTreeSettings:
    """Settings of the 50-tree model (squared error, seed 42).

    The label is heavy-tailed and mostly noise around a seasonal and
    time-of-day signal, so the trees are regularised: a small step, at least
    100 rows per leaf, and four fifths of the rows for each tree.  Without these, trees chase
    the few huge values and predict worse than the mean.

    Each row walks from the root to its node: at this depth that is faster
    than keeping the node of every row from level to level.
    """
    max_iter: int = 50
    max_depth: int = 5
    step_size: float = 0.02
    max_bins: int = 64
    min_instances_per_node: int = 100
    subsampling_rate: float = 0.8
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def key(self) -> str:
        """Short fingerprint of the settings, part of the saved model's path."""
        return hashlib.sha1(repr(self).encode()).hexdigest()[:8]

    def estimator(self, features_col: str = VECTOR, label_col: str = LABEL,
                  prediction_col: str = PREDICTION) -> GBTRegressor:
        return GBTRegressor(featuresCol=features_col, labelCol=label_col, predictionCol=prediction_col,
                            maxIter=self.max_iter, maxDepth=self.max_depth, stepSize=self.step_size,
                            maxBins=self.max_bins, minInstancesPerNode=self.min_instances_per_node,
                            subsamplingRate=self.subsampling_rate, lossType="squared", seed=self.seed,
                            checkpointInterval=10, **self.extra)


def split_train_test(features: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test``: a seeded hash of the row's values below ``test_share``.

    The side depends only on the values and the seed, so reruns,
    repartitioning and row order never move a row, and identical rows share
    a side.
    """
    cols = [*FEATURES, LABEL]
    return features.withColumn("is_test", unit_hash(cols, seed) < F.lit(test_share))


def assign_folds(features: DataFrame, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold`` 0..k-1 from a hash with its own seed, independent of the split."""
    return features.withColumn("fold", hash_bucket([*FEATURES, LABEL], seed, k))


def code_column(c: str) -> str:
    return f"{c}_code"


def feature_order() -> list[str]:
    """Model input columns in the fixed feature order (categories as codes)."""
    return [code_column(c) if c in CATEGORY_COLUMNS else c for c in FEATURES]


def preparation_stages(labels: list[list[str]]) -> list:
    """Indexer, code cast and assembler for a vocabulary given as label lists."""
    indexer = StringIndexerModel.from_arrays_of_labels(
        labels, inputCols=CATEGORY_COLUMNS, outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
        handleInvalid="skip")
    casts = ", ".join(f"{c}_index + 0 AS {code_column(c)}" for c in CATEGORY_COLUMNS)
    to_codes = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    assembler = VectorAssembler(inputCols=feature_order(), outputCol=VECTOR)
    return [indexer, to_codes, assembler]


def fit_model(train: DataFrame, labels: list[list[str]], estimator) -> PipelineModel:
    """Fit ``estimator`` on the prepared training rows; return the whole pipeline.

    The vectors are kept on disk: they are read a few times before the first
    tree, and memory is left to the binned rows that every tree passes over.
    """
    prep = PipelineModel(stages=preparation_stages(labels))
    prepared = prep.transform(train).select(VECTOR, LABEL).persist(StorageLevel.DISK_ONLY)
    try:
        fitted = estimator.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[*prep.stages, fitted])


def predict(model: PipelineModel, rows: DataFrame, prediction_col: str = PREDICTION) -> DataFrame:
    """Rows with their prediction; the input's own columns are kept as they are."""
    scored = model.transform(rows)
    pred = model.stages[-1].getOrDefault("predictionCol")
    return scored.select(*rows.columns, F.col(pred).alias(prediction_col))


def load_model(location: str) -> PipelineModel:
    """A model saved earlier; it must have kept its vocabulary and the order of its features."""
    model = PipelineModel.load(location)
    kinds = {type(s): s for s in model.stages}
    indexer, assembler = kinds.get(StringIndexerModel), kinds.get(VectorAssembler)
    if indexer is None or indexer.getInputCols() != CATEGORY_COLUMNS or not all(map(len, indexer.labelsArray)):
        raise ValueError(f"the model at {location} has no vocabulary for {', '.join(CATEGORY_COLUMNS)}")
    if assembler is None or assembler.getInputCols() != feature_order():
        raise ValueError(f"the model at {location} doesn't have the feature order {', '.join(feature_order())}")
    return model


def boosted_trees(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


def tree_summary(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree: its number of leaves and its weight in the ensemble."""
    gbt = boosted_trees(model)
    rows = [(i + 1, (t.numNodes + 1) // 2, float(w))
            for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, "tree int, num_leaves int, weight double")


def validation_curve(spark: SparkSession, model: PipelineModel, test: DataFrame) -> DataFrame:
    """Hold-out RMSE using the first r trees, for every round r."""
    prep = PipelineModel(stages=model.stages[:-1])
    prepared = prep.transform(test).select(VECTOR, LABEL)
    losses = boosted_trees(model).evaluateEachIteration(prepared, "squared")
    rows = [(i + 1, float(mse) ** 0.5) for i, mse in enumerate(losses)]
    return spark.createDataFrame(rows, "round int, rmse double")


def node_table(spark: SparkSession, model_path: str, model: PipelineModel) -> DataFrame:
    """The saved trees' node records (one row per node) read back with Spark."""
    idx = len(model.stages) - 1
    stage_path = f"{model_path}/stages/{idx}_{model.stages[-1].uid}/data"
    return spark.read.parquet(stage_path)


def feature_importance(spark: SparkSession, model_path: str, model: PipelineModel, top: int = 20) -> DataFrame:
    """Mean loss reduction per split of each feature, ranked, top ``top``.

    A node's gain is its impurity decrease per instance; times the node's
    instance count it is the squared-error loss reduction of the split.  Trees
    after the first are fitted to twice the residual, so their gains are four
    times too large and are scaled back.
    """
    nodes = node_table(spark, model_path, model)
    n = nodes.select("treeID", F.col("nodeData.*"))
    splits = n.where(F.col("leftChild") >= 0)
    names = F.element_at(F.array(*[F.lit(c) for c in FEATURES]), F.col("split.featureIndex") + 1)
    per = (splits.groupBy(names.alias("feature"))
           .agg(F.count(F.lit(1)).alias("splits"),
                F.avg(F.col("gain") * F.col("rawCount") / F.when(F.col("treeID") > 0, 4).otherwise(1)).alias("gain")))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("gain"), F.asc("feature"))).cast("int"))
    return ranked.where(F.col("rank") <= top)
