"""Training-side jobs: clean labelled table, vocabulary, split, boosted trees.

The prepared training table (complete feature rows with their split side
and cross-validation fold), the vocabulary and the saved model are written
once for each version of the training table and reused by every job that
needs them.  New flights, aircraft or airports neither retrain nor move a model.
"""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailcast.operators import features as ft
from trailcast.operators import metrics as mt
from trailcast.operators import model as md
from trailcast.operators import vocabulary as vc
from trailcast.plans.context import JobContext, context
from trailcast.plans.flights import enriched_rows
from trailcast.sources.sinks import is_complete, write_table

_LOCK = threading.Lock()
_MODELS: dict[str, PipelineModel] = {}


# ---- building blocks ---------------------------------------------------------

def raw_training(ctx: JobContext) -> DataFrame:
    return ctx.table("training_flights")


def clean_rows(ctx: JobContext) -> DataFrame:
    return ft.clean_training(raw_training(ctx))


def feature_table(ctx: JobContext) -> DataFrame:
    return ft.training_features(clean_rows(ctx))


def vocabulary_table(ctx: JobContext) -> DataFrame:
    """The fitted vocabulary, written once as a table and read back."""
    path = ctx.trained("vocabulary")
    if not is_complete(ctx.spark, path):
        write_table(vc.fit_vocabulary(feature_table(ctx)), path)
    return ctx.spark.read.parquet(path).select("column_name", "label", "code")


def prepared_training(ctx: JobContext) -> DataFrame:
    """Complete labelled rows with ``is_test`` and ``fold``, written once.

    Writing the table cuts the lineage of every later fit and keeps all
    model jobs on exactly the same rows.
    """
    path = ctx.trained("prepared")
    if not is_complete(ctx.spark, path):
        rows = md.assign_folds(md.split_train_test(ft.complete_training_rows(feature_table(ctx))))
        write_table(rows.withColumn("row_id", F.monotonically_increasing_id()), path)
    return ctx.spark.read.parquet(path)


def train_side(ctx: JobContext) -> DataFrame:
    return prepared_training(ctx).where(~F.col("is_test"))


def test_side(ctx: JobContext) -> DataFrame:
    return prepared_training(ctx).where(F.col("is_test"))


DEFAULT_SETTINGS = md.BoostedTreeSettings()


def model_path(ctx: JobContext, settings: md.BoostedTreeSettings = DEFAULT_SETTINGS) -> str:
    return ctx.trained(f"boosted_trees_{settings.key()}")


def roundtrip_path(ctx: JobContext, settings: md.BoostedTreeSettings = DEFAULT_SETTINGS) -> str:
    """Test rows as scored by the model when it was trained and by its saved copy."""
    return f"{model_path(ctx, settings)}_roundtrip"


def trained_model(ctx: JobContext, settings: md.BoostedTreeSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """The saved boosted-tree pipeline, trained and saved on first use.

    After saving, the model is reloaded and must predict exactly as the one
    in memory on the test side, otherwise the job fails.
    """
    path, compared = model_path(ctx, settings), roundtrip_path(ctx, settings)
    with _LOCK:
        if path in _MODELS:
            return _MODELS[path]
        if is_complete(ctx.spark, compared):  # written last
            _MODELS[path] = md.load_model(path)
            return _MODELS[path]
        labels = vc.vocabulary_labels(vocabulary_table(ctx))
        est = settings.estimator()
        model = md.fit_model(train_side(ctx), labels, est)
        model.write().overwrite().save(path)
        reloaded = md.load_model(path)
        write_table(roundtrip_rows(model, reloaded, test_side(ctx)), compared)
        mismatches = ctx.spark.read.parquet(compared).where(
            ~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))).limit(1).count()
        if mismatches:
            raise RuntimeError(f"reloaded model at {path} predicts differently from the trained one")
        _MODELS[path] = reloaded
        return reloaded


def roundtrip_rows(before: PipelineModel, after: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows scored by two models side by side (same rows, one pass each)."""
    feats = rows.select(*ft.FEATURES)
    a = md.predict(before, feats, "prediction_before")
    b = md.predict(after, a, "prediction_after")
    return b.select(*ft.FEATURES, "prediction_before", "prediction_after")


def scored_test(ctx: JobContext) -> DataFrame:
    return md.predict(trained_model(ctx), test_side(ctx))


def known_features(ctx: JobContext, features: DataFrame, dropped: Observation | None = None) -> DataFrame:
    return vc.known_category_features(features, vocabulary_table(ctx), dropped=dropped)


def score_rows(ctx: JobContext, known: DataFrame) -> DataFrame:
    """Known-category feature rows with their predicted impact (labels kept)."""
    return md.predict(trained_model(ctx), known).select(*ft.FEATURE_KEY, ft.PREDICTION)


# ---- queries -------------------------------------------------------------------

def clean_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without role and cargo capacity, then without any missing value."""
    return clean_rows(context(spark, tables_dir))


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled feature table: eleven features plus the label, one row per clean row."""
    return feature_table(context(spark, tables_dir))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-to-code vocabularies of the four category columns, written as a table."""
    return vocabulary_table(context(spark, tables_dir))


def known_category_features(spark: SparkSession, tables_dir: str, dropped: Observation | None = None) -> DataFrame:
    """Flight feature rows whose four categories are all in the training vocabulary; ``dropped`` counts the others by column."""
    ctx = context(spark, tables_dir)
    return known_features(ctx, ft.flight_features(enriched_rows(ctx)), dropped)


def unknown_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category column, flight feature rows dropped for an unseen label."""
    ctx = context(spark, tables_dir)
    return vc.unknown_category_counts(ft.flight_features(enriched_rows(ctx)), vocabulary_table(ctx))


def encode_categories(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Flight feature rows with the four labels replaced by their codes.

    Rows with a label outside the vocabulary are dropped; with ``strict`` the
    job fails instead.
    """
    ctx = context(spark, tables_dir)
    return vc.encode_categories(ft.flight_features(enriched_rows(ctx)), vocabulary_table(ctx), strict)


def decode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded rows turned back into labels; equal to the known-category rows."""
    ctx = context(spark, tables_dir)
    return vc.decode_categories(encode_categories(spark, tables_dir), vocabulary_table(ctx))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete labelled feature rows with a deterministic 80/20 ``is_test`` flag."""
    ctx = context(spark, tables_dir)
    return prepared_training(ctx).select(*ft.FEATURES, ft.LABEL, "is_test")


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (or reuse) the saved 50-tree model; one row per tree with leaves and weight."""
    return md.tree_summary(spark, trained_model(context(spark, tables_dir)))


def validation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE after each boosting round."""
    ctx = context(spark, tables_dir)
    return md.validation_curve(spark, trained_model(ctx), test_side(ctx))


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R squared of the boosted trees on the test side."""
    return mt.regression_metrics(scored_test(context(spark, tables_dir)), ft.LABEL, ft.PREDICTION)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss reduction per split of each feature, ranked (top 20)."""
    ctx = context(spark, tables_dir)
    return md.feature_importance(spark, model_path(ctx), trained_model(ctx))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the model in memory when it was trained, and by the saved-then-loaded one."""
    ctx = context(spark, tables_dir)
    trained_model(ctx)
    return spark.read.parquet(roundtrip_path(ctx))


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted contrail impact of every known-category flight feature row."""
    ctx = context(spark, tables_dir)
    return score_rows(ctx, known_category_features(spark, tables_dir))


def train_contrail_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job: clean, vocabulary, split, train, evaluate, save.

    Returns one row of test metrics with the row counts of each step; the
    model, vocabulary and metrics are written under the work folder.
    """
    ctx = context(spark, tables_dir)
    trained_model(ctx)
    prepared = prepared_training(ctx)
    n_raw = raw_training(ctx).agg(F.count(F.lit(1))).scalar()
    n_clean = clean_rows(ctx).agg(F.count(F.lit(1))).scalar()
    n_complete = prepared.agg(F.count(F.lit(1))).scalar()
    n_train = prepared.where(~F.col("is_test")).agg(F.count(F.lit(1))).scalar()
    metrics = mt.regression_metrics(scored_test(ctx), ft.LABEL, ft.PREDICTION)
    result = metrics.select(n_raw.alias("n_raw"), n_clean.alias("n_clean"), n_complete.alias("n_complete"),
                            n_train.alias("n_train"), F.col("n").alias("n_test"), "rmse", "r2")
    path = ctx.trained("metrics")
    write_table(result, path)
    return spark.read.parquet(path)
