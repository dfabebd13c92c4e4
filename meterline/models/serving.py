"""The fare model that serves quotes, and its monthly retraining.

A store keeps every model that ever served in a folder of its own. An empty file beside
the folder, made after the model is complete, puts it into service in one step; the
newest such model serves. Nothing in the store is changed or removed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from meterline.models import fare
from meterline.operators.features import split_train_test

CURRENT, RETRAINED = "current", "retrained"
_READY = ".ready"


def serving_folder(spark: SparkSession, store: str) -> str | None:
    """The folder of the serving model, for `fare.load_saved_model` and quoting; None in a new store."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/version-*{_READY}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    names = sorted(status.getPath().getName() for status in found or [])
    return f"{store.rstrip('/')}/{names[-1].removesuffix(_READY)}" if names else None


def publish(spark: SparkSession, model: PipelineModel, train_rows: int, store: str) -> str:
    """Save a fare model in the store and put it into service; returns its folder."""
    last = serving_folder(spark, store)
    number = int(last.rsplit("version-", 1)[1].split("-")[0]) + 1 if last else 1
    folder = f"{store.rstrip('/')}/version-{number:06d}-{uuid.uuid4().hex[:8]}"
    fare.save_models({fare.BOOSTING: model}, folder)
    spark.createDataFrame([(train_rows,)], "train_rows long").write.parquet(f"{folder}/training")
    ready = spark._jvm.org.apache.hadoop.fs.Path(folder + _READY)
    ready.getFileSystem(spark._jsc.hadoopConfiguration()).create(ready, False).close()
    return folder


def retrain(old: DataFrame, new: DataFrame, store: str, pipeline: Pipeline | None = None) -> DataFrame:
    """Retrain with a new month's rows, and put the result into service if it predicts that month better.

    A fifth of `new` tests both models; neither may have learned from it, so `old` and the
    serving model must not hold the new month. 'current' is the serving model or, in a new
    store, one trained on `old`; without old rows there is none. 'retrained' learns from
    `old` and the rest of `new`, and serves only if its error is lower. One row per model:
    model, train_rows, test_rows, rmse (null without test rows), serving. Without any row
    to train on the result is empty. `pipeline` is what to fit, gradient boosting by default.
    """
    spark = old.sparkSession
    old, split = old.checkpoint(), split_train_test(new).checkpoint()
    test = split.where("split = 'test'").drop("split")
    train = old.unionByName(split.where("split = 'train'").drop("split"))
    rows = {CURRENT: old.count(), RETRAINED: train.count()}
    tested, folder = test.count(), serving_folder(spark, store)

    # Boosting fits one short stage after another, so two fits share the cluster well.
    to_fit = {RETRAINED: train} if folder or not rows[CURRENT] else {CURRENT: old, RETRAINED: train}
    with ThreadPoolExecutor(2) as pool:
        fits = {name: pool.submit((pipeline or fare.boosting_pipeline()).fit, part) for name, part in to_fit.items() if rows[name]}
        models = {name: fit.result() for name, fit in fits.items()}
    if folder:
        models[CURRENT] = fare.load_saved_model(folder)[1]
        rows[CURRENT] = spark.read.parquet(f"{folder}/training").first()["train_rows"]

    errors = {}
    if models:
        errors = {r["model"]: r["rmse"] for r in fare.regression_metrics(fare.stacked_predictions(models, test)).collect()}
    better = RETRAINED in models and (CURRENT not in models or (tested > 0 and errors[RETRAINED] < errors[CURRENT]))
    best = RETRAINED if better else CURRENT
    if best in models and (better or not folder):
        publish(spark, models[best], rows[best], store)
    found = [(name, rows[name], tested, errors.get(name), name == best) for name in (CURRENT, RETRAINED) if name in models]
    return spark.createDataFrame(found, "model string, train_rows long, test_rows long, rmse double, serving boolean")
