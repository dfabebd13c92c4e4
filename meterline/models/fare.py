"""Fare models with Spark MLlib: encoding, fitting, scoring, metrics and leaderboards.

Fitting and scoring are distributed; no training matrix is ever collected.
Categories are indexed in ascending order and one-hot encoded with one
indicator per category seen in training; an unseen category encodes as all
zeros and still scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.models.trees import BoostingRegressor, ForestRegressor
from meterline.sources.readers import path_exists

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"

# Ranges into which trees divide each number.
TREE_BINS = 64

# Saved model folders, in the order scoring tries them.
SAVED_MODEL_ORDER = [("gradient_boosting", BOOSTING), ("random_forest", FOREST)]


def _idx(c: str) -> str:
    return f"{c}__idx"


def _vec(c: str) -> str:
    return f"{c}__vec"


def category_indexer(categorical=S.CATEGORICAL_FEATURES) -> StringIndexer:
    """Ascending category positions; unseen categories get an extra last index."""
    return StringIndexer(
        inputCols=list(categorical),
        outputCols=[_idx(c) for c in categorical],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )


def category_encoder(categorical=S.CATEGORICAL_FEATURES) -> OneHotEncoder:
    """One indicator per seen category; the extra unseen index is the dropped last slot."""
    return OneHotEncoder(
        inputCols=[_idx(c) for c in categorical],
        outputCols=[_vec(c) for c in categorical],
        dropLast=True,
        handleInvalid="error",
    )


def feature_stages(numeric=S.NUMERIC_FEATURES, categorical=S.CATEGORICAL_FEATURES, output="features"):
    """Indexer, encoder and assembler: numerics first, then the indicator blocks."""
    return [
        category_indexer(categorical),
        category_encoder(categorical),
        VectorAssembler(
            inputCols=list(numeric) + [_vec(c) for c in categorical], outputCol=output, handleInvalid="error"
        ),
    ]


def fit_encoding(train: DataFrame, numeric=S.NUMERIC_FEATURES, categorical=S.CATEGORICAL_FEATURES) -> PipelineModel:
    """Fit the indexer, encoder and assembler on training rows."""
    return Pipeline(stages=feature_stages(numeric, categorical)).fit(train)


def category_positions(encoding: PipelineModel, categorical=S.CATEGORICAL_FEATURES) -> list[tuple[str, str, int]]:
    """(column, category, position) of every category the encoding learned."""
    indexer = encoding.stages[0]
    out = []
    for c, labels in zip(categorical, indexer.labelsArray):
        out += [(c, label, i) for i, label in enumerate(labels)]
    return out


def assembled_features(train: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Each row's feature vector as a list of doubles, with its label."""
    model = fit_encoding(train)
    return model.transform(train).select(
        vector_to_array("features").alias("features"), F.col(label).cast("double").alias("label")
    )


def _linear_pipeline(train: DataFrame, numeric, categorical, label, scale: bool) -> Pipeline:
    """Least squares with intercept and no penalty on a full-rank design.

    One indicator per block is left out (the first category), so the normal
    equations have a unique solution; the fitted values equal those of the
    full indicator set, whose coefficients are not unique.
    """
    indexer = category_indexer(categorical).fit(train)
    sizes = [len(labels) for labels in indexer.labelsArray]
    stages = [indexer, category_encoder(categorical)]
    if scale:
        stages += [
            VectorAssembler(inputCols=list(numeric), outputCol="numeric__raw"),
            StandardScaler(inputCol="numeric__raw", outputCol="numeric__scaled", withMean=True, withStd=True),
        ]
        first = ["numeric__scaled"]
    else:
        first = list(numeric)
    stages.append(VectorAssembler(inputCols=first + [_vec(c) for c in categorical], outputCol="features__all"))
    keep = list(range(len(numeric)))
    offset = len(numeric)
    for size in sizes:
        keep += list(range(offset + 1, offset + size))
        offset += size
    stages.append(VectorSlicer(inputCol="features__all", outputCol="features", indices=keep))
    stages.append(
        LinearRegression(
            featuresCol="features", labelCol=label, predictionCol="prediction",
            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
        )
    )
    return Pipeline(stages=stages)


def linear_pipeline(train: DataFrame, numeric=S.NUMERIC_FEATURES, categorical=S.CATEGORICAL_FEATURES, label=S.LABEL, scale=True) -> Pipeline:
    """Least-squares fare model (numerics z-scaled by default)."""
    return _linear_pipeline(train, numeric, categorical, label, scale)


def forest_pipeline(numeric=S.NUMERIC_FEATURES, categorical=S.CATEGORICAL_FEATURES, label=S.LABEL, seed=S.SEED) -> Pipeline:
    """100 trees of depth at most 10, at least 2 rows per leaf, all features at each split."""
    forest = ForestRegressor(numeric, [_idx(c) for c in categorical], label, trees=100, depth=10, bins=TREE_BINS, least_rows=2, seed=seed)
    return Pipeline(stages=feature_stages(numeric, categorical) + [forest])


def boosting_pipeline(numeric=S.NUMERIC_FEATURES, categorical=S.CATEGORICAL_FEATURES, label=S.LABEL, seed=S.SEED) -> Pipeline:
    """100 boosting stages of depth-3 trees on squared error, from the mean fare on, learning rate 0.1."""
    boosting = BoostingRegressor(numeric, [_idx(c) for c in categorical], label, trees=100, depth=3, bins=TREE_BINS, least_rows=1, seed=seed, rate=0.1)
    return Pipeline(stages=feature_stages(numeric, categorical) + [boosting])


def candidate_pipelines(train: DataFrame) -> dict[str, Pipeline]:
    """The three candidate fare models by name."""
    return {
        LINEAR: linear_pipeline(train, scale=True),
        FOREST: forest_pipeline(),
        BOOSTING: boosting_pipeline(),
    }


def fit_candidates(train: DataFrame, pipelines: dict[str, Pipeline], parallelism: int = 3) -> dict[str, PipelineModel]:
    """Fit every named pipeline on the same training rows.

    Up to `parallelism` fits run at once from separate threads, so the short
    jobs of one learner (each boosting stage waits for the last) share the
    cluster with the others instead of leaving it idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(p.fit, train) for name, p in pipelines.items()}
        return {name: f.result() for name, f in futures.items()}


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """`keep` columns of each row plus predicted_fare."""
    return model.transform(rows).select(*keep, F.col("prediction").alias("predicted_fare"))


def stacked_predictions(models: dict[str, PipelineModel], test: DataFrame, label: str = S.LABEL) -> DataFrame:
    """(model, y, p) for every model over the same test rows."""
    out = None
    for name, m in models.items():
        part = m.transform(test).select(
            F.lit(name).alias("model"), F.col(label).cast("double").alias("y"), F.col("prediction").alias("p")
        )
        out = part if out is None else out.unionByName(part)
    return out


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE and R squared per model from (model, y, p) rows, in one aggregation.

    R squared is null when the labels have no variance.
    """
    err = F.col("y") - F.col("p")
    agg = predictions.groupBy("model").agg(
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "model",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("sst") > 0, 1.0 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def rank_models(leaderboard: DataFrame) -> DataFrame:
    """Rank 1 for the highest R squared; ties and nulls (last) broken by model name.

    The leaderboard holds one row per model, so the ordering window is tiny.
    """
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model").asc())
    return leaderboard.select("model", "r2", F.row_number().over(w).cast("int").alias("rank"))


def best_per_metric(leaderboard: DataFrame) -> DataFrame:
    """Best model per metric: highest r2, lowest mse, rmse and mae; nulls never win; ties by name."""
    long = leaderboard.select(
        "model",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("mse", "rmse", "mae", "r2")
                ]
            )
        ).alias("m"),
    ).select("model", "m.metric", "m.value").where(F.col("value").isNotNull())
    signed = F.when(F.col("metric") == "r2", -F.col("value")).otherwise(F.col("value"))
    best = long.groupBy("metric").agg(
        F.min_by(F.struct("model", "value"), F.struct(signed, F.col("model"))).alias("b")
    )
    return best.select("metric", F.col("b.model").alias("model"), F.col("b.value").alias("value"))


def save_models(models: dict[str, PipelineModel], model_root: str) -> dict[str, str]:
    """Save the boosting and forest pipelines (with their encoders) under `model_root`."""
    paths = {}
    for folder, name in SAVED_MODEL_ORDER:
        if name in models:
            path = f"{model_root.rstrip('/')}/{folder}"
            models[name].write().overwrite().save(path)
            paths[name] = path
    return paths


def load_saved_model(model_root: str) -> tuple[str, PipelineModel]:
    """The boosting model, or the forest model when the boosting folder is missing.

    Fails when neither exists. A folder that exists but cannot be loaded fails
    too, so a damaged model is never replaced by another one unnoticed.
    """
    spark = SparkSession.getActiveSession()
    for folder, name in SAVED_MODEL_ORDER:
        path = f"{model_root.rstrip('/')}/{folder}"
        if path_exists(spark, path):
            return name, PipelineModel.load(path)
    raise FileNotFoundError(f"No saved fare model under {model_root}")


def baseline_rmse(train: DataFrame, test: DataFrame, label: str = S.LABEL) -> float:
    """RMSE on the test rows of always predicting the training rows' mean label."""
    mean = train.agg(F.avg(label)).first()[0]
    return test.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))).first()[0]
