"""Topic classifier: tokens -> hashed term counts -> binary logistic regression, with Spark ML.

Models are stock ``PipelineModel``s, so they save to and load from any Hadoop path and
score batch or streaming DataFrames alike. Features stay sparse vectors throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.metrics import auc_by_group
from topicflow.session import ship_package

TEXT = "text"

# Fixed hold-out model: 64,000 hashed features, at most 30 iterations, L2 penalty 0.02.
FIXED_PARAMS = {"num_features": 64000, "max_iter": 30, "reg_param": 0.02}

# Tuning grid: bucket counts x L2 penalties, at most 10 iterations per fit.
GRID_FEATURES = (1000, 5000, 10000, 50000, 100000)
GRID_PENALTIES = (1.0, 0.1, 0.01, 0.001)
TUNING_MAX_ITER = 10

# A fit passes over its rows dozens of times, so tasks of few rows would mostly wait for their start.
ROWS_PER_TASK = 50_000


def tokenizer() -> Tokenizer:
    """Lower-case and split at each whitespace character; trailing empty pieces are dropped."""
    return Tokenizer(inputCol=TEXT, outputCol="words")


def text_classifier(num_features: int, reg_param: float, max_iter: int) -> Pipeline:
    """Tokenizer -> HashingTF (raw counts, no IDF) -> LogisticRegression (L2, intercept, threshold 0.5)."""
    return Pipeline(
        stages=[
            tokenizer(),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            logistic(reg_param, max_iter),
        ]
    )


def as_text(df: DataFrame, col: str = "message") -> DataFrame:
    """Add the model's input column from ``col`` (null as "")."""
    return df.withColumn(TEXT, F.coalesce(F.col(col), F.lit("")))


def fit_text_classifier(train: DataFrame, num_features: int, reg_param: float, max_iter: int) -> PipelineModel:
    """Fit on ``train`` (columns text, label); the input is persisted for the iterations and released.

    One pass counts both classes: a fit without positives or without negatives would give
    a meaningless model, so it raises ValueError instead.
    """
    data = train.select(TEXT, "label").persist()
    try:
        c = data.agg(
            F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg"),
        ).first()
        if not c["pos"] or not c["neg"]:
            raise ValueError(f"training set needs both classes; found {c['pos']} positive and {c['neg']} negative rows")
        return text_classifier(num_features, reg_param, max_iter).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add margin (raw score of class 1), p_negative, p_positive and prediction (p_positive > 0.5)."""
    out = model.transform(df)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    out = out.select(
        *[c for c in df.columns],
        raw[1].alias("margin"),
        prob[0].alias("p_negative"),
        prob[1].alias("p_positive"),
    )
    return out.withColumn("prediction", F.when(F.col("p_positive") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))


def hashed(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``: the hashed term counts of ``text``, as the text classifier makes them."""
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    return counts.transform(tokenizer().transform(df)).drop("words")


def narrowed(df: DataFrame, num_features: int) -> DataFrame:
    """``df`` with the hashed term counts in ``features`` put into fewer buckets, whose number divides the present one.

    A term's bucket is its hash modulo the number of buckets, so these are the counts that ``hashed`` makes, without
    hashing each term again.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("features")
            wide = batch.column(place)
            lengths = pc.list_value_length(wide.field("indices")).to_numpy()
            buckets = wide.field("indices").flatten().to_numpy() % num_features
            keys, same = np.unique(np.repeat(np.arange(len(wide)), lengths) * num_features + buckets, return_inverse=True)
            counts = np.bincount(same, wide.field("values").flatten().to_numpy(), len(keys))
            ends = np.searchsorted(keys, np.arange(len(wide) + 1) * num_features).astype("int32")
            parts = {
                "type": wide.field("type"),
                "size": pa.array(np.full(len(wide), num_features, "int32")),
                "indices": pa.ListArray.from_arrays(ends, pa.array((keys % num_features).astype("int32"))),
                "values": pa.ListArray.from_arrays(ends, pa.array(counts)),
            }
            yield batch.set_column(place, "features", pa.StructArray.from_arrays(list(parts.values()), list(parts)))

    return df.mapInArrow(run, df.schema)


def logistic(reg_param: float, max_iter: int) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0)


def with_text_stages(model: LogisticRegressionModel) -> PipelineModel:
    """The text classifier around a model that was fitted on hashed term counts."""
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=model.numFeatures)
    return PipelineModel(stages=[tokenizer(), counts, model])


def score_each(df: DataFrame, models: dict[str, LogisticRegressionModel | None]) -> DataFrame:
    """A row of ``df`` for each of ``models``, with its name as ``model`` and its p_positive, null for None.

    All models score a row in one pass over its ``features``.
    """
    scored, parts = df, []
    for k, (name, model) in enumerate(models.items()):
        p = F.lit(None).cast("double")
        if model is not None:
            scored = model.copy().setRawPredictionCol("").setPredictionCol("").setProbabilityCol(f"_p{k}").transform(scored)
            p = vector_to_array(f"_p{k}")[1]
        parts.append(F.struct(F.lit(name).alias("model"), p.alias("p_positive")))
    others = [c for c in df.columns if c != "features"]
    return scored.select(*others, F.inline(F.array(*parts)))


def in_parallel(tasks: list[Callable], parallelism: int) -> list:
    """Results of the tasks, so many of which run at once; each starts Spark jobs of its own."""
    with ThreadPool(max(1, min(parallelism, len(tasks)))) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(SparkSession.active())(task) for task in tasks])


def cross_validate(
    posts: DataFrame,
    features: tuple[int, ...] = GRID_FEATURES,
    penalties: tuple[float, ...] = GRID_PENALTIES,
    max_iter: int = TUNING_MAX_ITER,
    folds: int = 3,
    parallelism: int = 4,
):
    """Grid search with k-fold cross-validation on a ``fold`` column.

    Terms are hashed once, for the greatest feature width; the counts of every width that divides it are made from those.
    All fits of a width share its table, which is kept only while they run. Returns (rows, best PipelineModel including the tokenizer, best (num_features, reg_param, mean_auc)),
    where rows are (num_features, reg_param, mean_auc, is_best). The metric is the exact ROC area of raw scores,
    ties counting half; the held-out scores of all fits of a width are ranked together.
    """
    parts = max(1, math.ceil(posts.count() / ROWS_PER_TASK))
    grid: list[tuple[int, float, float]] = []
    fits = [(penalty, fold) for penalty in penalties for fold in range(folds)]
    widest = max(features)

    def counts(width: int) -> DataFrame:
        return hashed(posts.select(TEXT, "label", "fold"), width).drop(TEXT).repartition(parts)

    @contextmanager
    def kept(table: DataFrame) -> Iterator[DataFrame]:
        table.persist()
        try:
            table.count()  # made on all cores; fits that start together would wait for each other's partitions
            yield table
        finally:
            table.unpersist()

    with kept(counts(widest)) as wide:

        def of_width(width: int) -> AbstractContextManager[DataFrame]:
            if width == widest:
                return nullcontext(wide)
            return kept(counts(width) if widest % width else narrowed(wide, width))

        for width in features:
            with of_width(width) as table:

                def held_out(number: int, penalty: float, fold: int) -> DataFrame:
                    model = logistic(penalty, max_iter).fit(table.filter(F.col("fold") != fold))
                    scored = model.transform(table.filter(F.col("fold") == fold))
                    return scored.select(F.lit(number).alias("fit"), "label", vector_to_array("rawPrediction")[1].alias("score"))

                scores = in_parallel([partial(held_out, number, *fit) for number, fit in enumerate(fits)], parallelism)
                found = {row["fit"]: row for row in auc_by_group(reduce(DataFrame.unionByName, scores), "fit").collect()}
            areas = [_area(found.get(number)) for number in range(len(fits))]
            grid += [(width, float(p), sum(areas[k * folds : (k + 1) * folds]) / folds) for k, p in enumerate(penalties)]
        best = max(grid, key=lambda row: row[2])
        with of_width(best[0]) as table:
            model = with_text_stages(logistic(best[1], max_iter).fit(table))
    return [(*row, row is best) for row in grid], model, best


def _area(found: Row | None) -> float:
    """The ROC area of a held-out fold; one that lacks a label has the area under what is left of its curve."""
    if found is None:
        return 0.5
    if found["auc"] is None:
        return 1.0 if found["positives"] else 0.0
    return found["auc"]
