"""Model fitting on Spark: least squares, descent from moments, sharded SGD, logistic models.

Only model-sized state reaches the driver: coefficients and the p x p moment
matrices of the features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_linear(df: DataFrame, features: Sequence[str], target: str):
    """Unpenalised least squares with intercept, solved from the normal equations.

    Collinear features have no single solution and raise an error.
    """
    moments = centred_moments(df, features, target)["xtx"]
    scale = np.sqrt(np.diag(moments))
    if not scale.all() or np.linalg.matrix_rank(moments / np.outer(scale, scale), tol=1e-10) < len(features):
        raise ValueError(f"collinear or constant features: {', '.join(features)}")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol=target, predictionCol="prediction", solver="normal",
                          regParam=0.0, elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(assembler.transform(df))
    return assembler, model


def coefficient_table(spark, features: Sequence[str], model) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [(f, float(c)) for f, c in zip(features, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict_linear(df: DataFrame, fitted) -> DataFrame:
    assembler, model = fitted
    return model.transform(assembler.transform(df)).drop("_features")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, SSE, MSE, RMSE and MAE of the residual label - prediction."""
    e = F.col(label) - F.col(prediction)
    return (df.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(e * e).alias("sse"), F.avg(F.abs(e)).alias("mae"))
            .select("n", "sse", (F.col("sse") / F.col("n")).alias("mse"),
                    F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae"))


def centred_moments(df: DataFrame, features: Sequence[str], target: str) -> dict:
    """Means, X'X, X'y and y'y of the mean-centred data, from two aggregates.

    The means come first; the cross products of centred values follow in one
    pass (centring before multiplying keeps the sums well conditioned).
    """
    cols = list(features) + [target]
    means_row = df.agg(*[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).collect()[0]
    means = {c: float(means_row[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.sum(centred[a] * centred[b]).alias(f"{a}*{b}"))
    row = df.agg(*aggs).collect()[0]
    p = len(features)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            key = f"{a}*{b}" if i <= j else f"{b}*{a}"
            xtx[i, j] = row[key]
        xty[i] = row[f"{a}*{target}"]
    return {"n": int(means_row["_n"]), "means": means, "xtx": xtx, "xty": xty,
            "yty": float(row[f"{target}*{target}"])}


def quadratic_sse(m: dict, theta: np.ndarray) -> float:
    """Sum of squared errors of centred data at ``theta`` from the moments."""
    return float(theta @ m["xtx"] @ theta - 2 * theta @ m["xty"] + m["yty"])


def batch_descent(m: dict, alpha: float, steps: int) -> list[tuple]:
    """θ ← θ − α·Xᵀ(Xθ − y)/n from zero; one (step, θ, sse) per step, from moments only.

    Every iterate equals the one a full pass over the rows would give, since
    the gradient Xᵀ(Xθ − y) = XᵀXθ − Xᵀy depends on the data only through
    the moments. Non-finite values fail the job.
    """
    theta = np.zeros(len(m["xty"]))
    out = []
    for step in range(1, steps + 1):
        theta = theta - alpha * (m["xtx"] @ theta - m["xty"]) / m["n"]
        sse = quadratic_sse(m, theta)
        if not (np.all(np.isfinite(theta)) and math.isfinite(sse)):
            raise ArithmeticError(f"gradient descent diverged at step {step}; lower the step size")
        out.append((step, theta.copy(), sse))
    return out


def sgd_shard(rows: pd.DataFrame, features: Sequence[str], target: str, alpha: float, epochs: int,
              l2: float) -> np.ndarray:
    """Sequential per-row SGD over one shard's rows in their given order."""
    x = rows[list(features)].to_numpy(dtype=float)
    y = rows[target].to_numpy(dtype=float)
    theta = np.zeros(x.shape[1])
    for _ in range(epochs):
        for i in range(len(y)):
            err = float(theta @ x[i]) - y[i]
            theta = theta - alpha * (err * x[i] + l2 * theta)
        if not np.all(np.isfinite(theta)):
            raise ArithmeticError("stochastic gradient descent diverged; lower the step size")
    return theta


def in_order(steps: np.ndarray) -> np.ndarray:
    """The matrix that does what all ``steps`` do one after the other, the first one first."""
    while len(steps) > 1:
        steps = np.concatenate([steps[1::2] @ steps[:-1:2], steps[len(steps) // 2 * 2:]])
    return steps[0]


def sgd_pass(x: np.ndarray, y: np.ndarray, alpha: float, l2: float) -> np.ndarray:
    """One pass of per-row SGD over rows in their given order, as a matrix that takes (θ, 1) to the new (θ, 1).

    An update θ ← θ − α((θ·x − y)x + l2·θ) is linear in (θ, 1), so the updates of any number of rows make one small matrix.
    """
    n, p = x.shape
    steps = np.zeros((n, p + 1, p + 1))
    steps[:, :p, :p] = (1 - alpha * l2) * np.eye(p) - alpha * x[:, :, None] * x[:, None, :]
    steps[:, :p, p] = alpha * y[:, None] * x
    steps[:, p, p] = 1
    return in_order(steps)


def sharded_sgd(df: DataFrame, features: Sequence[str], target: str, shard: str, order: str, alpha: float, epochs: int,
                l2: float) -> DataFrame:
    """Coefficients of sequential per-row SGD over each shard's rows by ``order``: one row (shard, theta) per shard.

    Rows are read once, in batches, by as many tasks as there are partitions, however few the shards. Each task gives one
    matrix per shard; these are joined in order and applied once for each epoch.
    """
    size = len(features) + 1

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, tuple] = {}
        for batch in batches:
            for key, rows in batch.groupby(shard):
                step = sgd_pass(rows[list(features)].to_numpy(dtype=float), rows[target].to_numpy(dtype=float), alpha, l2)
                first, before = found.get(key, (rows[order].iloc[0], np.eye(size)))
                found[key] = first, step @ before
        for key, (first, step) in found.items():
            yield pd.DataFrame({"shard": [key], "first": [first], "step": [step.ravel()]})

    def fit(steps: pd.DataFrame) -> pd.DataFrame:
        epoch = in_order(np.stack(steps.sort_values("first")["step"].to_list()).reshape(-1, size, size))
        theta = np.append(np.zeros(size - 1), 1.0)
        for _ in range(epochs):
            theta = epoch @ theta
            if not np.all(np.isfinite(theta)):
                raise ArithmeticError("stochastic gradient descent diverged; lower the step size")
        return pd.DataFrame({"shard": steps["shard"].iloc[:1], "theta": [theta[:-1]]})

    rows = df.select(F.col(shard).cast("long").alias(shard), order, *features, target)
    ordered = rows.repartitionByRange(shard, order).sortWithinPartitions(shard, order)
    steps = ordered.mapInPandas(per_task, f"shard long, first {df.schema[order].dataType.simpleString()}, step array<double>")
    return steps.groupBy("shard").applyInPandas(fit, "shard long, theta array<double>")


def logistic(regularisation_c: float, n_rows: int, label: str = "label", features: str = "features",
             max_iter: int = 100) -> LogisticRegression:
    """Binary L2 logistic regression in the ``C`` convention, with a free intercept.

    Minimising C·Σ log-loss + ½‖w‖² equals MLlib's mean loss with
    ``regParam = 1 / (C·n)`` and no feature standardisation.
    """
    return LogisticRegression(labelCol=label, featuresCol=features, regParam=1.0 / (regularisation_c * max(n_rows, 1)),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter)


def one_vs_rest(regularisation_c: float, n_rows: int, label: str = "label", features: str = "features",
                parallelism: int = 3) -> OneVsRest:
    """One binary logistic model per class; the class with the highest score wins."""
    return OneVsRest(classifier=logistic(regularisation_c, n_rows, label, features), labelCol=label,
                     featuresCol=features, parallelism=parallelism)


def _summed(df: DataFrame, sums) -> np.ndarray:
    """Totals over all rows of the arrays that ``sums`` makes of each batch; tasks add up before anything is shuffled."""
    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [sums(batch) for batch in batches if len(batch)]
        if found:
            total = np.sum(found, axis=0)
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    totals = df.mapInPandas(per_task, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return totals.orderBy("place").toPandas()["value"].to_numpy()


def cross_validated_logistic(df: DataFrame, features: Sequence[str], label: str, fold: str, classes: int, folds: int,
                             penalties: Sequence[float], tolerance: float = 1e-9, max_passes: int = 200) -> np.ndarray:
    """Accuracy on each fold (columns) of one-vs-rest logistic models with each penalty C (rows), fitted on the others.

    Newton's method moves all models at once: a pass over the rows sums the loss, gradient and second derivatives of
    every model, so there are as many passes as the slowest model needs, not as many fits as there are models. A step
    that raises a model's loss is halved. ``label`` and ``fold`` count from 0; an empty fold has accuracy 0.
    """
    d = len(features) + 1
    shape = (len(penalties), folds, classes)
    ridge = np.repeat(1.0 / np.asarray(penalties), folds * classes)[:, None] * np.r_[0.0, np.ones(d - 1)]
    left_out, positive = (np.indices(shape)[axis].ravel() for axis in (1, 2))

    def matrix(batch: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(batch)), batch[list(features)].to_numpy(float)])

    def derivatives(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def sums(batch: pd.DataFrame) -> np.ndarray:
            x = matrix(batch)
            used = batch[fold].to_numpy()[:, None] != left_out
            y = batch[label].to_numpy()[:, None] == positive
            z = x @ theta.T
            p = np.exp(-np.logaddexp(0, -z))
            loss = (used * np.logaddexp(0, np.where(y, -z, z))).sum(axis=0)
            slope = (used * (p - y)).T @ x
            bend = (used * p * (1 - p)).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), d * d)
            return np.column_stack([loss, slope, bend]).ravel()

        total = _summed(df, sums).reshape(len(theta), 1 + d + d * d)
        return (total[:, 0] + (ridge * theta ** 2).sum(axis=1) / 2, total[:, 1:d + 1] + ridge * theta,
                total[:, d + 1:].reshape(-1, d, d) + ridge[:, :, None] * np.eye(d) + 1e-12 * np.eye(d))

    theta = np.zeros((len(ridge), d))
    if df.isEmpty():
        return np.zeros(shape[:2])
    loss, slope, bend = derivatives(theta)
    share = np.ones(len(theta))
    for _ in range(max_passes):
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        gain = (step * slope).sum(axis=1)
        moving = (gain > tolerance * (1 + loss)) & (share > 1e-9)
        if not moving.any():
            break
        tried = theta - np.where(moving, share, 0.0)[:, None] * step
        new = derivatives(tried)
        better = moving & (new[0] <= loss)
        share = np.where(better, np.minimum(1.0, 2 * share), np.where(moving, share / 2, share))
        theta[better], loss[better], slope[better], bend[better] = tried[better], new[0][better], new[1][better], new[2][better]

    def right(batch: pd.DataFrame) -> np.ndarray:
        guesses = (matrix(batch) @ theta.T).reshape(-1, *shape).argmax(axis=3)
        scored = batch[fold].to_numpy()[:, None] == np.arange(folds)
        hits = (guesses == batch[label].to_numpy()[:, None, None]) & scored[:, None, :]
        return np.concatenate([hits.sum(axis=0).ravel(), scored.sum(axis=0)]).astype(float)

    counts = _summed(df, right)
    return counts[:-folds].reshape(shape[:2]) / np.maximum(counts[-folds:], 1)
