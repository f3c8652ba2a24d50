"""Classification: MLlib estimators on labelled tables, linear-model merging and mini-batch training.

Examples are ``label double`` with ``features`` as ``array<double>`` (SQL-friendly) or an MLlib
vector. Fitting uses MLlib's distributed estimators; only bounded model parameters (tree nodes,
coefficient tables of classes × features) come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from time import perf_counter

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import double_array_literal, unit_fraction
from tessera.operators.relational import right_size
from tessera.session import materialize


def as_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def hash_split(key: str | Column, seed: int, weights: Sequence[float], names: Sequence[str]) -> Column:
    """Split name from cumulative ``weights`` over a seeded md5 fraction of ``key``.

    Independent of partitioning and of the other rows; a key always lands in the same split.
    """
    u = unit_fraction(seed, key)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def run_parallel(tasks: Iterable[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent fits concurrently; Spark schedules their jobs side by side."""
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fit_decision_tree(train: DataFrame, impurity: str = "gini", max_depth: int = 5, max_bins: int = 32,
                      features: str = "vec", seed: int = 11):
    return DecisionTreeClassifier(featuresCol=features, labelCol="label", impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)


def fit_logistic(train: DataFrame, max_iter: int = 100, features: str = "vec"):
    """Binary logistic regression without intercept or penalty."""
    return LogisticRegression(featuresCol=features, labelCol="label", maxIter=max_iter,
                              fitIntercept=False, regParam=0.0).fit(train)


def fit_naive_bayes(train: DataFrame, smoothing: float = 1.0, features: str = "vec"):
    return NaiveBayes(featuresCol=features, labelCol="label", smoothing=smoothing,
                      modelType="multinomial").fit(train)


def with_nominal_features(df: DataFrame, col: str, n_features: int, nominal: dict[int, int]) -> DataFrame:
    """Attach MLlib attribute metadata declaring features ``idx -> number of values`` categorical."""
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(n_features) if i not in nominal]
    nominal_attrs = [{"idx": i, "name": f"f{i}", "vals": [str(v) for v in range(k)]} for i, k in nominal.items()]
    meta = {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal_attrs}, "num_attrs": n_features}}
    return df.withColumn(col, F.col(col).alias(col, metadata=meta))


def fit_random_forest(train: DataFrame, num_trees: int = 20, impurity: str = "entropy", max_depth: int = 30,
                      max_bins: int = 300, features: str = "vec", seed: int = 11):
    return RandomForestClassifier(featuresCol=features, labelCol="label", numTrees=num_trees,
                                  impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
                                  featureSubsetStrategy="auto", seed=seed).fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    return model.transform(df)


def grid_search_tree(train: DataFrame, validation: DataFrame, grid: Sequence[tuple[str, int, int]],
                     parallelism: int = 4) -> list[tuple[str, int, int, float]]:
    """Fit one tree per (impurity, depth, bins) setting and score it on ``validation``."""
    def job(setting):
        impurity, depth, bins = setting

        def run():
            model = fit_decision_tree(train, impurity, depth, bins)
            acc = (model.transform(validation)
                   .agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0])
            return impurity, depth, bins, float(acc)
        return run
    return run_parallel([job(s) for s in grid], parallelism)


def fit_one_vs_rest_svms(parts: Sequence[DataFrame], reg: float = 0.01, max_iter: int = 20,
                         features: str = "vec", parallelism: int = 8) -> list[list[tuple[float, int, float]]]:
    """One binary linear SVM (hinge loss, L2 penalty) per class present in each table of ``parts``.

    All (table, class) fits are submitted to one pool so their Spark jobs run side by side.
    Returns, per table, coefficient rows ``(class, feature, weight)`` with the intercept as -1.
    """
    jobs = []
    for i, train in enumerate(parts):
        for c in [r[0] for r in train.select("label").distinct().orderBy("label").collect()]:
            jobs.append((i, train, c))

    def job(train: DataFrame, c: float):
        def run():
            binary = train.withColumn("_y", (F.col("label") == F.lit(c)).cast("double"))
            model = LinearSVC(featuresCol=features, labelCol="_y", regParam=reg, maxIter=max_iter,
                              tol=1e-4).fit(binary)
            rows = [(float(c), j, float(w)) for j, w in enumerate(model.coefficients.toArray())]
            rows.append((float(c), -1, float(model.intercept)))
            return rows
        return run
    results = run_parallel([job(t, c) for _, t, c in jobs], parallelism)
    out: list[list[tuple[float, int, float]]] = [[] for _ in parts]
    for (i, _, _), rows in zip(jobs, results):
        out[i].extend(rows)
    return out


def merge_linear_models(coefficients: DataFrame) -> DataFrame:
    """Add coefficient tables of several models: ``label, feature, weight`` summed over models."""
    return coefficients.groupBy("label", "feature").agg(F.sum("weight").alias("weight"))


def score_linear(df: DataFrame, coefficients: Sequence[tuple[float, int, float]], features: str = "features",
                 out: str = "prediction") -> DataFrame:
    """Predict the class with the highest ``intercept + w · x`` (ties to the lowest class).

    ``coefficients`` is a bounded table (classes × features) held on the driver, applied as
    literal arrays so scoring stays inside generated code.
    """
    by_class: dict[float, dict[int, float]] = {}
    for c, j, w in coefficients:
        by_class.setdefault(float(c), {})[int(j)] = float(w)
    classes = sorted(by_class)
    n_feat = max((j for m in by_class.values() for j in m), default=-1) + 1
    scores = []
    for c in classes:
        m = by_class[c]
        weights = double_array_literal([m.get(j, 0.0) for j in range(n_feat)])
        dot = F.aggregate(F.zip_with(F.col(features), weights, lambda x, w: x * w), F.lit(0.0), lambda a, v: a + v)
        scores.append(dot + F.lit(m.get(-1, 0.0)))
    arr = F.array(*scores)
    idx = F.array_position(arr, F.array_max(arr)) - 1
    class_arr = double_array_literal(classes)
    return df.withColumn(out, F.element_at(class_arr, (idx + 1).cast("int")))


def coefficient_frame(spark: SparkSession, rows: Sequence[tuple[float, int, float]]) -> DataFrame:
    return spark.createDataFrame(list(rows), "label double, feature int, weight double")


# The intercept is the weight of a constant feature of this value, regularized like the others.
BIAS_FEATURE = 0.1

BATCHES_PER_JOB = 16  # training batches of the online classifier that one task visits


def _margins(feats: DataFrame, weights: DataFrame, bias: float, id_col: str) -> DataFrame:
    """``w · x + b`` per example from long-format features ``<id_col>, bucket, value``."""
    return (feats.join(F.broadcast(weights), "bucket", "left")
            .groupBy(id_col).agg(F.sum(F.col("value") * F.coalesce("w", F.lit(0.0))).alias("m"))
            .withColumn("m", F.col("m") + F.lit(bias * BIAS_FEATURE)))


def train_minibatch_hinge(spark: SparkSession, feats: DataFrame, examples: DataFrame, test_ids: DataFrame,
                          id_col: str = "newid", reg: float = 1e-4, n_buckets: int = 2**18) -> list[dict]:
    """Train one linear hinge-loss model batch by batch (Pegasos steps) and score a held-out set.

    ``feats`` holds hashed features ``<id_col>, bucket, value`` of all examples; ``examples``
    holds ``<id_col>, label (0/1), batch_id`` (null batch for held-out rows); ``test_ids`` lists
    the held-out examples. The weights live in a bounded table of at most ``n_buckets`` rows
    that is broadcast into each batch's join; each batch is one gradient aggregation by bucket.
    Empty batches are skipped. Returns one history row per trained batch.
    """
    w = np.zeros(n_buckets)
    bias = 0.0
    y = (F.col("label") * 2 - 1).cast("double")
    test = test_ids.join(examples.select(id_col, y.alias("y")), id_col).persist()
    test_feats = feats.join(test.select(id_col), id_col).persist()
    n_test = test.count()
    n_test_pos = test.where(F.col("y") > 0).count()
    train = examples.where(F.col("batch_id").isNotNull()).select(id_col, "batch_id", y.alias("y")).persist()
    sizes = {r["batch_id"]: (r["n"], r["pos"]) for r in
             train.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum((F.col("y") > 0).cast("int")).alias("pos")).collect()}
    history, seen, seen_pos = [], 0, 0
    for t, batch_id in enumerate(sorted(sizes), start=1):
        n_b, pos_b = sizes[batch_id]
        nz = np.nonzero(w)[0]
        weights = spark.createDataFrame([(int(i), float(w[i])) for i in nz], "bucket int, w double")
        members = train.where(F.col("batch_id") == batch_id)
        bf = feats.join(members, id_col)
        margins = _margins(bf.select(id_col, "bucket", "value"), weights, bias, id_col)
        violators = members.join(margins, id_col, "left").where(
            F.col("y") * F.coalesce("m", F.lit(bias * BIAS_FEATURE)) < 1).select(id_col, "y")
        grad = (bf.join(violators.select(id_col), id_col)
                .groupBy("bucket").agg(F.sum(F.col("value") * F.col("y")).alias("g")).collect())
        n_viol_y = violators.agg(F.sum("y")).first()[0] or 0.0
        eta = 1.0 / (reg * t)
        w *= (1.0 - eta * reg)
        for r in grad:
            w[int(r["bucket"])] += eta * float(r["g"]) / n_b
        bias = bias * (1.0 - eta * reg) + eta * float(n_viol_y) * BIAS_FEATURE / n_b
        seen += n_b
        seen_pos += pos_b
        nz = np.nonzero(w)[0]
        weights = spark.createDataFrame([(int(i), float(w[i])) for i in nz], "bucket int, w double")
        tm = _margins(test_feats, weights, bias, id_col)
        acc = (test.join(tm, id_col, "left")
               .agg(F.avg(((F.coalesce("m", F.lit(bias * BIAS_FEATURE)) > 0).cast("double") * 2 - 1 == F.col("y"))
                          .cast("double"))).first()[0])
        history.append({"batch_id": int(batch_id), "n_train": seen, "n_train_positive": seen_pos,
                        "n_test": n_test, "n_test_positive": n_test_pos, "accuracy": float(acc or 0.0)})
    return history


def _sum_partials(partials: DataFrame) -> dict[tuple[int, float], np.ndarray]:
    """Sum per-partition partial arrays by (group, class) on the executors; return the totals.

    Each position is summed by a built-in aggregation, which combines before the shuffle, so no task
    holds all partial arrays of a model. The result is a bounded, model-sized payload.
    """
    summed = (partials.select("grp", "cls", F.posexplode("vals").alias("pos", "val"))
              .groupBy("grp", "cls", "pos").agg(F.sum("val").alias("val")).toPandas().sort_values("pos"))
    return {(int(g), float(c)): part["val"].to_numpy() for (g, c), part in summed.groupby(["grp", "cls"])}


def fit_ovr_linear_svms(df: DataFrame, group_col: str, reg: float = 0.01, max_iter: int = 25,
                        tol: float = 1e-6, features: str = "features") -> dict[int, list[tuple[float, int, float]]]:
    """One-vs-rest linear SVMs (squared hinge loss, L2 penalty) for every group of ``df`` at once.

    For each group (a shard) and each class present in it, minimizes
    ``reg/2·|w|² + mean(max(0, 1 - y·(w·z + b))²)`` over standardized features ``z`` with
    Newton's method. Each iteration is one distributed pass over the rows (``mapInPandas``
    emits per-partition gradient and Hessian sums for every model, summed per model on the
    executors) plus one pass scoring a few step lengths. Coefficients are returned in the
    original feature scale, with the intercept as feature -1.
    """
    rows = df.select(F.col(group_col).cast("int").alias("grp"), F.col("label").cast("double").alias("label"),
                     features)
    n_rows = rows.count()
    dims = len(rows.select(features).first()[0]) if n_rows else 1
    rows = right_size(rows, n_rows * dims, 2_000_000).persist()
    out_schema = "grp int, cls double, vals array<double>"

    def stats_pass(batches):
        import pandas as pd
        acc: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby("grp"):
                x = np.stack(part[features].to_numpy())
                for c, cnt in part["label"].value_counts().items():
                    acc.setdefault((g, -1.0), np.zeros(2 * x.shape[1] + 1))
                    acc.setdefault((g, float(c)), np.zeros(1))[0] += cnt
                acc[(g, -1.0)] += np.concatenate([x.sum(0), (x * x).sum(0), [len(x)]])
        if acc:
            yield pd.DataFrame([{"grp": int(g), "cls": float(c), "vals": v.tolist()} for (g, c), v in acc.items()])

    stats = _sum_partials(rows.mapInPandas(stats_pass, out_schema))
    groups = sorted({g for g, _ in stats})
    scale = {}
    classes = {}
    for g in groups:
        v = stats[(g, -1.0)]
        d = (len(v) - 1) // 2
        n = v[-1]
        mean = v[:d] / n
        sd = np.sqrt(np.maximum(v[d:2 * d] / n - mean * mean, 0.0))
        scale[g] = (mean, np.where(sd > 0, sd, 1.0), sd > 0, n)
        classes[g] = sorted(c for gg, c in stats if gg == g and c >= 0)
    dim = len(next(iter(scale.values()))[0]) + 1
    theta = {(g, c): np.zeros(dim) for g in groups for c in classes[g]}

    def standardized(part, g):
        mean, sd, keep, _ = scale[g]
        z = (np.stack(part[features].to_numpy()) - mean) / sd * keep
        return np.hstack([z, np.ones((len(z), 1))])

    def newton_pass(batches, th=None):
        import pandas as pd
        acc: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby("grp"):
                z = standardized(part, g)
                lab = part["label"].to_numpy()
                for c in classes[g]:
                    if (g, c) not in th:
                        continue
                    y = np.where(lab == c, 1.0, -1.0)
                    m = y * (z @ th[(g, c)])
                    a = m < 1
                    r = 1.0 - m[a]
                    za = z[a]
                    grad = -2.0 * za.T @ (y[a] * r)
                    hess = 2.0 * za.T @ za
                    vals = np.concatenate([grad, hess.ravel(), [np.sum(r * r)]])
                    acc[(g, c)] = acc.get((g, c), 0) + vals
        if acc:
            yield pd.DataFrame([{"grp": int(g), "cls": float(c), "vals": v.tolist()} for (g, c), v in acc.items()])

    steps = np.array([1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.0])

    def search_pass(batches, th=None, dirs=None):
        import pandas as pd
        acc: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby("grp"):
                z = standardized(part, g)
                lab = part["label"].to_numpy()
                for c in classes[g]:
                    if (g, c) not in dirs:
                        continue
                    y = np.where(lab == c, 1.0, -1.0)
                    m0 = y * (z @ th[(g, c)])
                    dm = y * (z @ dirs[(g, c)])
                    losses = [np.sum(np.maximum(0.0, 1.0 - m0 - t * dm) ** 2) for t in steps]
                    acc[(g, c)] = acc.get((g, c), 0) + np.array(losses)
        if acc:
            yield pd.DataFrame([{"grp": int(g), "cls": float(c), "vals": v.tolist()} for (g, c), v in acc.items()])

    penalty = np.ones(dim)
    penalty[-1] = 0.0
    active = set(theta)
    for _ in range(max_iter):
        if not active:
            break
        th = {key: theta[key] for key in active}
        sums = _sum_partials(rows.mapInPandas(lambda it, th=th: newton_pass(it, th), out_schema))
        dirs, expect = {}, {}
        for key in list(active):
            g, _c = key
            n = scale[g][3]
            vals = sums.get(key, np.zeros(dim + dim * dim + 1))
            grad = reg * penalty * theta[key] + vals[:dim] / n
            hess = np.diag(reg * penalty + 1e-10) + vals[dim:dim + dim * dim].reshape(dim, dim) / n
            if np.linalg.norm(grad) < tol:
                active.discard(key)
                continue
            dirs[key] = -np.linalg.solve(hess, grad)
            expect[key] = (reg / 2 * np.sum(penalty * theta[key] ** 2) + vals[-1] / n, float(grad @ dirs[key]))
        if not dirs:
            break
        losses = _sum_partials(rows.mapInPandas(lambda it, th=th, d=dirs: search_pass(it, th, d), out_schema))
        for key, d in dirs.items():
            g, _c = key
            n = scale[g][3]
            f0, slope = expect[key]
            chosen = 0.0
            for t, loss in zip(steps, losses[key]):
                cand = theta[key] + t * d
                f = reg / 2 * np.sum(penalty * cand ** 2) + loss / n
                if t > 0 and f <= f0 + 1e-4 * t * slope:
                    chosen = t
                    break
            if chosen == 0.0:
                active.discard(key)
                continue
            theta[key] = theta[key] + chosen * d
            if chosen * np.linalg.norm(d) < tol:
                active.discard(key)
    rows.unpersist()
    result: dict[int, list[tuple[float, int, float]]] = {}
    for (g, c), th in theta.items():
        mean, sd, keep, _ = scale[g]
        w = th[:-1] / sd * keep
        b = th[-1] - float(np.sum(w * mean))
        result.setdefault(g, []).extend([(c, j, float(x)) for j, x in enumerate(w)] + [(c, -1, float(b))])
    return result


_MODEL_ROWS = "batch_id int, bucket long, w double"  # weights, or a batch's accuracy if it has a batch_id
_BIAS, _STEPS = -1, -2  # buckets that hold the intercept's weight and the number of steps so far


def _block_sgd(held_out, reg: float, order_col: str, id_col: str, n_buckets: int):
    """The task that trains on a block of batches: ordered per-example hinge-loss steps.

    It gets the examples and the weights that the block before it left, and returns the new weights
    and the accuracy on ``held_out`` after each batch. The weights are kept as ``scale · v`` so the
    shrink step costs O(1) per example.
    """
    def sgd(pdf, model):
        import pandas as pd
        positive, rows_of, example, buckets, values = held_out.value
        v = np.zeros(n_buckets)
        kept = dict(zip(model["bucket"][model["bucket"] < 0], model["w"][model["bucket"] < 0]))
        bias, t = kept.get(_BIAS, 0.0), int(kept.get(_STEPS, 0))
        own = model[model["bucket"] >= 0]
        v[own["bucket"].to_numpy()] = own["w"].to_numpy()
        accuracies = []
        for batch_id, batch in pdf.groupby("batch_id", sort=True):
            scale = 1.0
            for _, ex in batch.sort_values([order_col, id_col]).groupby([order_col, id_col], sort=True):
                yy = float(ex["y"].iloc[0])
                ok = ex["bucket"].notna().to_numpy()
                idx = ex["bucket"].to_numpy()[ok].astype(np.int64)
                val = ex["value"].to_numpy()[ok].astype(float)
                t += 1
                eta = 1.0 / (1.0 + reg * t)
                margin = yy * (scale * float(v[idx] @ val) + bias * BIAS_FEATURE)
                scale *= (1.0 - eta * reg)
                bias *= (1.0 - eta * reg)
                if margin < 1.0:
                    np.add.at(v, idx, eta * yy * val / scale)
                    bias += eta * yy * BIAS_FEATURE
            v *= scale
            margins = np.bincount(example, v[buckets] * values, rows_of.max(initial=-1) + 1)[rows_of] + bias * BIAS_FEATURE
            accuracies.append((batch_id, 0, float(((margins > 0) == positive).mean()) if len(positive) else 0.0))
        used = np.flatnonzero(v)
        weights = pd.DataFrame({"batch_id": None, "bucket": [_BIAS, _STEPS, *used.tolist()], "w": [bias, float(t), *v[used].tolist()]})
        return pd.concat([weights.astype({"batch_id": "Int32"}),
                          pd.DataFrame(accuracies, columns=["batch_id", "bucket", "w"]).astype({"batch_id": "Int32"})])
    return sgd


def _held_out_arrays(test: DataFrame, test_feats: DataFrame, id_col: str) -> tuple[np.ndarray, ...]:
    """The held-out set for the training tasks: labels and example number of each row, and all features."""
    rows = test.toPandas()
    feats = test_feats.select(id_col, "bucket", "value").toPandas()
    ids, rows_of = np.unique(rows[id_col].to_numpy(), return_inverse=True)
    known = rows["y"].notna().to_numpy()
    return ((rows["y"] > 0).to_numpy()[known], rows_of[known], np.searchsorted(ids, feats[id_col].to_numpy()),
            feats["bucket"].to_numpy().astype(np.int64), feats["value"].to_numpy(dtype=float))


def features_of(examples: DataFrame, feats: DataFrame, id_col: str, how: str = "inner") -> DataFrame:
    """Join examples with their features by a merge join.

    Features far outnumber examples, and a broadcast would collect them all on the driver.
    """
    return examples.join(feats.hint("merge"), id_col, how)


def train_online_hinge(spark: SparkSession, feats: DataFrame, examples: DataFrame, test_ids: DataFrame,
                       id_col: str = "newid", order_col: str = "idx", reg: float = 1e-4,
                       n_buckets: int = 2**18) -> list[dict]:
    """The history of :func:`online_hinge_model`: one entry per trained batch."""
    return online_hinge_model(spark, feats, examples, test_ids, id_col, order_col, reg, n_buckets)[0]


def predict_hinge(examples: DataFrame, feats: DataFrame, weights: DataFrame, id_col: str = "newid") -> DataFrame:
    """Add the margin ``m`` to each example, above 0 for the positive class.

    ``weights`` is a table of ``bucket, weight`` whose bucket -1 holds the intercept, which alone
    decides for examples without features.
    """
    intercept = weights.where("bucket = -1").first()["weight"]
    table = weights.where("bucket >= 0").withColumnRenamed("weight", "w")
    margins = _margins(feats, table, intercept / BIAS_FEATURE, id_col)
    return examples.join(margins, id_col, "left").withColumn("m", F.coalesce("m", F.lit(intercept)))


def online_hinge_model(spark: SparkSession, feats: DataFrame, examples: DataFrame, test_ids: DataFrame,
                       id_col: str = "newid", order_col: str = "idx", reg: float = 1e-4,
                       n_buckets: int = 2**18) -> tuple[list[dict], list[tuple[int, float]]]:
    """Train one linear hinge-loss model batch by batch with per-example SGD steps.

    One job trains ``BATCHES_PER_JOB`` batches: a task gets their examples with the current weights
    and visits them in ``order_col`` order, applying ``w ← (1 - ηλ)·w + η·y·x`` when
    ``y·(w·x + b) < 1`` with ``η = 1 / (1 + λ·t)``. After every batch it scores the held-out set, which
    each executor gets once and which must therefore be small. Weights go from job to job as Parquet in the
    checkpoint folder; the driver gets one accuracy per batch. Empty batches are skipped.

    Returns the history, with the seconds since training began, and the final ``(bucket, weight)``
    pairs: all non-zero weights and the intercept as bucket -1 (nothing if no batch was trained).
    The seconds of a batch are those until the batches of its job were scored. Features are written once
    in one folder per job, so each reads its own examples only.
    """
    y = (F.col("label") * 2 - 1).cast("double")
    test = test_ids.join(examples.select(id_col, y.alias("y")), id_col).persist()
    test_feats = features_of(test.select(id_col), feats, id_col).persist()
    n_test = test.count()
    n_test_pos = test.where(F.col("y") > 0).count()
    train = examples.where(F.col("batch_id").isNotNull()).select(id_col, order_col, "batch_id", y.alias("y")).persist()
    sizes = {r["batch_id"]: (r["n"], r["pos"]) for r in
             train.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum((F.col("y") > 0).cast("int")).alias("pos")).collect()}
    block = F.floor(F.col("batch_id") / BATCHES_PER_JOB).cast("int").alias("block")
    rows = materialize(features_of(train, feats, id_col, "left")
                       .select(block, "batch_id", id_col, order_col, "y", "bucket", "value"), "training-batches", "block")
    held_out = spark.sparkContext.broadcast(_held_out_arrays(test, test_feats, id_col))
    model = spark.createDataFrame([], _MODEL_ROWS)
    sgd = _block_sgd(held_out, reg, order_col, id_col, n_buckets)
    history, seen, seen_pos = [], 0, 0
    start = perf_counter()
    for block_id, group in groupby(sorted(sizes), lambda batch_id: batch_id // BATCHES_PER_JOB):
        own = list(group)
        before = model.where("batch_id is null").withColumn("block", F.lit(block_id))
        model = materialize(rows.where(F.col("block") == block_id).groupBy("block").cogroup(before.groupBy("block"))
                            .applyInPandas(sgd, _MODEL_ROWS), "classifier-weights")
        accuracies = [w for _, w in sorted((r["batch_id"], r["w"]) for r in model.where("batch_id is not null").collect())]
        for batch_id, accuracy in zip(own, accuracies, strict=True):
            seen += sizes[batch_id][0]
            seen_pos += sizes[batch_id][1]
            history.append({"batch_id": int(batch_id), "n_train": seen, "n_train_positive": seen_pos,
                            "n_test": n_test, "n_test_positive": n_test_pos, "accuracy": accuracy,
                            "seconds": perf_counter() - start})
    for cached in (test, test_feats, train):
        cached.unpersist()
    held_out.destroy()
    final = {int(r["bucket"]): r["w"] for r in model.where("batch_id is null").collect()}  # at most one row per bucket
    if not history:
        return history, []
    return history, [(-1, final[_BIAS] * BIAS_FEATURE)] + sorted((k, w) for k, w in final.items() if k >= 0)
