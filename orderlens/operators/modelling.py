"""Churn, spend and segmentation models on customer features with Spark ML.

Preprocessing: the 26 numeric features standardised, country one-hot encoded
(unseen countries ignored). Splits are repeatable hash splits on the customer
id with seed 42: each row's bucket is a function of (id, seed) only, so a
split never needs a global sort and gives the same rows on every run; the
stratified split applies the same rate inside each churn class.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, PCA, StandardScaler, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rules
from orderlens.functions.lineage import materialize, store
from orderlens.operators.evaluation import classifier_metrics, regression_metrics, rfm_percentile_ranks
from orderlens.operators.ordering import running_totals
from orderlens.operators.features import FEATURE_COLUMNS

SEED = 42
TEST_SHARE = 0.2
CHURN_MODELS = ["dummy", "logistic_regression", "random_forest", "gradient_boosting"]
SPEND_MODELS = ["mean_baseline", "ridge", "huber", "random_forest", "gradient_boosting"]
SEGMENT_FEATURES = ["recency", "frequency", "monetary", "gross_revenue", "unique_products", "cancellation_rate"]


MODEL_PARTITIONS = 4
FIT_PARALLELISM = 4


def fit_all(fn, items, workers: int = FIT_PARALLELISM) -> list:
    """Run independent model fits concurrently from a small thread pool.

    Spark schedules jobs from several driver threads at once (as its own
    cross-validation does), so candidate models share the executors instead
    of waiting for each other; results keep the order of `items`.
    """
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def model_input(df: DataFrame, partitions: int | None = None, key: str = "customer_id") -> DataFrame:
    """Persist the rows of a model, dealt by `key` over a fixed number of partitions.

    Trees sample by partition, so the layout must not depend on row counts. Set
    `orderlens.model.partitions` in the session for large tables; the default suits a few million customers.
    """
    n = partitions or int(df.sparkSession.conf.get("orderlens.model.partitions", str(MODEL_PARTITIONS)))
    return df.repartition(n, key).sortWithinPartitions(key).persist()


def hash_bucket(key: str, seed: int = SEED, buckets: int = 10_000):
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(int(seed))), F.lit(buckets))


def split(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED, key: str = "customer_id",
          label: str | None = None):
    """Repeatable split by a hash of the key. With `label`, each of its classes gives `test_share` of its rows."""
    if label is None:
        tagged = df.withColumn("_test", hash_bucket(key, seed) < int(test_share * 10_000))
    else:
        hashed = df.withColumn("_h", F.xxhash64(F.col(key).cast("string"), F.lit(int(seed))).cast("double"))
        ranked = running_totals(hashed, "_h", [key], [], group=[label])
        sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
        tagged = ranked.join(sizes, label).withColumn("_test", F.col("row_pos") <= F.round(F.col("_n") * test_share))
        tagged = tagged.select(*df.columns, "_test")
    return tagged.where(~F.col("_test")).drop("_test"), tagged.where(F.col("_test")).drop("_test")


def preprocessing(numeric=FEATURE_COLUMNS, with_country: bool = True) -> list:
    stages = [VectorAssembler(inputCols=list(numeric), outputCol="_num", handleInvalid="keep"),
              StandardScaler(inputCol="_num", outputCol="_scaled", withMean=True, withStd=True)]
    inputs = ["_scaled"]
    if with_country:
        stages += [StringIndexer(inputCol="country", outputCol="_ci", handleInvalid="keep"),
                   OneHotEncoder(inputCol="_ci", outputCol="_co", dropLast=False, handleInvalid="keep")]
        inputs.append("_co")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features_vec"))
    return stages


def _class_weights(train: DataFrame, label: str) -> DataFrame:
    counts = train.groupBy(label).count()
    n = train.agg(F.count(F.lit(1))).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    w = counts.select(label, (n / (k * F.col("count"))).alias("_w"))
    return train.join(F.broadcast(w), label)


def fit_classifier(name: str, train: DataFrame, label: str = "churn_label", numeric=FEATURE_COLUMNS,
                   gbt_params: dict | None = None) -> PipelineModel | float:
    """Fit one candidate; the dummy returns the majority-class rate instead of a model."""
    if name == "dummy":
        rate = train.agg(F.avg(label)).first()[0] or 0.0
        return float(1.0 if rate >= 0.5 else 0.0)
    pre = preprocessing(numeric)
    if name == "logistic_regression":
        n = train.count()
        est = LogisticRegression(featuresCol="features_vec", labelCol=label, regParam=1.0 / max(n, 1),
                                 elasticNetParam=0.0, standardization=False, maxIter=200)
        return Pipeline(stages=pre + [est]).fit(train)
    if name == "random_forest":
        est = RandomForestClassifier(featuresCol="features_vec", labelCol=label, weightCol="_w", numTrees=100,
                                     seed=SEED)
        return Pipeline(stages=pre + [est]).fit(_class_weights(train, label))
    params = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1}
    params.update(gbt_params or {})
    est = GBTClassifier(featuresCol="features_vec", labelCol=label, seed=SEED, **params)
    return Pipeline(stages=pre + [est]).fit(train)


def predict_proba(model, df: DataFrame) -> DataFrame:
    if isinstance(model, float):
        return df.withColumn("score", F.lit(model))
    out = model.transform(df)
    return out.withColumn("score", vector_to_array("probability")[1]).drop(
        "_num", "_scaled", "_ci", "_co", "features_vec", "rawPrediction", "probability", "prediction")


def _metrics_row(name: str, scored: DataFrame, label: str) -> DataFrame:
    m = classifier_metrics(scored, score="score", label=label)
    return m.select(F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "brier",
                    "tp", "fp", "tn", "fn", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows"))


def _mark_best(metrics: DataFrame, order: list[str], metric: str) -> DataFrame:
    rows = metrics.collect()
    pos = {n: i for i, n in enumerate(order)}
    best = sorted(rows, key=lambda r: (-(r[metric] if r[metric] is not None else float("-inf")), pos[r["model"]]))[0]
    return metrics.withColumn("is_best", F.col("model") == F.lit(best["model"]))


CHURN_METRICS_SCHEMA = ("model string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
                        "pr_auc double, brier double, tp long, fp long, tn long, fn long, test_rows long")


def train_churn_model(features: DataFrame, label: str = "churn_label"):
    """Holdout metrics of the four churn candidates; returns (metrics, best model name, fitted models).

    The feature table is persisted once so the candidates and their metrics
    do not each recompute it from the raw lines.
    """
    data = model_input(features.fillna(0.0, FEATURE_COLUMNS))
    train, test = split(data, label="churn_label")

    def run(name):
        model = fit_classifier(name, train, label)
        return model, _metrics_row(name, predict_proba(model, test), label).collect()[0]

    fitted = fit_all(run, CHURN_MODELS)
    models = {name: f[0] for name, f in zip(CHURN_MODELS, fitted)}
    parts = [f[1] for f in fitted]
    metrics = features.sparkSession.createDataFrame([tuple(r) for r in parts], CHURN_METRICS_SCHEMA)
    metrics = _mark_best(metrics, CHURN_MODELS, "roc_auc")
    best = metrics.where("is_best").first()["model"]
    return metrics, best, models


def fit_regressor(name: str, train: DataFrame, target: str):
    if name == "mean_baseline":
        return float(train.agg(F.avg(target)).first()[0] or 0.0)
    pre = preprocessing()
    if name == "ridge":
        n = train.count()
        sd = train.agg(F.stddev_pop(target)).first()[0] or 1.0
        est = LinearRegression(featuresCol="features_vec", labelCol=target, regParam=100.0 * sd / max(n, 1),
                               elasticNetParam=0.0, solver="normal", standardization=False)
    elif name == "huber":
        est = LinearRegression(featuresCol="features_vec", labelCol=target, loss="huber", regParam=1e-4,
                               standardization=False, maxIter=200)
    elif name == "random_forest":
        est = RandomForestRegressor(featuresCol="features_vec", labelCol=target, numTrees=100, maxDepth=10, seed=SEED)
    else:
        est = GBTRegressor(featuresCol="features_vec", labelCol=target, maxIter=100, maxDepth=5, seed=SEED)
    return Pipeline(stages=pre + [est]).fit(train)


def predict_value(model, df: DataFrame) -> DataFrame:
    if isinstance(model, float):
        return df.withColumn("pred", F.lit(max(model, 0.0)))
    out = model.transform(df)
    return out.withColumn("pred", F.greatest(F.col("prediction"), F.lit(0.0))).drop(
        "_num", "_scaled", "_ci", "_co", "features_vec", "prediction")


def train_spend_model(features: DataFrame, target: str = "future_revenue_90d"):
    data = model_input(features.fillna(0.0, FEATURE_COLUMNS))
    train, test = split(data, seed=SEED)

    def run(name):
        model = fit_regressor(name, train, target)
        m = regression_metrics(predict_value(model, test), "pred", target).first()
        return model, (name, m["mae"], m["rmse"], m["r2"], m["n"])

    fitted = fit_all(run, SPEND_MODELS)
    models = {name: f[0] for name, f in zip(SPEND_MODELS, fitted)}
    parts = [f[1] for f in fitted]
    metrics = features.sparkSession.createDataFrame(parts, "model string, mae double, rmse double, r2 double, "
                                                           "test_rows long")
    metrics = _mark_best(metrics, SPEND_MODELS, "r2")
    best = metrics.where("is_best").first()["model"]
    return metrics, best, models


def segment_customers(features: DataFrame, k: int = 4, starts: int = 10):
    """k-means on the six scaled segmentation features, best of `starts` seeds, named by spend."""
    data = model_input(features.fillna(0.0, SEGMENT_FEATURES))
    pre = Pipeline(stages=[VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
                           StandardScaler(inputCol="_raw", outputCol="seg_vec", withMean=True, withStd=True)]).fit(data)
    scaled = pre.transform(data).cache()
    best = None
    for s in range(starts):
        m = KMeans(featuresCol="seg_vec", predictionCol="cluster", k=k, seed=SEED + s).fit(scaled)
        cost = m.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, m)
    model = best[1]
    assigned = model.transform(scaled)
    order = assigned.groupBy("cluster").agg(F.avg("monetary").alias("m")).orderBy(F.desc("m"), F.asc("cluster")).collect()
    names = {r["cluster"]: rules.SEGMENT_NAMES[i] if i < len(rules.SEGMENT_NAMES) else f"Segment {i + 1}"
             for i, r in enumerate(order)}
    mapping = F.create_map(*[F.lit(x) for c, nm in names.items() for x in (c, nm)])
    out = assigned.select("customer_id", F.col("cluster").cast("int"), mapping[F.col("cluster")].alias("segment_name"))
    return out, model, pre


def scores_from_models(features: DataFrame, churn_model, spend_model, segments: DataFrame) -> DataFrame:
    """Serving scores from fitted models and a segment assignment."""
    data = features.fillna(0.0, FEATURE_COLUMNS)
    p = predict_proba(churn_model, data).select("customer_id", F.col("score").alias("churn_probability"))
    v = predict_value(spend_model, data).select("customer_id", F.col("pred").alias("predicted_future_value"))
    j = p.join(v, "customer_id").join(segments.select("customer_id", "segment_name"), "customer_id")
    j = j.withColumn("revenue_at_risk", F.col("churn_probability") * F.col("predicted_future_value"))
    m = rules.thirty_day_measures(F.col("predicted_future_value"), F.col("revenue_at_risk"))
    return j.select("customer_id", "churn_probability", "predicted_future_value", "revenue_at_risk",
                    rules.risk_level(F.col("churn_probability")).alias("risk_level"),
                    *[c.alias(k) for k, c in m.items()], "segment_name")


def score_customers(features: DataFrame):
    """Scores from the chosen churn and spend models and the k-means segments."""
    _, best_c, churn_models = train_churn_model(features)
    _, best_s, spend_models = train_spend_model(features)
    segs, _, _ = segment_customers(features)
    return scores_from_models(features, churn_models[best_c], spend_models[best_s], segs)


def feature_importance_report(features: DataFrame, top: int = 15) -> DataFrame:
    _, best, models = train_churn_model(features)
    model = models[best]
    spark = features.sparkSession
    if isinstance(model, float):
        imp = [(c, 1.0 / (len(FEATURE_COLUMNS) + 1)) for c in FEATURE_COLUMNS + ["country"]]
    else:
        last = model.stages[-1]
        if hasattr(last, "featureImportances"):
            vals = last.featureImportances.toArray()
        else:
            vals = abs(last.coefficients.toArray())
        total = float(sum(vals)) or 1.0
        vals = [float(v) / total for v in vals]
        n = len(FEATURE_COLUMNS)
        imp = list(zip(FEATURE_COLUMNS, vals[:n])) + [("country", float(sum(vals[n:])))]
    df = spark.createDataFrame(imp, "feature string, importance double")
    ranked = df.orderBy(F.desc("importance"), F.asc("feature")).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int")
                         .alias("rank"), "feature", "importance")


def silhouette_sweep(features: DataFrame, ks=range(2, 9), starts: int = 10) -> DataFrame:
    data = model_input(features.fillna(0.0, SEGMENT_FEATURES))
    pre = Pipeline(stages=[VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
                           StandardScaler(inputCol="_raw", outputCol="seg_vec", withMean=True, withStd=True)]).fit(data)
    scaled = pre.transform(data).cache()
    ev = ClusteringEvaluator(featuresCol="seg_vec", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    rows = []
    for k in ks:
        best = None
        for s in range(starts):
            m = KMeans(featuresCol="seg_vec", predictionCol="cluster", k=k, seed=SEED + s).fit(scaled)
            if best is None or m.summary.trainingCost < best.summary.trainingCost:
                best = m
        rows.append((int(k), float(ev.evaluate(best.transform(scaled))), float(best.summary.trainingCost)))
    return features.sparkSession.createDataFrame(rows, "k int, silhouette double, within_ss double")


def rfm_pca_projection(features: DataFrame, scores: DataFrame) -> DataFrame:
    cols = ["recency", "frequency", "monetary"]
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    st = stats.select(F.struct(*stats.columns)).scalar()
    z = features.select("customer_id", *[F.when(st[f"s_{c}"] > 0, (F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"])
                                          .otherwise(0.0).alias(c) for c in cols])
    vec = VectorAssembler(inputCols=cols, outputCol="_z").transform(z)
    pca = PCA(k=2, inputCol="_z", outputCol="_pc").fit(vec)
    ev = [float(x) for x in pca.explainedVariance.toArray()]
    pcs = pca.transform(vec).select("customer_id", vector_to_array("_pc").alias("pc"))
    return (pcs.join(scores.select("customer_id", "segment_name"), "customer_id", "left")
            .select("customer_id", F.col("pc")[0].alias("pc1"), F.col("pc")[1].alias("pc2"),
                    F.lit(ev[0]).alias("explained_1"), F.lit(ev[1]).alias("explained_2"), "segment_name"))


GRID = [(100, 3, 0.1), (200, 3, 0.05), (100, 5, 0.1), (300, 4, 0.03)]


def _cut(multi: DataFrame, c) -> DataFrame:
    return model_input(multi.where(F.col("cutoff") == F.lit(c).cast("timestamp_ntz")).fillna(0.0, FEATURE_COLUMNS))


def churn_grid_search(multi: DataFrame, cutoffs) -> DataFrame:
    a, b = _cut(multi, cutoffs[0]), _cut(multi, cutoffs[1])
    def run(cfg):
        rounds, depth, step = cfg
        m = fit_classifier("gradient_boosting", a, gbt_params={"maxIter": rounds, "maxDepth": depth, "stepSize": step})
        auc = classifier_metrics(predict_proba(m, b), score="score", label="churn_label").first()["roc_auc"]
        return (rounds, depth, float(step), float(auc) if auc is not None else None)

    rows = fit_all(run, GRID)
    best = sorted(range(len(rows)), key=lambda i: (-(rows[i][3] or float("-inf")), i))[0]
    out = [(r[0], r[1], r[2], r[3], i == best) for i, r in enumerate(rows)]
    return multi.sparkSession.createDataFrame(out, "rounds int, depth int, step double, roc_auc double, is_best boolean")


def out_of_time_churn_evaluation(multi: DataFrame, cutoffs) -> DataFrame:
    schemes = [("oot", _cut(multi, cutoffs[0]).unionByName(_cut(multi, cutoffs[1])), _cut(multi, cutoffs[2]))]
    for tag, c in zip(["cutoff_a", "cutoff_b", "cutoff_c"], cutoffs):
        tr, te = split(_cut(multi, c), label="churn_label")
        schemes.append((tag, tr, te))

    def run(job):
        (tag, train, test), name = job
        model = fit_classifier(name, train)
        m = classifier_metrics(predict_proba(model, test), score="score", label="churn_label").first()
        return (tag, name, m["roc_auc"], m["pr_auc"], m["f1"], m["brier"], m["tp"] + m["fp"] + m["tn"] + m["fn"])

    parts = fit_all(run, [(sch, name) for sch in schemes for name in CHURN_MODELS])
    return multi.sparkSession.createDataFrame(
        parts, "scheme string, model string, roc_auc double, pr_auc double, f1 double, brier double, test_rows long")


def churn_calibration(multi: DataFrame, cutoffs, folds: int = 5) -> DataFrame:
    train = _cut(multi, cutoffs[0]).unionByName(_cut(multi, cutoffs[1]))
    test = _cut(multi, cutoffs[2])
    tf = train.withColumn("_fold", F.pmod(F.xxhash64(F.col("customer_id"), F.col("cutoff").cast("string"),
                                                     F.lit(SEED)), F.lit(folds)))
    margin = VectorAssembler(inputCols=["score"], outputCol="_m")

    def run(k):
        if k < 0:
            return materialize(predict_proba(fit_classifier("gradient_boosting", train), test)
                               .select("customer_id", "churn_label", "score"))
        fit_part, hold = tf.where(F.col("_fold") != k), tf.where(F.col("_fold") == k)
        m = fit_classifier("gradient_boosting", fit_part)
        lr = LogisticRegression(featuresCol="_m", labelCol="churn_label", regParam=0.0).fit(
            margin.transform(predict_proba(m, hold)))
        scored = lr.transform(margin.transform(predict_proba(m, test)))
        return materialize(scored.select("customer_id", vector_to_array("probability")[1].alias("_p")))

    outputs = fit_all(run, [-1] + list(range(folds)))
    raw = outputs[0]
    cal = test.select("customer_id", "churn_label").withColumn("_sum", F.lit(0.0))
    for p in outputs[1:]:
        cal = cal.join(p, "customer_id").select("customer_id", "churn_label", (F.col("_sum") + F.col("_p")).alias("_sum"))
    cal = cal.select("customer_id", "churn_label", (F.col("_sum") / folds).alias("score"))
    rows = []
    for name, scored in (("raw", raw), ("calibrated", cal)):
        m = classifier_metrics(scored, score="score", label="churn_label").first()
        mean_p = scored.agg(F.avg("score")).first()[0]
        rows.append((name, m["roc_auc"], m["pr_auc"], m["brier"], mean_p, m["tp"] + m["fp"] + m["tn"] + m["fn"]))
    return multi.sparkSession.createDataFrame(
        rows, "variant string, roc_auc double, pr_auc double, brier double, mean_probability double, test_rows long")


def revenue_formulation_audit(multi: DataFrame, cutoffs, target: str = "future_revenue_90d") -> DataFrame:
    jobs = []
    for c in cutoffs:
        train, test = split(_cut(multi, c))
        cap = train.agg(F.percentile(target, 0.99)).first()[0] or 0.0
        forms = {"raw": (F.col(target), None), "log1p": (F.log1p(target), "expm1"),
                 "log1p_capped_p99": (F.log1p(F.least(F.col(target), F.lit(cap))), "expm1")}
        for form, (expr, back) in forms.items():
            tr = train.withColumn("_y", expr)
            for name in ["ridge", "huber", "random_forest", "gradient_boosting"]:
                jobs.append((c, form, name, tr, test, back))

    def run(job):
        c, form, name, tr, test, back = job
        model = fit_regressor(name, tr, "_y")
        pred = predict_value(model, test)
        if back:
            pred = pred.withColumn("pred", F.greatest(F.expm1("pred"), F.lit(0.0)))
        m = regression_metrics(pred, "pred", target).first()
        return (c, form, name, m["mae"], m["rmse"], m["r2"], m["n"])

    rows = fit_all(run, jobs)
    return multi.sparkSession.createDataFrame(
        rows, "cutoff timestamp_ntz, formulation string, model string, mae double, rmse double, r2 double, test_rows long")


# ---- stored reports ------------------------------------------------------------

REPORT_SCHEMAS = {
    "churn": f"{CHURN_METRICS_SCHEMA}, is_best boolean",
    "spend": "model string, mae double, rmse double, r2 double, test_rows long, is_best boolean",
}
TASKS = {"churn": "Churn Classification", "spend": "Customer Value Regression"}
BENCHMARK_METRICS = {"churn": ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "brier"],
                     "spend": ["mae", "rmse", "r2"]}
LOWER_IS_BETTER = ["brier", "mae", "rmse"]


def model_benchmark(churn: DataFrame, spend: DataFrame) -> DataFrame:
    """Metric reports of both tasks as one row per task, model and metric, ranked within each metric."""
    long = [report.unpivot(["model", "is_best"], BENCHMARK_METRICS[task], "metric", "value")
            .select(F.lit(TASKS[task]).alias("task"), "*") for task, report in (("churn", churn), ("spend", spend))]
    rows = long[0].unionByName(long[1])
    better = F.when(F.col("metric").isin(LOWER_IS_BETTER), -F.col("value")).otherwise(F.col("value"))
    rank = F.rank().over(Window.partitionBy("task", "metric").orderBy(better.desc_nulls_last()))
    return rows.select("task", "model", "metric", "value", F.when(F.col("value").isNotNull(), rank).alias("metric_rank"),
                       "is_best")


def models_in_use(churn: DataFrame, spend: DataFrame) -> DataFrame:
    """The best model of each task with its training date and two leading metrics."""
    def best(report: DataFrame, task: str, first: str, second: str) -> DataFrame:
        return report.where("is_best").select(
            F.lit(TASKS[task]).alias("task"), F.col("model").alias("best_model"), F.current_date().alias("training_date"),
            F.lit(first).alias("metric_1"), F.col(first).alias("value_1"), F.lit(second).alias("metric_2"),
            F.col(second).alias("value_2"))

    return best(churn, "churn", "roc_auc", "f1").unionByName(best(spend, "spend", "r2", "mae"))


# ---- which features earn their place ---------------------------------------------

DERIVED_FEATURES = ["recency_acceleration", "spending_momentum", "product_diversity_ratio", "cancellation_revenue_ratio",
                    "purchase_frequency_rate"]
RANK_FEATURES = ["recency_rank", "frequency_rank", "monetary_rank"]
ABLATION_PARAMS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.05, "maxBins": 256}


def churn_feature_ablation(multi: DataFrame, cutoffs, top: int = 500, params: dict | None = None) -> DataFrame:
    """Boosted trees on growing feature sets, fitted on all cutoffs but the last and tested on that.

    A has country and the plain numeric features, B also those derived from several of them, C also the percentile
    ranks within each cutoff. All sets are leading parts of one feature vector.
    """
    plain = [c for c in FEATURE_COLUMNS if c not in DERIVED_FEATURES]
    numeric = plain + DERIVED_FEATURES + RANK_FEATURES
    sizes = {"A": 1 + len(plain), "B": 1 + len(plain) + len(DERIVED_FEATURES), "C": 1 + len(numeric)}
    multi = store(multi)
    parts = []
    for cutoff in cutoffs:
        rows = multi.where(F.col("cutoff") == F.lit(cutoff).cast("timestamp_ntz"))
        parts.append(rows.join(rfm_percentile_ranks(rows), "customer_id"))
    ranked = materialize(functools.reduce(DataFrame.unionByName, parts).fillna(0.0, numeric))
    last = F.col("cutoff") == F.lit(max(cutoffs)).cast("timestamp_ntz")
    country = StringIndexer(inputCol="country", outputCol="_country", handleInvalid="keep")
    vector = VectorAssembler(inputCols=["_country", *numeric], outputCol="_all")
    # Countries are numbered on the training rows alone; others share one number.
    prepare = Pipeline(stages=[country, vector]).fit(ranked.where(~last))
    train, test = (model_input(prepare.transform(rows).select("customer_id", "churn_label", "_all"))
                   for rows in (ranked.where(~last), ranked.where(last)))

    def run(name: str) -> tuple:
        cut = VectorSlicer(inputCol="_all", outputCol="features_vec", indices=list(range(sizes[name])))
        trees = GBTClassifier(featuresCol="features_vec", labelCol="churn_label", seed=SEED, **(params or ABLATION_PARAMS))
        model = Pipeline(stages=[cut, trees]).fit(train)
        scored = materialize(model.transform(test).select("customer_id", "churn_label",
                                                          vector_to_array("probability")[1].alias("score")))
        m = classifier_metrics(scored, score="score", label="churn_label").first()
        churners = m["tp"] + m["fn"]
        caught, listed = scored.orderBy(F.desc("score"), "customer_id").limit(top).agg(
            F.coalesce(F.sum("churn_label"), F.lit(0)), F.count(F.lit(1))).first()
        return (name, sizes[name], m["roc_auc"], m["pr_auc"], m["f1"], m["brier"], m["tp"] + m["fp"] + m["tn"] + m["fn"],
                churners, caught / listed if listed else 0.0, caught / churners if churners else 0.0)

    return multi.sparkSession.createDataFrame(
        fit_all(run, sizes), "feature_set string, inputs int, roc_auc double, pr_auc double, f1 double, brier double, "
                             "test_rows long, churners long, top_precision double, top_recall double")
