"""Model and score evaluation, distributions and audits over customer tables.

Metrics are plain aggregates; ROC-AUC and average precision need cumulative
counts over score order, which come from one row per distinct score value and
the bucketed running totals of `ordering` (no single-task global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import pct, safe_div
from orderlens.functions.lineage import materialize
from orderlens.operators.features import DEFAULT_CUTOFFS, FEATURE_COLUMNS, RATIO_COLUMNS
from orderlens.operators.ordering import running_totals, value_rank_pct
from orderlens.operators.scoring import with_scores


def score_label_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score: positives and negatives at that score."""
    return df.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"))


def ranking_metrics(df: DataFrame, score: str, label: str):
    """ROC-AUC (ties count half) and average precision as two scalar columns."""
    per = materialize(score_label_counts(df, score, label))
    asc = running_totals(per, "s", [], ["neg"], descending=False, prefix="asc_")
    desc = running_totals(per, "s", [], ["pos", "neg"], descending=True, prefix="desc_")
    n_pos = per.agg(F.sum("pos")).scalar()
    n_neg = per.agg(F.sum("neg")).scalar()
    # Negatives strictly below s = cumulative ascending negatives minus those at s.
    auc_num = asc.agg(F.sum(F.col("pos") * (F.col("asc_neg") - F.col("neg") + F.col("neg") * 0.5))).scalar()
    ap = desc.agg(F.sum(F.col("pos") * (F.col("desc_pos") / (F.col("desc_pos") + F.col("desc_neg"))))).scalar()
    auc = F.when((n_pos > 0) & (n_neg > 0), auc_num / (n_pos * n_neg))
    return auc, F.when(n_pos > 0, ap / n_pos).otherwise(F.lit(0.0))


def classifier_metrics(scored: DataFrame, score: str = "churn_probability", label: str = "churn_label",
                       threshold: float = 0.5) -> DataFrame:
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    base = scored.agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"),
        F.avg((F.col(score) - F.col(label)) ** 2).alias("brier"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_div(tp.cast("double"), tp + fp)
    recall = safe_div(tp.cast("double"), tp + fn)
    out = base.select("tp", "fp", "tn", "fn",
                      safe_div((tp + tn).cast("double"), tp + fp + tn + fn).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"), "brier")
    out = out.withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")))
    auc, ap = ranking_metrics(scored, score, label)
    return out.select("tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1",
                      auc.alias("roc_auc"), ap.alias("pr_auc"), "brier")


CLASSIFIER_METRICS_SQL = with_scores("""
WITH c AS (SELECT count(*) FILTER (WHERE churn_probability >= 0.5 AND churn_label = 1) AS tp,
                  count(*) FILTER (WHERE churn_probability >= 0.5 AND churn_label = 0) AS fp,
                  count(*) FILTER (WHERE churn_probability < 0.5 AND churn_label = 0) AS tn,
                  count(*) FILTER (WHERE churn_probability < 0.5 AND churn_label = 1) AS fn,
                  avg((churn_probability - churn_label) ^ 2) AS brier FROM scores),
r AS (SELECT churn_probability AS s, churn_label FROM scores),
pairs AS (SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS w, count(*) AS n
          FROM r a JOIN r b ON a.churn_label = 1 AND b.churn_label = 0),
per AS (SELECT s, sum(churn_label) AS pos, count(*) - sum(churn_label) AS neg FROM r GROUP BY 1),
cum AS (SELECT s, pos, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM per),
ap AS (SELECT sum(pos / (SELECT sum(pos) FROM per) * cp / (cp + cn)) AS ap FROM cum)
SELECT tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       CASE WHEN n > 0 THEN w / n END AS roc_auc, coalesce(ap, 0.0) AS pr_auc, brier
FROM c, pairs, ap
""")


def regression_metrics(pred: DataFrame, prediction: str, truth: str) -> DataFrame:
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col(prediction) - F.col(truth))).alias("mae"),
        F.sqrt(F.avg((F.col(prediction) - F.col(truth)) ** 2)).alias("rmse"),
        F.sum((F.col(prediction) - F.col(truth)) ** 2).alias("sse"),
        (F.var_pop(F.col(truth)) * F.count(F.lit(1))).alias("sst"),
        F.avg(prediction).alias("mean_prediction"), F.avg(truth).alias("mean_truth"))
    return agg.select("n", "mae", "rmse",
                      F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
                      "mean_prediction", "mean_truth")


def score_regression_metrics(scores: DataFrame, features: DataFrame) -> DataFrame:
    joined = scores.select("customer_id", "predicted_future_value").join(
        features.select("customer_id", "future_revenue_90d"), "customer_id")
    return regression_metrics(joined, "predicted_future_value", "future_revenue_90d")


REGRESSION_METRICS_SQL = with_scores("""
WITH j AS (SELECT s.predicted_future_value AS p, f.future_revenue_90d AS y FROM scores s JOIN features f USING (customer_id)),
m AS (SELECT avg(y) AS my FROM j)
SELECT count(*) AS n, avg(abs(p - y)) AS mae, sqrt(avg((p - y) ^ 2)) AS rmse,
       CASE WHEN sum((y - my) ^ 2) <> 0 THEN 1 - sum((p - y) ^ 2) / sum((y - my) ^ 2) END AS r2,
       avg(p) AS mean_prediction, avg(y) AS mean_truth FROM j, m
""")


def top_k_business_metrics(scores: DataFrame, k: int = 500) -> DataFrame:
    """Churners and churner risk captured by the k highest-risk customers (top-k report)."""
    order = [F.col("churn_probability").desc(), F.col("customer_id").asc()]
    top = scores.orderBy(*order).limit(int(k))
    all_churners = scores.agg(F.sum("churn_label")).scalar()
    all_risk = scores.agg(F.sum(F.when(F.col("churn_label") == 1, F.col("revenue_at_risk")))).scalar()
    agg = top.agg(F.count(F.lit(1)).alias("k"),
                  F.coalesce(F.sum("churn_label"), F.lit(0)).cast("long").alias("churners_captured"),
                  F.coalesce(F.sum(F.when(F.col("churn_label") == 1, F.col("revenue_at_risk"))), F.lit(0.0))
                  .alias("risk_captured"))
    return agg.select("k", "churners_captured",
                      safe_div(F.col("churners_captured").cast("double"), F.col("k")).alias("precision_at_k"),
                      safe_div(F.col("churners_captured").cast("double"), F.coalesce(all_churners, F.lit(0)))
                      .alias("recall_at_k"),
                      "risk_captured",
                      pct(F.col("risk_captured"), F.coalesce(all_risk, F.lit(0.0))).alias("risk_captured_pct"))


TOP_K_BUSINESS_METRICS_SQL = with_scores("""
WITH t AS (SELECT * FROM scores ORDER BY churn_probability DESC, customer_id LIMIT 500),
a AS (SELECT sum(churn_label) AS c, sum(revenue_at_risk) FILTER (WHERE churn_label = 1) AS r FROM scores),
g AS (SELECT count(*) AS k, coalesce(sum(churn_label), 0) AS cap,
             coalesce(sum(revenue_at_risk) FILTER (WHERE churn_label = 1), 0.0) AS risk FROM t)
SELECT k, cap AS churners_captured, CASE WHEN k > 0 THEN cap / k ELSE 0.0 END AS precision_at_k,
       CASE WHEN c > 0 THEN cap / c ELSE 0.0 END AS recall_at_k, risk AS risk_captured,
       CASE WHEN coalesce(r, 0) <> 0 THEN risk * 100.0 / r ELSE 0.0 END AS risk_captured_pct FROM g, a
""")


def misclassification_by_frequency(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    f = F.col("frequency")
    cohort = (F.when(f >= 10, "frequent (10+)").when(f >= 3, "regular (3-9)")
              .when(f >= 1, "occasional (1-2)").otherwise("none (0)"))
    pred = (F.col("churn_probability") >= threshold).cast("int")
    per = scores.groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(pred != F.col("churn_label")).alias("errors"),
        F.count_if((pred == 1) & (F.col("churn_label") == 0)).alias("false_positives"),
        F.count_if((pred == 0) & (F.col("churn_label") == 1)).alias("false_negatives"))
    fp, fn = F.col("false_positives"), F.col("false_negatives")
    return per.select("cohort", "customers", "errors", (F.col("errors") / F.col("customers")).alias("error_rate"),
                      "false_positives", "false_negatives",
                      F.when(fp > fn, "false positive").when(fp < fn, "false negative")
                      .otherwise("balanced").alias("dominant_failure"))


MISCLASSIFICATION_BY_FREQUENCY_SQL = with_scores("""
WITH c AS (SELECT CASE WHEN frequency >= 10 THEN 'frequent (10+)' WHEN frequency >= 3 THEN 'regular (3-9)'
                       WHEN frequency >= 1 THEN 'occasional (1-2)' ELSE 'none (0)' END AS cohort,
                  CAST(churn_probability >= 0.5 AS INTEGER) AS p, churn_label AS y FROM scores),
g AS (SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE p <> y) AS errors,
             count(*) FILTER (WHERE p = 1 AND y = 0) AS fp, count(*) FILTER (WHERE p = 0 AND y = 1) AS fn
      FROM c GROUP BY 1)
SELECT cohort, customers, errors, errors / customers AS error_rate, fp AS false_positives, fn AS false_negatives,
       CASE WHEN fp > fn THEN 'false positive' WHEN fp < fn THEN 'false negative' ELSE 'balanced' END AS dominant_failure
FROM g
""")


def spend_lorenz_curve(features: DataFrame) -> DataFrame:
    """Cumulative customer share against cumulative spend share, biggest spenders first."""
    buyers = features.where(F.col("monetary") > 0).select("customer_id", "monetary")
    n = buyers.agg(F.count(F.lit(1))).scalar()
    total = buyers.agg(F.sum("monetary")).scalar()
    ranked = running_totals(buyers, "monetary", ["customer_id"], ["monetary"], descending=True)
    return ranked.select(F.col("row_pos").cast("long").alias("rank"), "customer_id",
                         (F.col("row_pos") / n * 100.0).alias("cum_customer_pct"),
                         (F.col("cum_monetary") / total * 100.0).alias("cum_spend_pct"))


SPEND_LORENZ_CURVE_SQL = with_scores("""
WITH b AS (SELECT customer_id, monetary FROM features WHERE monetary > 0),
r AS (SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS rank,
             sum(monetary) OVER (ORDER BY monetary DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cs FROM b)
SELECT rank, customer_id, rank * 100.0 / (SELECT count(*) FROM b) AS cum_customer_pct,
       cs * 100.0 / (SELECT sum(monetary) FROM b) AS cum_spend_pct FROM r
""")


def rfm_percentile_ranks(features: DataFrame) -> DataFrame:
    base = features.select("customer_id")
    for col, out in (("recency", "recency_rank"), ("frequency", "frequency_rank"),
                     ("monetary", "monetary_rank")):
        base = base.join(value_rank_pct(features, "customer_id", col, out), "customer_id")
    return base


RFM_PERCENTILE_RANKS_SQL = with_scores("""
SELECT customer_id,
  (rank() OVER (ORDER BY recency) - 1 + (count(*) OVER (PARTITION BY recency) + 1) / 2.0) / count(*) OVER () AS recency_rank,
  (rank() OVER (ORDER BY frequency) - 1 + (count(*) OVER (PARTITION BY frequency) + 1) / 2.0) / count(*) OVER () AS frequency_rank,
  (rank() OVER (ORDER BY monetary) - 1 + (count(*) OVER (PARTITION BY monetary) + 1) / 2.0) / count(*) OVER () AS monetary_rank
FROM features
""")


def future_revenue_distribution(multi: DataFrame) -> DataFrame:
    """Per cutoff: zero share, centre, tail and top-1 %/5 % revenue concentration.

    Customers are counted per revenue first, as most of them have none. One ordering of these
    values per cutoff (bucketed running totals, highest first) gives both the
    top-k revenue sums and the order statistics the percentiles interpolate between.
    """
    y = F.col("future_revenue_90d")
    stats = multi.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.count_if(y == 0) * 100.0 / F.count(F.lit(1))).alias("zero_pct"),
        F.avg(y).alias("mean"), F.max(y).alias("max"), F.sum(y).alias("total"))
    values = multi.groupBy("cutoff", "future_revenue_90d").agg(F.count(F.lit(1)).alias("holders"), F.sum(y).alias("revenue"))
    ranked = running_totals(values, "future_revenue_90d", [], ["holders", "revenue"], descending=True, group=["cutoff"])
    # A handful of cutoffs: their counts are broadcast to every ranked row.
    j = ranked.join(F.broadcast(stats.select("cutoff", "customers")), "cutoff")

    def at(position, value):
        """`value` on the row that holds the customer at `position`, counted from the highest revenue."""
        return F.max(F.when((F.col("cum_holders") - F.col("holders") < position) & (position <= F.col("cum_holders")), value))

    aggs = []
    for name, share in (("top1", 0.01), ("top5", 0.05)):
        k = F.ceil(F.col("customers") * share)
        aggs.append(at(k, F.col("cum_revenue") - (F.col("cum_holders") - k) * y).alias(name))
    for name, q in (("median", 0.5), ("p95", 0.95), ("p99", 0.99)):
        h = (F.col("customers") - 1) * q
        lo_v, hi_v = at(F.col("customers") - F.floor(h), y), at(F.col("customers") - F.ceil(h), y)
        aggs.append((lo_v + F.max(h - F.floor(h)) * (hi_v - lo_v)).alias(name))
    tops = j.groupBy("cutoff").agg(*aggs)
    out = stats.join(tops, "cutoff", "left")
    return out.select("cutoff", "customers", "zero_pct", "mean", "median", "p95", "p99", "max", "total",
                      pct(F.coalesce("top1", F.lit(0.0)), F.col("total")).alias("top1_share"),
                      pct(F.coalesce("top5", F.lit(0.0)), F.col("total")).alias("top5_share"))


def leakage_audit(multi: DataFrame, clean: DataFrame, cutoffs=DEFAULT_CUTOFFS,
                  horizon_days: int = 90) -> DataFrame:
    """Recompute, for every (cutoff, customer) row, what each side of the cutoff allows."""
    purchases = clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled") & F.col("invoice_date").isNotNull())
    horizon = F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    arr = F.array(*[F.lit(c).cast("timestamp_ntz") for c in sorted(cutoffs)])
    lined = purchases.withColumn(
        "cutoff", F.explode(F.filter(arr, lambda c: F.col("invoice_date") <= c + horizon)))
    recomputed = lined.groupBy("cutoff", "customer_id").agg(
        F.max(F.when(F.col("invoice_date") <= F.col("cutoff"), F.col("invoice_date"))).alias("last_p"),
        F.coalesce(F.sum(F.when(F.col("invoice_date") > F.col("cutoff"), F.col("revenue"))), F.lit(0.0))
        .alias("future_rev"))
    j = multi.join(recomputed, ["cutoff", "customer_id"], "left")
    last_ok = F.col("last_p").isNull() | (F.col("last_p") <= F.col("cutoff"))
    target_ok = F.abs(F.col("future_revenue_90d") - F.coalesce("future_rev", F.lit(0.0))) <= 1e-6 * (
        1 + F.abs(F.col("future_revenue_90d")))
    churn_ok = (F.col("churn_label") == 1) == (F.col("future_orders_90d") == 0)
    ratios_ok = F.lit(True)
    for c in RATIO_COLUMNS:
        ratios_ok = ratios_ok & F.col(c).isNotNull()
    checks = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("customer_id").isNull()).alias("no_null_customer"),
        F.count_if(~(F.col("recency") >= 0)).alias("recency_non_negative"),
        F.count_if(~last_ok).alias("last_purchase_before_cutoff"),
        F.count_if(~target_ok).alias("target_matches_window"),
        F.count_if(~churn_ok).alias("churn_consistent"),
        F.count_if(~ratios_ok).alias("ratios_not_null"))
    per_cut = multi.groupBy("cutoff").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("cutoff")
    # A handful of cutoffs: the ordering window runs over one row per cutoff.
    falls = (per_cut.select((F.col("rows") < F.lag("rows").over(w)).alias("fell"))
             .agg(F.count_if("fell")).scalar())
    n_cut = per_cut.agg(F.count(F.lit(1))).scalar()
    names = ["no_null_customer", "recency_non_negative", "last_purchase_before_cutoff",
             "target_matches_window", "churn_consistent", "ratios_not_null"]
    rows = [F.struct(F.lit(nm).alias("check_name"), F.col("n").alias("rows_checked"),
                     F.col(nm).cast("long").alias("violations")) for nm in names]
    rows.append(F.struct(F.lit("rows_non_decreasing").alias("check_name"), n_cut.alias("rows_checked"),
                         F.coalesce(falls, F.lit(0)).cast("long").alias("violations")))
    return checks.select(F.inline(F.array(*rows)))


def feature_correlation_matrix(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric features (one aggregate pass)."""
    cols = columns or FEATURE_COLUMNS
    n = len(cols)
    aggs = []
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.corr(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c_{i}_{j}"))
    aggs += [F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)]
    both = features.agg(*aggs)
    pairs = []
    for i in range(n):
        for j in range(n):
            a, b = min(i, j), max(i, j)
            const = (F.col(f"s_{i}") == 0) | (F.col(f"s_{j}") == 0)
            val = F.when(const, F.lit(None).cast("double")).otherwise(
                F.lit(1.0) if i == j else F.col(f"c_{a}_{b}"))
            pairs.append(F.struct(F.lit(cols[i]).alias("feature_a"), F.lit(cols[j]).alias("feature_b"),
                                  val.alias("correlation")))
    return both.select(F.inline(F.array(*pairs)))


HIST_BINS = 20


def histogram(values: DataFrame, variable: str, col: str, scale: str) -> DataFrame:
    """20 equal-width bins from min to max (max in the last bin), all bins present."""
    x = F.col(col).cast("double")
    if scale == "log":
        x = F.log10(F.greatest(x, F.lit(1.0)))
    v = values.select(x.alias("x")).where(F.col("x").isNotNull())
    lo = v.agg(F.min("x")).scalar()
    hi = v.agg(F.max("x")).scalar()
    width = (hi - lo) / HIST_BINS
    idx = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width), F.lit(HIST_BINS - 1))).cast("int")
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = values.sparkSession.range(HIST_BINS).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select(F.lit(variable).alias("variable"), F.lit(scale).alias("scale"), "bin",
                    (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def value_histograms(positive: DataFrame, features: DataFrame) -> DataFrame:
    parts = []
    for var, df, col in (("price", positive, "price"), ("quantity", positive, "quantity"),
                         ("frequency", features, "frequency"), ("recency", features, "recency"),
                         ("monetary", features, "monetary")):
        for scale in ("linear", "log"):
            parts.append(histogram(df, var, col, scale))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

