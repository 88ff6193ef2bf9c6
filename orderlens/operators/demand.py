"""Daily demand series per product, forecasting features, a moving-average
baseline backtest, per-product ridge forecasts with recursive 30-day
roll-out, short-series fallback, trend classification and demand reports.

Scale notes: lines are first reduced to one row per (product, day) with a
partial aggregate, so even a product holding a large share of lines becomes
at most one row per calendar day. Every window afterwards is partitioned by
product over that daily series. Model fitting is a single group-by of Gram
sums (one compact row per product); only those compact rows reach Python
(`mapInPandas`), never a product's raw history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import norm_code
from orderlens.functions.lineage import materialize, store
from orderlens.operators.cleaning import with_clean

LAGS = [1, 7, 14, 21, 28]
FEATURES = ["lag_1", "lag_7", "lag_14", "lag_21", "lag_28", "roll_mean_7", "roll_mean_14", "roll_mean_28",
            "roll_std_7", "roll_std_14", "roll_max_14", "weekday", "is_weekend", "month", "day_of_month",
            "price_lag_1"]
HORIZON = 30
BAND_Z = 1.44
MIN_DAYS = 60
MIN_FEATURE_ROWS = 35
RIDGE = 1e-3


def daily_demand_series(clean: DataFrame) -> DataFrame:
    """Gap-free daily units, mean price and orders per product between its first and last sale."""
    pos = (clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled") & F.col("invoice_date").isNotNull())
           .select(norm_code("stock_code").alias("stock_code"), F.to_date("invoice_date").alias("day"),
                   "quantity", "price", "invoice"))
    # Stored because the calendar and the series both read it; otherwise each would clean the lines anew.
    daily = store(pos.groupBy("stock_code", "day").agg(
        F.sum("quantity").alias("units"), F.avg("price").alias("price"), F.count_distinct("invoice").alias("orders")))
    span = daily.groupBy("stock_code").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select("stock_code", F.explode(F.sequence("lo", "hi")).alias("day"))
    full = calendar.join(daily, ["stock_code", "day"], "left")
    w_back = Window.partitionBy("stock_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    w_fwd = Window.partitionBy("stock_code").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    price = F.coalesce(F.last("price", ignorenulls=True).over(w_back),
                       F.first("price", ignorenulls=True).over(w_fwd))
    return full.select("stock_code", "day", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                       price.alias("price"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


DAILY_DEMAND_SERIES_SQL_BODY = """
WITH pos AS (SELECT upper(trim(stock_code)) AS stock_code, CAST(invoice_date AS DATE) AS day, quantity, price, invoice
             FROM clean WHERE quantity > 0 AND NOT is_cancelled AND invoice_date IS NOT NULL),
d AS (SELECT stock_code, day, sum(quantity) AS units, avg(price) AS price, count(DISTINCT invoice) AS orders
      FROM pos GROUP BY 1, 2),
cal AS (SELECT stock_code, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d GROUP BY 1),
f AS (SELECT cal.stock_code, cal.day, d.units, d.price, d.orders FROM cal LEFT JOIN d USING (stock_code, day))
SELECT stock_code, day, CAST(coalesce(units, 0) AS BIGINT) AS units,
       coalesce(last_value(price IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(price IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders
FROM f
"""


def demand_lag_features(series: DataFrame) -> DataFrame:
    """Lags, trailing rolling statistics (previous n days only) and calendar fields."""
    w = Window.partitionBy("stock_code").orderBy("day")
    u = F.col("units")
    cols = [F.lag(u, n).over(w).alias(f"lag_{n}") for n in LAGS]
    for n in (7, 14, 28):
        cols.append(F.avg(u).over(w.rowsBetween(-n, -1)).alias(f"roll_mean_{n}"))
    for n in (7, 14):
        prev = w.rowsBetween(-n, -1)
        cols.append(F.when(F.count(u).over(prev) >= 2, F.stddev_samp(u).over(prev))
                    .when(F.count(u).over(prev) == 1, F.lit(0.0)).alias(f"roll_std_{n}"))
    cols.append(F.max(u).over(w.rowsBetween(-14, -1)).alias("roll_max_14"))
    wd = F.weekday("day")
    return series.select(
        "stock_code", "day", "units", *cols, wd.cast("int").alias("weekday"), (wd >= 5).alias("is_weekend"),
        F.month("day").cast("int").alias("month"), F.dayofmonth("day").cast("int").alias("day_of_month"),
        F.lag("price").over(w).alias("price_lag_1"))


def _split(features: DataFrame) -> DataFrame:
    """Feature rows (lag_28 known) tagged with position and the validation flag per product."""
    rows = features.where(F.col("lag_28").isNotNull())
    w_count = Window.partitionBy("stock_code")
    w_desc = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    n_days = features.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_days"))
    tagged = (rows.join(n_days, "stock_code")
              .withColumn("n_rows", F.count(F.lit(1)).over(w_count))
              .withColumn("from_end", F.row_number().over(w_desc)))
    v = F.least(F.lit(30), F.floor(F.col("n_rows") * 0.25))
    return (tagged.where((F.col("n_days") >= MIN_DAYS) & (F.col("n_rows") >= MIN_FEATURE_ROWS))
            .withColumn("validation_days", v.cast("long"))
            .withColumn("is_validation", F.col("from_end") <= F.col("validation_days")))


def _errors(df: DataFrame, pred: str, key: str = "stock_code") -> DataFrame:
    y, p = F.col("units").cast("double"), F.col(pred)
    denom = F.abs(y) + F.abs(p)
    return df.groupBy(key).agg(
        F.avg(F.abs(y - p)).alias("mae"), F.sqrt(F.avg((y - p) ** 2)).alias("rmse"),
        F.coalesce(F.avg(F.when(denom > 0, F.abs(y - p) / (denom / 2.0) * 100.0)), F.lit(0.0)).alias("smape"))


def demand_baseline_backtest(features: DataFrame) -> DataFrame:
    """14-day moving average scored on each eligible product's validation days."""
    s = _split(features)
    val = s.where("is_validation")
    err = _errors(val, "roll_mean_14")
    meta = s.groupBy("stock_code").agg(F.first("n_days").alias("n_days"),
                                       F.first("validation_days").alias("validation_days"))
    return meta.join(err, "stock_code").select("stock_code", F.col("n_days").cast("long").alias("n_days"),
                                               "validation_days", "mae", "rmse", "smape")


def _feature_array(prefix: str = ""):
    return F.array(*[F.col(prefix + f).cast("double") for f in FEATURES])


def fit_ridge_per_product(features: DataFrame) -> DataFrame:
    """Ridge coefficients per eligible product, fitted on rows before its validation window.

    The rows of a product are its days, at most one per calendar day. All its sums of squares and products
    come from one matrix product, which takes far less time than a column for each of them.
    """
    rows = _split(features).where(~F.col("is_validation")).select(
        "stock_code", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES],
        F.col("units").cast("double").alias("units"))

    def solve(table: pa.Table) -> pa.Table:
        x = np.column_stack([table.column(f).to_numpy() for f in FEATURES])
        y, n = table.column("units").to_numpy(), table.num_rows
        mx, my = x.mean(axis=0), y.mean()
        cxx, cxy = x.T @ x - n * np.outer(mx, mx), x.T @ y - n * mx * my
        scale = np.diag(cxx)
        reg = cxx + RIDGE * np.diag(np.where(scale > 0, scale, 1.0))
        beta = np.linalg.pinv(reg, rcond=1e-12, hermitian=True) @ cxy
        return pa.table({"stock_code": table.column("stock_code").slice(0, 1), "intercept": [float(my - mx @ beta)],
                         "coef": pa.array([beta.tolist()], pa.list_(pa.float64()))})

    return rows.groupBy("stock_code").applyInArrow(solve, "stock_code string, intercept double, coef array<double>")


def _predict(df: DataFrame, model: DataFrame) -> DataFrame:
    j = df.join(model, "stock_code")
    dot = F.aggregate(F.zip_with(F.col("coef"), _feature_array(), lambda a, b: a * b), F.lit(0.0),
                      lambda acc, v: acc + v)
    return j.withColumn("pred", F.greatest(F.lit(0.0), F.col("intercept") + dot))


FORECAST_SCHEMA = T.StructType([
    T.StructField("stock_code", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("day", T.DateType()), T.StructField("units", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("beats_baseline", T.BooleanType()),
])


def demand_forecast_30d(features: DataFrame, series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Recursive daily forecast for every eligible product with widening bands.

    Each forecast day is an input of the next ones, so a model with large coefficients could grow without end. No day
    is therefore forecast above the product's highest daily units so far.
    """
    model = materialize(fit_ridge_per_product(features))  # one row per product, read three times below
    s = _split(features)
    val = _predict(s.where("is_validation"), model)
    resid = val.groupBy("stock_code").agg(
        F.greatest(F.lit(0.5), F.coalesce(F.stddev_pop(F.col("units") - F.col("pred")), F.lit(0.0))).alias("sigma"),
        F.avg(F.abs(F.col("units") - F.col("pred"))).alias("model_mae"),
        F.avg(F.abs(F.col("units") - F.col("roll_mean_14"))).alias("base_mae"))
    peak = series.groupBy("stock_code").agg(F.max("units").cast("double").alias("peak"))
    # The recursion needs only the last 28 days and the last price of each product.
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    tail = (series.join(model.select("stock_code"), "stock_code", "left_semi")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 28)
            .groupBy("stock_code").agg(
                F.sort_array(F.collect_list(F.struct("day", "units"))).alias("hist"),
                F.max_by("price", "day").alias("last_price"), F.max("day").alias("last_day")))
    compact = (tail.join(model, "stock_code").join(resid, "stock_code").join(peak, "stock_code")
               .select("stock_code", F.col("hist.units").alias("hist"), "last_price", "last_day", "intercept",
                       "coef", "sigma", "peak", (F.col("model_mae") < F.col("base_mae")).alias("beats_baseline")))

    def roll(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            h = np.array(pdf["hist"].tolist(), dtype=float)  # one row per product, all rolled out together
            coef = np.array(pdf["coef"].tolist(), dtype=float)
            intercept, price, sigma, peak = (pdf[c].to_numpy(float) for c in ("intercept", "last_price", "sigma", "peak"))
            start = pd.DatetimeIndex(pd.to_datetime(pdf["last_day"]))
            for step in range(1, horizon + 1):
                day = start + pd.Timedelta(days=step)
                feats = np.column_stack([
                    h[:, -1], h[:, -7], h[:, -14], h[:, -21], h[:, -28],
                    h[:, -7:].mean(axis=1), h[:, -14:].mean(axis=1), h.mean(axis=1),
                    h[:, -7:].std(axis=1, ddof=1), h[:, -14:].std(axis=1, ddof=1), h[:, -14:].max(axis=1),
                    day.weekday, day.weekday >= 5, day.month, day.day, price])
                pred = intercept + (coef * feats).sum(axis=1)
                units = np.where(pred > 0, np.minimum(pred, peak), 0.0)
                width = BAND_Z * sigma * (1 + 0.015 * step)
                yield pd.DataFrame({
                    "stock_code": pdf["stock_code"].to_numpy(), "step": step, "day": day.date, "units": units,
                    "lower": np.maximum(0.0, units - width), "upper": units + width,
                    "beats_baseline": pdf["beats_baseline"].to_numpy(bool)})
                h = np.column_stack([h[:, 1:], units])

    return compact.where(F.size("hist") == 28).mapInPandas(roll, FORECAST_SCHEMA)


def model_table(features: DataFrame, data_set: str) -> DataFrame:
    """Per-product ridge models keyed by data set and product, ready to persist."""
    return fit_ridge_per_product(features).select(F.lit(data_set).alias("data_set"), "stock_code",
                                                  "intercept", "coef", F.lit(FEATURES).alias("features"))


def short_series_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Mean of the last 14 series days (all if fewer) held for 30 days, band +-1.44 sample std."""
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    last = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 14)
    stats = last.groupBy("stock_code").agg(
        F.avg("units").alias("m"), F.count(F.lit(1)).alias("k"), F.stddev_samp("units").alias("sd"),
        F.max("day").alias("last_day"))
    sd = F.when(F.col("k") >= 2, F.col("sd")).otherwise(F.lit(1.0))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    out = stats.select("stock_code", "m", sd.alias("s"), "last_day", F.explode(steps).alias("step"))
    return out.select("stock_code", F.col("step").cast("int"), F.date_add("last_day", F.col("step")).alias("day"),
                      F.col("m").cast("double").alias("units"),
                      F.greatest(F.lit(0.0), F.col("m") - BAND_Z * F.col("s")).alias("lower"),
                      (F.col("m") + BAND_Z * F.col("s")).alias("upper"))


def trend_columns(values):
    """Trend rule over an ordered array column of daily units (at most 30 values)."""
    n = F.size(values)
    k = F.greatest(F.lit(1), F.least(F.lit(7), F.floor(n / 3).cast("int")))
    first = F.aggregate(F.slice(values, 1, k), F.lit(0.0), lambda a, v: a + v) / k
    last = F.aggregate(F.slice(values, n - k + 1, k), F.lit(0.0), lambda a, v: a + v) / k
    change = last - first
    pct = F.least(F.lit(500.0), F.greatest(F.lit(-100.0), change / F.greatest(first, F.lit(1.0)) * 100.0))
    direction = (F.when((F.abs(change) < 0.5) | (F.abs(pct) < 5), "Stable")
                 .when(pct > 0, "Rising").otherwise("Falling"))
    return n, first, last, pct, direction


def demand_trend_momentum(series: DataFrame) -> DataFrame:
    """Rising / Falling / Stable from the first and last week of each product's last 30 days."""
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    last = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 30)
    arr = last.groupBy("stock_code").agg(F.sort_array(F.collect_list(F.struct("day", "units"))).alias("a"))
    vals = F.transform(F.col("a.units"), lambda v: v.cast("double"))
    n, first, lastm, pct, direction = trend_columns(vals)
    return arr.select("stock_code", n.cast("int").alias("n"), first.alias("first_mean"),
                      lastm.alias("last_mean"), pct.alias("pct_change"), direction.alias("direction"))


def combined_forecast(features: DataFrame, series: DataFrame) -> DataFrame:
    """Model forecast where a product is eligible, the short-series forecast otherwise."""
    model_fc = demand_forecast_30d(features, series).drop("beats_baseline")
    short = short_series_forecast(series).join(model_fc.select("stock_code").distinct(), "stock_code", "left_anti")
    return model_fc.unionByName(short)


def _demand_rows(clean: DataFrame, series: DataFrame, forecast: DataFrame) -> DataFrame:
    totals = (clean.where((F.col("quantity") > 0) & ~F.col("is_cancelled"))
              .groupBy(norm_code("stock_code").alias("stock_code")).agg(F.sum("quantity").alias("total_units")))
    latest = series.agg(F.max("day")).scalar()
    recent = (series.where(F.col("day") > F.date_sub(latest, 30)).groupBy("stock_code")
              .agg(F.sum("units").alias("recent_30d_units")))
    fc = forecast.groupBy("stock_code").agg(
        F.sum("units").alias("forecast_30d"),
        F.sort_array(F.collect_list(F.struct("step", "units"))).alias("fc"))
    vals = F.col("fc.units")
    _, _, _, _, direction = trend_columns(vals)
    base = totals.join(recent, "stock_code", "left").join(fc, "stock_code", "left")
    action = (F.when(direction == "Rising", "Increase stock ahead of rising demand")
              .when(direction == "Falling", "Reduce orders; demand is falling")
              .otherwise("Keep current replenishment"))
    return base.select("stock_code", F.col("total_units").cast("long").alias("total_units"),
                       F.coalesce("recent_30d_units", F.lit(0)).cast("long").alias("recent_30d_units"),
                       F.coalesce("forecast_30d", F.lit(0.0)).alias("forecast_30d"),
                       F.when(F.col("fc").isNull(), "Stable").otherwise(direction).alias("direction"),
                       F.when(F.col("fc").isNull(), "Keep current replenishment").otherwise(action).alias("action"))


def product_demand_list(clean: DataFrame, series: DataFrame, forecast: DataFrame, n: int | None = 50) -> DataFrame:
    """Top n products by clean purchase quantity (all when n is None) with forecast and trend."""
    rows = _demand_rows(clean, series, forecast)
    if n is None:
        return rows
    return rows.orderBy(F.desc("total_units"), F.asc("stock_code")).limit(int(n))


def demand_summary(demand_rows: DataFrame, backtest: DataFrame, forecast_30d: DataFrame,
                   features: DataFrame) -> DataFrame:
    """Forecasting summary over all products."""
    model = fit_ridge_per_product(features)
    val = _predict(_split(features).where("is_validation"), model)
    model_err = _errors(val, "pred")
    beats = forecast_30d.groupBy("stock_code").agg(F.max(F.col("beats_baseline").cast("int")).alias("b"))
    mean_mae = model_err.agg(F.avg("mae")).scalar()
    mean_smape = model_err.agg(F.avg("smape")).scalar()
    beat_pct = beats.agg(F.avg("b") * 100.0).scalar()
    return demand_rows.agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("forecast_30d"), F.lit(0.0)).alias("forecast_units"),
        F.count_if(F.col("direction") == "Rising").alias("rising"),
        F.count_if(F.col("direction") == "Falling").alias("falling"),
        F.count_if(F.col("direction") == "Stable").alias("stable"),
    ).select("*", mean_mae.alias("mean_mae"), mean_smape.alias("mean_smape"),
             F.coalesce(beat_pct, F.lit(0.0)).alias("beat_baseline_pct"))


def product_demand_detail(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Last 60 actual days followed by the 30 forecast days, one long series per product."""
    w = Window.partitionBy("stock_code").orderBy(F.desc("day"))
    actual = (series.join(forecast.select("stock_code").distinct(), "stock_code", "left_semi")
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 60)
              .select("stock_code", "day", F.lit("actual").alias("kind"), F.col("units").cast("double").alias("units"),
                      F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")))
    fc = forecast.select("stock_code", "day", F.lit("forecast").alias("kind"), "units", "lower", "upper")
    return actual.unionByName(fc)


def _series_sql(body: str) -> str:
    """DuckDB query with `clean` and `series` (the daily demand series) CTEs in scope."""
    series = DAILY_DEMAND_SERIES_SQL_BODY.strip()
    inner = series[len("WITH "):] if series.upper().startswith("WITH ") else series
    head, select = inner.rsplit("SELECT stock_code, day, CAST(coalesce(units", 1)
    series_cte = head.rstrip() + ",\nseries AS (SELECT stock_code, day, CAST(coalesce(units" + select + ")"
    return with_clean("WITH " + series_cte + ",\n" + body.strip()[5:] if body.strip().upper().startswith("WITH ")
                      else "WITH " + series_cte + "\n" + body.strip())


DEMAND_TREND_MOMENTUM_SQL = _series_sql("""
WITH last AS (SELECT stock_code, units, row_number() OVER (PARTITION BY stock_code ORDER BY day DESC) AS r,
                     count(*) OVER (PARTITION BY stock_code) AS len FROM series),
x AS (SELECT stock_code, units, least(len, 30) - r + 1 AS pos, least(len, 30) AS n FROM last WHERE r <= 30),
k AS (SELECT stock_code, n, greatest(1, least(7, n // 3)) AS k FROM x GROUP BY stock_code, n),
m AS (SELECT x.stock_code, k.n, avg(units) FILTER (WHERE pos <= k.k) AS first_mean,
             avg(units) FILTER (WHERE pos > k.n - k.k) AS last_mean FROM x JOIN k USING (stock_code) GROUP BY 1, 2),
p AS (SELECT *, last_mean - first_mean AS change,
             least(500.0, greatest(-100.0, (last_mean - first_mean) / greatest(first_mean, 1.0) * 100.0)) AS pct FROM m)
SELECT stock_code, CAST(n AS INTEGER) AS n, first_mean, last_mean, pct AS pct_change,
       CASE WHEN abs(change) < 0.5 OR abs(pct) < 5 THEN 'Stable' WHEN pct > 0 THEN 'Rising' ELSE 'Falling' END AS direction
FROM p
""")

SHORT_SERIES_FORECAST_SQL = _series_sql("""
WITH last AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day DESC) AS r FROM series),
s AS (SELECT stock_code, avg(units) AS m, CASE WHEN count(*) >= 2 THEN stddev_samp(units) ELSE 1.0 END AS sd,
             max(day) AS last_day FROM last WHERE r <= 14 GROUP BY 1)
SELECT stock_code, CAST(step AS INTEGER) AS step, CAST(last_day + INTERVAL (step) DAY AS DATE) AS day,
       CAST(m AS DOUBLE) AS units, greatest(0.0, m - 1.44 * sd) AS lower, m + 1.44 * sd AS upper
FROM s, range(1, 31) t(step)
""")

DEMAND_LAG_FEATURES_SQL = _series_sql("""
SELECT stock_code, day, units,
  lag(units, 1) OVER w AS lag_1, lag(units, 7) OVER w AS lag_7, lag(units, 14) OVER w AS lag_14,
  lag(units, 21) OVER w AS lag_21, lag(units, 28) OVER w AS lag_28,
  avg(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
  avg(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_mean_14,
  avg(units) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28,
  CASE WHEN count(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 2
       THEN stddev_samp(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
       WHEN count(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 1 THEN 0.0 END AS roll_std_7,
  CASE WHEN count(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) >= 2
       THEN stddev_samp(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
       WHEN count(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 1 THEN 0.0 END AS roll_std_14,
  max(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_max_14,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday, isodow(day) >= 6 AS is_weekend, CAST(month(day) AS INTEGER) AS month,
  CAST(day(day) AS INTEGER) AS day_of_month, lag(price) OVER w AS price_lag_1
FROM series WINDOW w AS (PARTITION BY stock_code ORDER BY day)
""")


DEMAND_BASELINE_BACKTEST_SQL = _series_sql("""
WITH lagged AS (SELECT stock_code, day, units, lag(units, 28) OVER w AS lag_28,
                  avg(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rm14,
                  count(*) OVER (PARTITION BY stock_code) AS n_days
           FROM series WINDOW w AS (PARTITION BY stock_code ORDER BY day)),
r AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n_rows,
             row_number() OVER (PARTITION BY stock_code ORDER BY day DESC) AS from_end
      FROM lagged WHERE lag_28 IS NOT NULL),
e AS (SELECT *, least(30, floor(n_rows * 0.25)) AS v FROM r WHERE n_days >= 60 AND n_rows >= 35),
val AS (SELECT * FROM e WHERE from_end <= v)
SELECT stock_code, CAST(any_value(n_days) AS BIGINT) AS n_days, CAST(any_value(v) AS BIGINT) AS validation_days,
       avg(abs(units - rm14)) AS mae, sqrt(avg((units - rm14) ^ 2)) AS rmse,
       coalesce(avg(CASE WHEN abs(units) + abs(rm14) > 0
                         THEN abs(units - rm14) / ((abs(units) + abs(rm14)) / 2) * 100 END), 0.0) AS smape
FROM val GROUP BY stock_code
""")
