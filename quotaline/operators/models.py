"""Learned scores: deal win probability and a next-month bookings forecast.

Features are built with ordinary joins and aggregations at the deal or
rep-month grain, and the models are Spark ML estimators (logistic and
linear regression), which train by distributed gradient aggregation, so
neither the training rows nor the scored rows pass through the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import LOST, WON, is_open
from quotaline.operators.activity import DEFAULT_AS_OF, quota_months
from quotaline.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Estimators pass over their input several times (indexers, scaler, each
    optimizer iteration); reading a checkpoint avoids recomputing the joins
    behind it on every pass, and survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

DEAL_CATEGORIES = ("region", "product_type")
DEAL_NUMERIC = ("log_value", "account_meetings", "account_proposals",
                "account_activities", "account_reps", "rep_prior_deals")


def known_before(daily: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Running totals of ``daily`` (``key``, ``day``, counts) before each day of ``asked``.

    Both sides hold at most one row per key and day, so even the busiest key
    has no more rows to order than there are days.
    """
    counts = [c for c in daily.columns if c not in (key, "day")]
    days = daily.withColumn("_asked", F.lit(False)).unionByName(
        asked.select(key, "day", F.lit(True).alias("_asked")), allowMissingColumns=True)
    days = days.groupBy(key, "day").agg(F.max("_asked").alias("_asked"), *(F.sum(c).alias(c) for c in counts))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns({c: F.sum(c).over(earlier) for c in counts}).where("_asked").drop("_asked")


def account_history(activity: DataFrame) -> DataFrame:
    """Per account and day: meetings, proposals, all activities and reps seen for the first time."""
    rows = activity.where(F.col("account_id").isNotNull() & F.col("activity_date").isNotNull())
    per_rep = rows.groupBy("account_id", "rep_id", F.col("activity_date").alias("day")).agg(
        F.count_if(F.col("activity_type") == "meeting").alias("account_meetings"),
        F.count_if(F.col("activity_type") == "proposal_sent").alias("account_proposals"),
        F.count(F.lit(1)).alias("account_activities"))
    first = F.min("day").over(Window.partitionBy("account_id", "rep_id")) == F.col("day")
    return per_rep.withColumn("account_reps", first.cast("int")).groupBy("account_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("account_meetings", "account_proposals", "account_activities", "account_reps")))


def deal_features(deals: DataFrame, activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per deal: its value, and what was known of its account and rep when it was created.

    Only activity and deals dated before the day of creation count, so what happened
    later, such as the meetings that closed the deal, can't give its outcome away.
    A deal without a creation date has no history.
    """
    dated = deals.where(F.col("created_date").isNotNull()).withColumn("day", F.col("created_date"))
    engagement = known_before(account_history(activity), dated.select("account_id", "day").distinct(), "account_id")
    per_day = dated.groupBy("rep_id", "day").agg(F.count(F.lit(1)).alias("rep_prior_deals"))
    rep_volume = known_before(per_day, per_day, "rep_id")
    known = accounts.select("account_id", F.lit(1.0).alias("known_account"))
    out = (deals.withColumn("day", F.col("created_date"))
           .join(engagement, ["account_id", "day"], "left").join(rep_volume, ["rep_id", "day"], "left")
           .join(known, "account_id", "left").drop("day")
           .withColumns({
               "log_value": F.log1p(F.greatest(F.coalesce(F.col("booking_value").cast("double"),
                                                          F.lit(0.0)), F.lit(0.0))),
               "region": F.coalesce("region", F.lit("unknown")),
               "product_type": F.coalesce("product_type", F.lit("unknown")),
               "known_account": F.coalesce("known_account", F.lit(0.0)),
           }))
    return out.fillna(0, subset=list(DEAL_NUMERIC[1:]))


def _win_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
           for c in DEAL_CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in DEAL_CATEGORIES],
                        outputCols=[f"{c}_vec" for c in DEAL_CATEGORIES], handleInvalid="keep")
    raw = VectorAssembler(inputCols=[*DEAL_NUMERIC, "known_account"], outputCol="raw",
                          handleInvalid="keep")
    scaled = StandardScaler(inputCol="raw", outputCol="scaled")
    feats = VectorAssembler(inputCols=["scaled", *[f"{c}_vec" for c in DEAL_CATEGORIES]],
                            outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, enc, raw, scaled, feats, lr])


def closed_training_rows(features: DataFrame) -> DataFrame:
    closed = features.where(F.col("booking_status").isin(WON, LOST))
    return closed.withColumn("label", (F.col("booking_status") == WON).cast("double"))


def fit_win_model(features: DataFrame) -> PipelineModel:
    """Logistic regression on closed deals: won (1) against lost (0)."""
    return _win_pipeline().fit(closed_training_rows(features))


def deal_win_probability(deals: DataFrame, activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open deals scored with the probability of being won."""
    feats = materialize(deal_features(deals, activity, accounts))
    model = fit_win_model(feats)
    scored = model.transform(feats.where(is_open()))
    out = scored.select(
        "deal_id", "account_id", "rep_id", "stage", "booking_status",
        F.col("booking_value").cast("decimal(18,2)").alias("booking_value"),
        vector_to_array("probability")[1].alias("win_probability"))
    return out


def evaluate_win_model(deals: DataFrame, activity: DataFrame, accounts: DataFrame,
                       seed: int = 7, test_fraction: float = 0.25) -> dict:
    """Held-out quality: AUC and log loss against the base-rate predictor."""
    rows = closed_training_rows(materialize(deal_features(deals, activity, accounts)))
    train, test = rows.randomSplit([1 - test_fraction, test_fraction], seed)
    model = _win_pipeline().fit(train)
    pred = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    base = train.agg(F.avg("label")).first()[0]
    stats = pred.agg(F.avg(_log_loss(F.col("p"))).alias("model"),
                     F.avg(_log_loss(F.lit(base))).alias("base"),
                     F.count(F.lit(1)).alias("n")).first()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(pred)
    return {"auc": auc, "log_loss": stats["model"], "base_log_loss": stats["base"],
            "rows": stats["n"]}


def _log_loss(p: F.Column, eps: float = 1e-9) -> F.Column:
    """Per-row log loss of probability ``p`` against the 0/1 ``label``."""
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(F.col("label") * F.log(clipped) + (1 - F.col("label")) * F.log(1 - clipped))


def _month_index(d: str) -> F.Column:
    """Months since year 0, so calendar neighbours differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


FORECAST_FEATURES = ("won_0", "won_1", "won_2", "calls_0", "meetings_0", "proposals_0",
                     "quota_next", "month_of_year")


def rep_month_history(deals: DataFrame, activity: DataFrame, quota: DataFrame) -> DataFrame:
    """Rep-month rows with lagged bookings, activity, next month's quota and target.

    Months are indexed as year * 12 + month so lags and the target look at the
    calendar neighbour, not the previous row; a missing month counts as zero.
    """
    wins = (deals.where((F.col("booking_status") == WON) & F.col("booking_date").isNotNull())
            .groupBy("rep_id", _month_index("booking_date").alias("m"))
            .agg(F.sum("booking_value").cast("double").alias("won")))
    acts = (activity.groupBy("rep_id", _month_index("activity_date").alias("m"))
            .agg(F.sum("calls_made").cast("double").alias("calls"),
                 F.sum("meetings_booked").cast("double").alias("meetings"),
                 F.sum("proposals_sent").cast("double").alias("proposals")))
    q = quota_months(quota).select("rep_id", (F.col("quota_year") * 12 + F.col("quota_month") - 1)
                                   .alias("m"), F.col("quota").cast("double").alias("quota"))
    base = wins.join(acts, ["rep_id", "m"], "full_outer").join(q, ["rep_id", "m"], "full_outer")
    base = base.fillna(0.0, subset=["won", "calls", "meetings", "proposals"])
    out = base.withColumns({
        "won_0": F.col("won"),
        "won_1": F.coalesce(_calendar_lag(base, "won", 1), F.lit(0.0)),
        "won_2": F.coalesce(_calendar_lag(base, "won", 2), F.lit(0.0)),
        "calls_0": F.col("calls"), "meetings_0": F.col("meetings"),
        "proposals_0": F.col("proposals"),
        "month_of_year": (F.col("m") % 12 + 1).cast("double"),
    })
    nxt = base.select("rep_id", (F.col("m") - 1).alias("m"), F.col("won").alias("target"),
                      F.col("quota").alias("quota_next"))
    return out.join(nxt, ["rep_id", "m"], "left").fillna(0.0, subset=["quota_next"])


def _calendar_lag(base: DataFrame, col: str, months: int) -> F.Column:
    """``col`` of the same rep ``months`` calendar months earlier, else null."""
    w = Window.partitionBy("rep_id").orderBy("m").rangeBetween(-months, -months)
    return F.max(col).over(w)


def _forecast_pipeline() -> Pipeline:
    feats = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features",
                            handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="target", maxIter=100,
                          regParam=0.1, elasticNetParam=0.0)
    return Pipeline(stages=[feats, lr])


def next_month_bookings_forecast(deals: DataFrame, activity: DataFrame, quota: DataFrame,
                                 forecasts: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """A learned forecast of each rep's won bookings for the month after each month.

    Trained on rep-months whose next month is complete before ``as_of``'s month;
    every rep-month is scored, including the latest, whose next month is the
    forecast proper. The CY and FB forecasts for the same month stand beside it.
    ``fitted`` marks the rows that the model was trained on: their error says
    nothing about how well it forecasts (see :func:`evaluate_forecast`).
    """
    cutoff = as_of.year * 12 + as_of.month - 1
    hist = materialize(rep_month_history(deals, activity, quota))
    hist = hist.withColumn("fitted", F.col("target").isNotNull() & (F.col("m") + 1 < cutoff))
    model = _forecast_pipeline().fit(hist.where("fitted"))
    scored = model.transform(hist)
    month_end = F.last_day(F.make_date((F.col("m") + 1) / 12, (F.col("m") + 1) % 12 + 1, F.lit(1)))
    fc = forecasts.groupBy("rep_id", "forecast_month").agg(
        F.sum("cy_forecast").alias("cy_forecast"), F.sum("fb_forecast").alias("fb_forecast"))
    out = (scored.withColumn("forecast_month", month_end)
           .join(fc, ["rep_id", "forecast_month"], "left")
           .select("rep_id", "forecast_month",
                   F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2)
                   .cast("decimal(18,2)").alias("ml_forecast"),
                   F.col("cy_forecast").cast("decimal(28,2)"),
                   F.col("fb_forecast").cast("decimal(28,2)"),
                   F.col("target").cast("decimal(28,2)").alias("actual_bookings"), "fitted"))
    return out


def evaluate_forecast(deals: DataFrame, activity: DataFrame, quota: DataFrame,
                      cutoff_month: int) -> dict:
    """Held-out error: train before ``cutoff_month`` (year*12+month-1), test after."""
    hist = materialize(rep_month_history(deals, activity, quota)).where(
        F.col("target").isNotNull())
    train = hist.where(F.col("m") + 1 < cutoff_month)
    test = hist.where(F.col("m") + 1 >= cutoff_month)
    pred = _forecast_pipeline().fit(train).transform(test)
    ev = RegressionEvaluator(labelCol="target", predictionCol="prediction")
    mean = train.agg(F.avg("target")).first()[0]
    naive = test.agg(F.avg(F.abs(F.col("target") - F.lit(mean)))).first()[0]
    return {"mae": ev.evaluate(pred, {ev.metricName: "mae"}),
            "r2": ev.evaluate(pred, {ev.metricName: "r2"}), "mean_predictor_mae": naive,
            "rows": test.count()}
