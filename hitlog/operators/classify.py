"""Bot detection: per-client behaviour features and a logistic model.

Features are shares and rates aggregated per client from its logged
requests (one grouped aggregation, partial on the map side), so a client
contributes one feature row however much traffic it sends.  Training uses
Spark ML on the labelled clients only.

Labelled clients are scored by cross-fitting: they are split into folds by
a hash of the client text, and each fold is scored by a model trained on
the other folds.  So every labelled client's score comes from a model that
never saw its label, and the agreement measured on them is a held-out
figure.  Unlabelled clients are scored by a model trained on all labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.urls import is_endpoint
from hitlog.functions.values import CLIENT_ERROR, SERVER_ERROR, parse_instant, status_category, utc_hour, utc_minute

# Words that automated agents commonly put in their user agent (any case).
AUTOMATION_WORDS = r"(?i)bot|crawl|spider|probe|fetch|check|monitor|curl|wget|python|scan|http-client"

#: Labelled clients in one partition of the training data.
TRAINING_ROWS = 50_000

FEATURES = (
    "log_requests",
    "automation_agent",
    "browser_agent",
    "no_agent",
    "agent_variety",
    "client_errors",
    "server_errors",
    "head_requests",
    "robots_requests",
    "static_requests",
    "with_referrer",
    "url_variety",
    "query_requests",
    "night_requests",
    "log_peak_minute",
)


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def client_features(logged: DataFrame) -> DataFrame:
    """One feature row per client of ``logged`` (combined-format requests)."""
    ua = F.col("user_agent")
    ref = F.col("referrer")
    category = status_category(F.col("response_code"))
    ts = parse_instant(F.col("timestamp"))
    rows = logged.select(
        "client_ip",
        "request_url",
        "user_agent",
        F.coalesce(ua.rlike(AUTOMATION_WORDS), F.lit(False)).alias("auto"),
        F.coalesce(ua.startswith("Mozilla/5.0") & ~ua.contains("compatible"), F.lit(False)).alias("browser"),
        ua.isNull().alias("no_ua"),
        (category == CLIENT_ERROR).alias("ce"),
        (category == SERVER_ERROR).alias("se"),
        (F.upper("request_method") == "HEAD").alias("head"),
        F.coalesce(F.col("request_url").startswith("/robots.txt"), F.lit(False)).alias("robots"),
        (~is_endpoint(F.col("request_url")) & F.col("request_url").isNotNull()).alias("static"),
        F.coalesce(ref.isNotNull() & (ref != "-"), F.lit(False)).alias("has_ref"),
        F.coalesce(F.col("request_url").contains("?"), F.lit(False)).alias("query"),
        F.coalesce(utc_hour(ts) < 6, F.lit(False)).alias("night"),
        utc_minute(ts).alias("minute"),
    )
    per_minute = rows.groupBy("client_ip", "minute").agg(F.count(F.lit(1)).alias("n"))
    peak = per_minute.groupBy("client_ip").agg(F.max("n").alias("peak"))
    per_client = rows.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        _share(F.col("auto")).alias("automation_agent"),
        _share(F.col("browser")).alias("browser_agent"),
        _share(F.col("no_ua")).alias("no_agent"),
        F.count_distinct("user_agent").alias("agents"),
        _share(F.col("ce")).alias("client_errors"),
        _share(F.col("se")).alias("server_errors"),
        _share(F.col("head")).alias("head_requests"),
        _share(F.col("robots")).alias("robots_requests"),
        _share(F.col("static")).alias("static_requests"),
        _share(F.col("has_ref")).alias("with_referrer"),
        F.count_distinct("request_url").alias("urls"),
        _share(F.col("query")).alias("query_requests"),
        _share(F.col("night")).alias("night_requests"),
    )
    return (
        per_client.join(peak, "client_ip", "left")
        .withColumn("log_requests", F.log1p("requests"))
        .withColumn("agent_variety", F.log1p("agents"))
        .withColumn("url_variety", F.col("urls") / F.col("requests"))
        .withColumn("log_peak_minute", F.log1p(F.coalesce("peak", F.lit(0))))
        .select("client_ip", "requests", *FEATURES)
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", regParam=0.01, maxIter=100),
        ]
    )


def _balanced(labelled: DataFrame) -> DataFrame:
    """Weight rows so both classes carry equal total weight.  The class
    counts are a two-row table, so broadcasting it is always safe."""
    counts = labelled.groupBy("y").agg(F.count(F.lit(1)).alias("class_rows"))
    total = F.sum("class_rows").over(Window.partitionBy())
    weights = counts.select("y", (total / (2.0 * F.col("class_rows"))).alias("weight"))
    return labelled.join(F.broadcast(weights), "y")


def _gathered(rows: DataFrame) -> DataFrame:
    """``rows`` in as few partitions as their number asks for, cached.  Training
    passes over them hundreds of times, and in every pass each partition sends a
    result to the driver."""
    rows = rows.cache()
    return rows.repartition(1 + rows.count() // TRAINING_ROWS, "client_ip").cache()


def _score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("client_ip", vector_to_array("probability")[1].alias("bot_score"))


def score_clients(features: DataFrame, labels: DataFrame, folds: int = 3) -> DataFrame:
    """``client_ip``, ``bot_score`` in [0, 1] and ``is_bot`` (score >= 0.5)
    for every client in ``features``; ``labels`` holds ``client_ip`` and
    ``label`` ('bot' or 'human').

    Every training fold needs clients of both labels; without them an error says
    so.  No clients give no scores."""
    y = labels.select("client_ip", (F.col("label") == "bot").cast("double").alias("y"))
    fold = F.pmod(F.xxhash64("client_ip"), F.lit(folds))
    labelled = _gathered(_balanced(features.join(y, "client_ip").withColumn("fold", fold)))
    unlabelled = features.join(y, "client_ip", "left_anti")
    if features.isEmpty():
        return features.select("client_ip", F.lit(0.0).alias("bot_score"), F.lit(False).alias("is_bot"))
    filled = labelled.groupBy("y").agg(F.count_distinct("fold").alias("folds")).where("folds > 1").count()
    if filled < 2:
        raise ValueError("the classifier needs several labelled bots and humans among the clients")

    parts = []
    for k in range(folds):
        model = _pipeline().fit(labelled.where(F.col("fold") != k))
        parts.append(_score(model, labelled.where(F.col("fold") == k)))
    parts.append(_score(_pipeline().fit(labelled), unlabelled))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return scores.select("client_ip", "bot_score", (F.col("bot_score") >= 0.5).alias("is_bot"))


def held_out_agreement(scores: DataFrame, labels: DataFrame, requests: DataFrame, min_requests: int = 5) -> DataFrame:
    """Agreement of cross-fitted scores with labels, on labelled clients with
    at least ``min_requests`` logged requests: per label the share of
    clients the model agrees with, and their mean (``balanced``)."""
    joined = (
        scores.join(labels.select("client_ip", "label"), "client_ip")
        .join(requests.where(F.col("requests") >= min_requests).select("client_ip"), "client_ip")
        .withColumn("agree", (F.col("is_bot") == (F.col("label") == "bot")).cast("double"))
    )
    per_label = joined.groupBy("label").agg(F.avg("agree").alias("agreement"), F.count(F.lit(1)).alias("clients"))
    return per_label.withColumn("balanced", F.avg("agreement").over(Window.partitionBy()))
