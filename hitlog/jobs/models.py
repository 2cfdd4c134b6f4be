"""Model jobs: the label in force per client and the bot classifier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hitlog.operators.classify import client_features, held_out_agreement, score_clients
from hitlog.operators.parse import logged_requests
from hitlog.plans.lines import label_in_force
from hitlog.sources.tables import read_access_lines, read_client_flags

log = logging.getLogger(__name__)


def bot_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores of every client with a logged request, and the held-out
    agreement of the labelled ones (per label and balanced)."""
    logged = logged_requests(read_access_lines(spark, data_dir), combined=True)
    features = client_features(logged).cache()
    labels = label_in_force(read_client_flags(spark, data_dir))
    scores = score_clients(features, labels).cache()
    return scores, held_out_agreement(scores, labels, features.select("client_ip", "requests"))


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """``client_ip``, ``bot_score`` and ``is_bot`` for every client seen in
    the logs; logs the held-out agreement on labelled clients."""
    scores, agreement = bot_scores(spark, data_dir)
    for row in agreement.collect():
        log.info("held-out agreement on %s clients: %.3f (%d clients, balanced %.3f)",
                 row["label"], row["agreement"], row["clients"], row["balanced"])
    return scores
