"""Learning jobs over a folder of raw feed tables."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from manaflow.jobs.models import Models, models
from manaflow.operators.materialize import materialize
from manaflow.plans import history as H
from manaflow.plans import learn as L
from manaflow.plans import reports as RP
from manaflow.sources.raw import Feeds


def _card_features(m: Models, feeds: Feeds) -> DataFrame:
    usage = RP.combo_card_usage(m.mart_card_combo_lookup(sort=False), m.card_classes())
    # Training passes over the features many times; compute them once.
    return materialize(L.card_features(m.mart_card_catalog(), H.reprint_summary(feeds.printings), usage))


def price_tier_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return L.price_tier_classifier(_card_features(m, m.feeds))


def card_price_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return L.card_price_regression(_card_features(m, m.feeds))


def combo_popularity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    features = materialize(L.combo_features(m.mart_combo_analysis(), m.mart_card_combo_lookup(sort=False)))
    return L.combo_popularity_model(features)


def card_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    clusters = L.card_profile_clusters(_card_features(m, m.feeds))
    return clusters.select("oracle_id", "cluster", vector_to_array("features").alias("features"))
