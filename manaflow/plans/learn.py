"""Models learned from the marts with Spark ML pipelines.

Features are built with DataFrame expressions; training and scoring run as
distributed Spark ML stages. Every output row carries its ``split``
(``train``, ``test`` or ``unlabelled``) so held-out quality can be measured.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.schemas import FLAG_FORMATS

SEED = 42
TEST_SHARE = 0.2


def card_features(catalog: DataFrame, reprints: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per card with model inputs: attributes, legality, reprints and combo use."""
    no_tix_price = F.coalesce(
        "price_usd", "price_eur", "price_tcgplayer", "price_cardkingdom", "price_cardmarket"
    )
    base = catalog.select(
        "oracle_id", "best_usd_price", "price_tier",
        no_tix_price.isNotNull().alias("has_cash_price"),
        F.coalesce("rarity", F.lit("unknown")).alias("rarity"),
        F.coalesce("release_era", F.lit("vintage")).alias("release_era"),
        F.coalesce("color_complexity", F.lit("Colorless")).alias("color_complexity"),
        F.coalesce("primary_type", F.lit("Other")).alias("primary_type"),
        F.coalesce("cmc", F.lit(0.0)).cast("double").alias("cmc"),
        F.col("legal_formats_count").cast("double").alias("legal_formats"),
        F.col("banned_formats_count").cast("double").alias("banned_formats"),
        F.coalesce(F.col("is_reserved").cast("double"), F.lit(0.0)).alias("reserved"),
        *[F.col(f"is_{f}_legal").cast("double").alias(f"{f}_legal") for f in FLAG_FORMATS],
    )
    reprint_counts = reprints.select("oracle_id", F.col("printings").cast("double").alias("printings"))
    combo_use = usage.select("oracle_id", F.col("combos").cast("double").alias("combos"))
    return base.join(reprint_counts, "oracle_id", "left").join(combo_use, "oracle_id", "left").select(
        "*",
        F.log1p(F.coalesce("printings", F.lit(0.0))).alias("log_printings"),
        F.log1p(F.coalesce("combos", F.lit(0.0))).alias("log_combos"),
    ).drop("printings", "combos")


CATEGORICAL = ["rarity", "release_era", "color_complexity", "primary_type"]
NUMERIC = ["cmc", "legal_formats", "banned_formats", "reserved", "log_printings", "log_combos"] + [
    f"{f}_legal" for f in FLAG_FORMATS
]


def _encoders(categorical):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical])
    return idx + [ohe], [f"{c}_vec" for c in categorical]


def _split(labelled: DataFrame):
    train, test = labelled.randomSplit([1 - TEST_SHARE, TEST_SHARE], seed=SEED)
    return train.withColumn("split", F.lit("train")), test.withColumn("split", F.lit("test"))


def price_tier_classifier(features: DataFrame) -> DataFrame:
    """Random forest predicting the card price tier; also labels cards without a price."""
    labelled = features.filter("has_cash_price")
    train, test = _split(labelled)
    stages, vecs = _encoders(CATEGORICAL)
    label = StringIndexer(inputCol="price_tier", outputCol="label").fit(train)
    model = Pipeline(stages=stages + [
        label,
        VectorAssembler(inputCols=vecs + NUMERIC, outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, seed=SEED),
        IndexToString(inputCol="prediction", outputCol="predicted_tier", labels=label.labels),
    ]).fit(train)
    unlabelled = features.filter(~F.col("has_cash_price")).withColumn("split", F.lit("unlabelled"))
    scored = model.transform(train.unionByName(test).unionByName(unlabelled.withColumn("price_tier", F.lit(None).cast("string"))))
    return scored.select("oracle_id", "split", F.col("price_tier").alias("actual_tier"), "predicted_tier")


def card_price_regression(features: DataFrame) -> DataFrame:
    """Random-forest regression of log best price; predictions for every card."""
    labelled = features.filter(F.col("best_usd_price").isNotNull()).withColumn(
        "label", F.log1p(F.col("best_usd_price").cast("double"))
    )
    train, test = _split(labelled)
    stages, vecs = _encoders(["rarity", "release_era"])
    inputs = vecs + ["legal_formats", "banned_formats", "log_printings", "log_combos", "cmc", "reserved"]
    model = Pipeline(stages=stages + [
        VectorAssembler(inputCols=inputs, outputCol="features"),
        RandomForestRegressor(numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=SEED),
    ]).fit(train)
    unlabelled = features.filter(F.col("best_usd_price").isNull()).withColumn("split", F.lit("unlabelled")).withColumn(
        "label", F.lit(None).cast("double")
    )
    scored = model.transform(train.unionByName(test).unionByName(unlabelled))
    return scored.select(
        "oracle_id", "split", F.col("best_usd_price").cast("double").alias("actual_usd"),
        F.expm1("prediction").alias("predicted_usd"),
    )


def combo_features(combos: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per combo: size, mana, colours, bracket, legality and member prices."""
    prices = lookup.groupBy("variant_id").agg(
        F.sum("card_price").cast("double").alias("member_price_total"),
        F.avg(F.col("card_price").isNotNull().cast("double")).alias("priced_share"),
    )
    return combos.select(
        "variant_id", "popularity",
        F.col("estimated_card_count").cast("double").alias("cards"),
        F.coalesce(F.col("mana_value_needed"), F.lit(0)).cast("double").alias("mana"),
        F.col("legal_formats_count").cast("double").alias("legal_formats"),
        F.coalesce("color_complexity", F.lit("Colorless")).alias("color_complexity"),
        F.coalesce("bracket_tag", F.lit("none")).alias("bracket_tag"),
    ).join(prices, "variant_id", "left").select(
        "*",
        F.log1p(F.coalesce("member_price_total", F.lit(0.0))).alias("log_member_price"),
        F.coalesce("priced_share", F.lit(0.0)).alias("member_priced_share"),
    ).drop("member_price_total", "priced_share")


def combo_popularity_model(features: DataFrame) -> DataFrame:
    """Random-forest regression of log popularity per combo."""
    labelled = features.filter(F.col("popularity").isNotNull()).withColumn(
        "label", F.log1p(F.col("popularity").cast("double"))
    )
    train, test = _split(labelled)
    stages, vecs = _encoders(["color_complexity", "bracket_tag"])
    inputs = vecs + ["cards", "mana", "legal_formats", "log_member_price", "member_priced_share"]
    model = Pipeline(stages=stages + [
        VectorAssembler(inputCols=inputs, outputCol="features"),
        RandomForestRegressor(numTrees=60, maxDepth=6, minInstancesPerNode=2, seed=SEED),
    ]).fit(train)
    unlabelled = features.filter(F.col("popularity").isNull()).withColumn("split", F.lit("unlabelled")).withColumn(
        "label", F.lit(None).cast("double")
    )
    scored = model.transform(train.unionByName(test).unionByName(unlabelled))
    return scored.select(
        "variant_id", "split", F.col("popularity").cast("double").alias("actual_popularity"),
        F.expm1("prediction").alias("predicted_popularity"),
    )


def card_profile_clusters(features: DataFrame, k: int = 8) -> DataFrame:
    """K-means clusters of standardized price, legality, colour and combo-use profiles."""
    prepared = features.select(
        "*",
        F.log1p(F.coalesce(F.col("best_usd_price").cast("double"), F.lit(0.0))).alias("log_price"),
        F.col("best_usd_price").isNotNull().cast("double").alias("priced"),
    ).withColumn("split", F.lit("unlabelled"))
    stages, vecs = _encoders(["color_complexity"])
    inputs = vecs + ["log_price", "priced", "log_combos", "cmc"] + [f"{f}_legal" for f in FLAG_FORMATS]
    model = Pipeline(stages=stages + [
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ]).fit(prepared)
    return model.transform(prepared).select("oracle_id", "cluster", "features")
