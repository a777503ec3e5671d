"""Logistic-regression models of acceptance and conversion, scored on held-out rows.

Features are built with JVM-side expressions and hashed into a fixed-width
vector (FeatureHasher), so the feature space does not grow with the number of
apps, offers or devices. Rows are split into training and held-out sets by a
hash of the request id, which keeps every copy of a request on one side and
gives the same split on every recomputation. The result is one row of
held-out and training metrics per split, with the folder of the fitted pipeline:
`PipelineModel.load(path).transform(rows)` predicts for new feature rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.columns import persona_ids
from adpulse.sinks.workspace import run_folder
from adpulse.sources.tables import read_table

HASH_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def holdout_flag(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(key), F.lit(""))), F.lit(HOLDOUT_BUCKETS)) == 0


def logged_label(accepted: str = "accepted") -> F.Column:
    """1.0 / 0.0 from the logged decision text in its various spellings; null otherwise."""
    v = F.lower(F.trim(F.col(accepted)))
    return F.when(v.isin("true", "1", "yes"), F.lit(1.0)).when(v.isin("false", "0", "no"), F.lit(0.0))


def fit_and_score(df: DataFrame, categorical: list[str], numeric: list[str], model_name: str) -> DataFrame:
    """Train on non-held-out rows and score both splits; df carries label and held_out.

    The hashed feature rows are persisted for the optimizer's passes and released
    once the metrics (two rows) have been computed.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    hasher = FeatureHasher(
        inputCols=categorical + numeric, outputCol="features",
        numFeatures=HASH_FEATURES, categoricalCols=categorical,
    )
    data = hasher.transform(df.select("label", "held_out", *categorical, *numeric)).select(
        "label", "held_out", "features"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(~F.col("held_out"))
        model = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0).fit(train)
        path = run_folder(spark, f"models/{model_name}")
        PipelineModel([hasher, model]).save(path)
        scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
        eps = 1e-15
        p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
        metrics = scored.groupBy("held_out").agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("label").alias("positive_rate"),
            F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        ).collect()
        out = []
        for m in metrics:
            part = scored.where(F.col("held_out") == m["held_out"])
            both_classes = 0.0 < m["positive_rate"] < 1.0
            auc = evaluator.evaluate(part) if both_classes else None
            split = "held_out" if m["held_out"] else "train"
            out.append((model_name, split, m["rows"], m["positive_rate"], m["accuracy"], m["log_loss"], auc, path))
    finally:
        data.unpersist()
    return spark.createDataFrame(
        out,
        "model string, split string, rows bigint, positive_rate double, accuracy double, log_loss double, auc double, model_path string",
    )


def acceptance_features(targeting_decisions: DataFrame) -> DataFrame:
    """Logged 2.0 decisions with device and offer attributes as features."""
    dev, off = persona_ids("device_persona"), persona_ids("offer_persona")
    shared = F.coalesce(F.size(F.array_intersect(dev, off)), F.lit(0))
    cats = ["device_age", "device_gender", "device_income", "device_hispanic", "device_survey",
            "offer_age", "offer_gender", "offer_income", "offer_hispanic", "pub_targeting", "is_survey",
            "publisher_app_id", "offer_id"]
    return targeting_decisions.select(
        logged_label().alias("label"),
        holdout_flag("avi").alias("held_out"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in cats],
        shared.cast("double").alias("shared_personas"),
        F.coalesce(F.size(dev), F.lit(0)).cast("double").alias("device_personas"),
        F.coalesce(F.size(off), F.lit(0)).cast("double").alias("offer_personas"),
    ).where(F.col("label").isNotNull())


def acceptance_model(spark: SparkSession, root: str) -> DataFrame:
    df = acceptance_features(read_table(spark, root, "targeting_decisions"))
    cats = [c for c in df.columns if c not in ("label", "held_out", "shared_personas", "device_personas", "offer_personas")]
    return fit_and_score(df, cats, ["shared_personas", "device_personas", "offer_personas"], "acceptance")


def conversion_features(ad_views: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """Views labelled 1.0 when an action shares their (ad_view_id, udid, offer_id)."""
    keys = ["ad_view_id", "udid", "offer_id"]
    converted = ad_actions.select(*keys).where(
        F.col("ad_view_id").isNotNull() & F.col("udid").isNotNull() & F.col("offer_id").isNotNull()
    ).distinct().withColumn("converted", F.lit(1.0))
    v = ad_views.join(converted, keys, "left")
    cats = ["device_type", "device_name", "app_id", "offer_id", "source", "path", "library_version"]
    return v.select(
        F.coalesce("converted", F.lit(0.0)).alias("label"),
        holdout_flag("ad_view_id").alias("held_out"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in cats],
        F.hour("time").cast("double").alias("hour"),
    ).fillna({"hour": -1.0})


def conversion_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    df = conversion_features(read_table(spark, root, "ad_views"), read_table(spark, root, "ad_actions"))
    cats = ["device_type", "device_name", "app_id", "offer_id", "source", "path", "library_version"]
    return fit_and_score(df, cats, ["hour"], "conversion_propensity")
