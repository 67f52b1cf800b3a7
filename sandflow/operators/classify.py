"""A family classifier over per-sample flow features, trained and evaluated with Spark ML.

Each sample becomes one feature row: its volume, the shares of its flows by protocol and
well-known service port, DNS behaviour, fan-out and timing. The features are one
aggregation per sample with map-side partial state, so a sample holding a third of all
rows is still summarised in parallel before the shuffle. Samples are split into training
and held-out sets by a hash of their identity, so the split is stable across runs and
does not depend on partitioning; every sample gets a prediction, marked with its split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from sandflow.functions.keys import seconds_between
from sandflow.schema import SAMPLE_KEY
from sandflow.session import reliable_checkpoint

# Service ports whose share of a sample's flows is a feature.
SERVICE_PORTS = [53, 80, 443, 25, 587, 993, 6667, 4444, 8080, 123]
HELD_OUT_SHARE = 0.25
HASHED_FEATURES = 1 << 16


def sample_features(flows: DataFrame) -> DataFrame:
    """One row per sample with numeric flow features."""
    remote_port = F.when(F.col("src_ip").startswith("10.127.1."), F.col("dst_port")).otherwise(F.col("src_port"))
    total = F.count(F.lit(1))
    volume = F.coalesce(F.col("bytes"), F.lit(0)) + F.coalesce(F.col("bytes_rev"), F.lit(0))
    aggs = [
        F.log1p(total.cast("double")).alias("log_flows"),
        F.log1p(F.sum(volume).cast("double")).alias("log_bytes"),
        (F.count_if(F.col("protocol") == 6) / total).alias("tcp_share"),
        (F.count_if(F.col("protocol") == 17) / total).alias("udp_share"),
        (F.count_if(F.col("dns_qtype") == 12) / total).alias("ptr_share"),
        F.log1p(F.approx_count_distinct("dst_ip", 0.02).cast("double")).alias("log_destinations"),
        F.log1p(F.approx_count_distinct("dns_name", 0.02).cast("double")).alias("log_names"),
        F.coalesce(F.avg(seconds_between("time_first", "time_last")), F.lit(0.0)).alias("mean_duration"),
        F.coalesce(F.avg(F.length("dns_name")), F.lit(0.0)).alias("mean_name_length"),
        F.coalesce(F.avg(F.col("packets") + F.coalesce(F.col("packets_rev"), F.lit(0))), F.lit(0.0)).alias(
            "mean_packets"),
    ]
    aggs += [(F.count_if(remote_port == p) / total).alias(f"port_{p}_share") for p in SERVICE_PORTS]
    numeric = flows.groupBy(*SAMPLE_KEY).agg(*aggs)
    return numeric.join(sample_indicator_tokens(flows), SAMPLE_KEY, "left")


def sample_indicator_tokens(flows: DataFrame) -> DataFrame:
    """``tokens``: the distinct remote addresses and looked-up names of each sample.

    Families reuse their own infrastructure, so these identities carry most of the
    signal. Distinct tokens are formed per (sample, token) first, so the per-sample
    array holds each value once however many flows repeat it.
    """
    remote = F.when(F.col("src_ip").startswith("10.127.1."), F.col("dst_ip")).otherwise(F.col("src_ip"))
    tokens = flows.select(*SAMPLE_KEY, F.concat(F.lit("ip:"), remote).alias("token")).unionByName(
        flows.where(F.col("dns_name").isNotNull() & (F.col("dns_name") != "")).select(
            *SAMPLE_KEY, F.concat(F.lit("dns:"), F.lower("dns_name")).alias("token")))
    return tokens.distinct().groupBy(*SAMPLE_KEY).agg(F.collect_list("token").alias("tokens"))


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in SAMPLE_KEY and c != "tokens"]


def with_split(features: DataFrame, held_out: float = HELD_OUT_SHARE) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*SAMPLE_KEY), F.lit(1000)) / F.lit(1000.0)
    return features.withColumn("split", F.when(bucket < held_out, F.lit("held_out")).otherwise(F.lit("train")))


def train_and_predict(features: DataFrame, reg: float = 0.001, iterations: int = 50) -> DataFrame:
    """Fit on the training samples and predict every sample: ``family, sample, split, predicted, confidence``.

    A multinomial logistic regression over the scaled numeric features and the hashed
    indicator tokens; the token vector is scaled to unit length, so a sample with many
    indicators does not outweigh its numeric profile.
    """
    split = with_split(features.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))))
    split = reliable_checkpoint(split)
    # Every step of the fit sends one table of coefficients from each partition, so their number must not grow with the data.
    training = split.where(F.col("split") == "train").coalesce(split.sparkSession.sparkContext.defaultParallelism)
    columns = feature_columns(features)
    indexer = StringIndexer(inputCol="family", outputCol="label", handleInvalid="keep")
    numeric = VectorAssembler(inputCols=columns, outputCol="_numeric", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=False, withStd=True)
    hashed = HashingTF(inputCol="tokens", outputCol="_hashed", numFeatures=HASHED_FEATURES, binary=True)
    unit = Normalizer(inputCol="_hashed", outputCol="_tokens", p=2.0)
    assembler = VectorAssembler(inputCols=["_scaled", "_tokens"], outputCol="features")
    model_stage = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, maxIter=iterations,
                                     family="multinomial", standardization=False)
    stages = [indexer, numeric, scaler, hashed, unit, assembler, model_stage]
    model = Pipeline(stages=stages).fit(training)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = back.transform(model.transform(split))
    return scored.select(
        *SAMPLE_KEY, "split", "predicted",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("split") == "held_out").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg((F.col("predicted") == F.col("family")).cast("double")).alias("accuracy"),
    )
