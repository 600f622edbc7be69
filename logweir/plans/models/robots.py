"""Classify hosts as robots or humans with a model trained on the behaviour of labelled hosts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.plans.models.behaviour import FEATURE_COLUMNS, extract_behaviour_features
from logweir.scratch import Snapshot
from logweir.sources import tables

# About one in this many labelled hosts is held out for evaluation.
TEST_SPLIT_MODULUS = 5

_DEFAULT_SCORE = 0.5


def resolve_host_labels(labels: DataFrame) -> DataFrame:
    """Return one ``is_robot`` label per host, or null if its labels conflict or are all null."""
    labels_agree = F.min("is_robot") == F.max("is_robot")
    return labels.groupBy("host").agg(
        F.when(labels_agree, F.min("is_robot")).alias("is_robot")
    )


def train(labelled_hosts: DataFrame) -> Column:
    """Fit a classifier on behaviour features and ``is_robot``, and return its score expression.

    Labels are noisy, so the model is a strongly regularized logistic regression. The result is a
    plain column expression that can score any batch or streaming DataFrame with the features.
    """
    training_data = labelled_hosts.select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"),
        F.col("is_robot").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4).fit(training_data)
    terms = [
        weight * F.col(name)
        for weight, name in zip(model.coefficients.tolist(), FEATURE_COLUMNS)
    ]
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def predict_robot_scores(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every known host from 0 (human) to 1 (robot).

    ``fold`` is ``train``, ``test`` or ``unlabelled``, and the model is fitted on ``train`` only.
    If that fold is missing either class, training is skipped and all scores are 0.5.
    """
    is_robot = F.col("is_robot")
    is_training = F.col("fold") == "train"
    fold = (
        F.when(is_robot.isNull(), "unlabelled")
        .when(F.crc32("host") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    hosts = Snapshot(
        extract_behaviour_features(records.filter(measures.has_host()), "host")
        .join(resolve_host_labels(labels), "host", "left")
        .withColumn("fold", fold),
        robots=F.count_if(is_training & is_robot),
        people=F.count_if(is_training & ~is_robot),
    )
    has_both_classes = hosts.measured["robots"] and hosts.measured["people"]
    score = (
        train(hosts.frame.filter(is_training))
        if has_both_classes
        else F.lit(_DEFAULT_SCORE)
    )
    return hosts.frame.select("host", "is_robot", "fold", score.alias("robot_score"))


@job
def classify_robot_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a robot classifier on labelled hosts, and score every host."""
    return predict_robot_scores(
        tables.records(spark, data_dir), tables.host_labels(spark, data_dir)
    )
