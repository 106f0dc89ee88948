"""Track each deployment's weekly accuracy from requests and labels that arrive in any order.

A label may arrive before its request or months after it, and may correct or retract an earlier one.
State can therefore never be evicted, so the job maintains a fact table with every vector's
predictions and latest label. Each micro-batch reads the affected facts and updates the weekly
aggregates by adding their new contribution and subtracting their previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
)

from voxmood.operators.keyed import broadcast_if_small
from voxmood.operators.requests import classify_requests
from voxmood.operators.routing import load_deployed_models
from voxmood.sources.snapshots import DEFAULT_NUM_BUCKETS, SnapshotTable
from voxmood.streaming.sinks import RunningJob, for_each_batch, open_output_table

_VECTOR_KEYS = ["request_id", "position"]
_WEEKLY_KEYS = ["endpoint", "deployment", "week_start"]
_WEEKLY_ACCURACY_SCHEMA = (
    "endpoint string, deployment string, week_start date, "
    "label_count bigint, correct_count bigint, accuracy double"
)


def _predict_per_deployment(
    requests: DataFrame, deployments: DataFrame, models: DataFrame
) -> DataFrame:
    """Score each vector of a valid request with every deployment of the request's endpoint."""
    endpoint_deployments = sort_array(
        collect_list(struct("deployment", "model_id"))
    ).alias("behind")
    endpoints = broadcast_if_small(
        deployments.groupBy("endpoint").agg(endpoint_deployments)
    )
    week_start = trunc(to_date("requested_at"), "week").alias("week_start")
    requests_with_week = requests.select("request_id", "endpoint", week_start, "body")
    deployed_models = load_deployed_models(deployments, models)
    model_ids = col("behind.model_id")
    classified = classify_requests(
        requests_with_week.join(endpoints, "endpoint"), deployed_models, model_ids
    )
    vectors = classified.select(
        "*", posexplode("classes").alias("position", "predictions")
    )
    deployment_names = col("behind.deployment").alias("deployments")
    served = struct("endpoint", "week_start", deployment_names, "predictions")
    return vectors.select(*_VECTOR_KEYS, served.alias("served"))


def _merge_vector_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_VECTOR_KEYS).agg(
        *(F.max(name).alias(name) for name in ("served", "label"))
    )


def _compute_accuracy_deltas(facts: DataFrame, sign: int) -> DataFrame:
    deployment_position = array_position(
        "served.deployments", col("label.served_by")
    ).cast("int")
    is_correct = get("served.predictions", deployment_position - 1) == col(
        "label.emotion"
    )
    return facts.where(is_correct.isNotNull()).select(
        "served.endpoint",
        col("label.served_by").alias("deployment"),
        "served.week_start",
        lit(sign).alias("label_count"),
        (sign * is_correct.cast("int")).alias("correct_count"),
        lit(None).cast("double").alias("accuracy"),
    )


def _aggregate_weekly_accuracy(figures: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("label_count", "correct_count"))
    weekly_counts = (
        figures.groupBy(*_WEEKLY_KEYS)
        .agg(*sums)
        .where("label_count != 0 OR correct_count != 0")
    )
    return weekly_counts.withColumn(
        "accuracy", try_divide("correct_count", "label_count")
    )


def open_weekly_accuracy_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Open the table that ``track_served_accuracy`` maintains in ``folder``."""
    return open_output_table(
        spark, folder, _aggregate_weekly_accuracy, schema=_WEEKLY_ACCURACY_SCHEMA
    )


def track_served_accuracy(
    requests: DataFrame,
    labels: DataFrame,
    deployments: DataFrame,
    models: DataFrame,
    folder: str,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> RunningJob:
    """Count evaluated and correct labels per ``endpoint``, ``deployment`` and ``week_start``.

    Only a vector's latest label is used. It is evaluated if it has an emotion and names a deployment
    of the request's endpoint, and counts as correct if that deployment's model predicts the emotion.
    """
    label = struct("labelled_at", "served_by", "emotion").alias("label")
    fact_updates = _predict_per_deployment(requests, deployments, models).unionByName(
        labels.select(*_VECTOR_KEYS, label), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        spark = batch_df.sparkSession
        facts_path = f"{folder}/facts"
        facts_table = SnapshotTable(
            spark,
            facts_path,
            fact_updates.schema,
            _merge_vector_facts,
            "request_id",
            buckets,
        )
        incoming_df = _merge_vector_facts(batch_df).persist()
        existing_df = facts_table.read(keys=incoming_df.select(*_VECTOR_KEYS)).persist()
        try:
            deltas_df = _compute_accuracy_deltas(
                _merge_vector_facts(existing_df.unionByName(incoming_df)), 1
            ).union(_compute_accuracy_deltas(existing_df, -1))
            # Write the facts last, so a replayed batch computes its deltas from the same state.
            open_weekly_accuracy_table(spark, folder).write_once(
                deltas_df, query_id, batch_id
            )
            facts_table.write_once(incoming_df, query_id, batch_id)
        finally:
            existing_df.unpersist()
            incoming_df.unpersist()

    query = for_each_batch(fact_updates, folder, process_batch, every)
    return RunningJob(
        query, open_weekly_accuracy_table(requests.sparkSession, folder).read
    )
