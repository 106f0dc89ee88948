"""Traffic splitting across an endpoint's deployments, as in a blue/green rollout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    nvl,
    sequence,
    struct,
    when,
    zeroifnull,
)

from voxmood.functions.randomness import draw
from voxmood.operators.keyed import SMALL_TABLE_BYTES, broadcast_if_small
from voxmood.operators.models import ModelShelf
from voxmood.operators.requests import predict_requests, classify_requests

_TRAFFIC_BUCKETS = 100
_BLUE_GREEN_DEPLOYMENTS = ["blue", "green"]


def validate_traffic_split(deployments: DataFrame) -> None:
    """Check that each endpoint's percentages are non-negative and sum to 100 or 0 (disabled)."""
    totals = deployments.groupBy("endpoint").agg(
        F.sum("traffic_percent").alias("total"), F.min("traffic_percent").alias("least")
    )
    invalid = totals.where(
        ~col("total").isin(0, _TRAFFIC_BUCKETS) | (col("least") < 0)
    ).first()
    if invalid:
        raise ValueError(
            f"the percentages of endpoint {invalid.endpoint!r} must not be negative and must "
            f"add up to 100 or 0, but they add up to {invalid.total}"
        )


def _build_routing_table(deployments: DataFrame) -> DataFrame:
    """Build one row per routing key: a deployment's name and each of its traffic buckets."""
    percent = col("traffic_percent")
    end = F.sum(percent).over(Window.partitionBy("endpoint").orderBy("deployment"))
    buckets = when(percent > 0, sequence(end - percent, end - 1).cast("array<string>"))
    name_key = concat(lit("name:"), "deployment")
    keyed = deployments.withColumn(
        "_tickets", array_append(nvl(buckets, array()), name_key)
    )
    routes = keyed.select(
        "endpoint", "deployment", "model_id", explode("_tickets").alias("_ticket")
    )
    return broadcast_if_small(routes, SMALL_TABLE_BYTES // _TRAFFIC_BUCKETS)


def route_traffic(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Assign each request a ``deployment``, ``model_id`` and ``route`` type.

    A request that specifies a deployment is routed to it (``named``). Others are hashed by request
    id into one of 100 buckets (``weighted``), so retries reach the same deployment. Requests with
    no matching route are ``unroutable``. The buckets also reduce join skew on busy endpoints.
    """
    validate_traffic_split(deployments)
    is_named = col("deployment").isNotNull()
    bucket = (draw("traffic", 0, col("request_id")) % _TRAFFIC_BUCKETS).cast("string")
    keyed = requests.withColumns(
        {
            "_ticket": when(is_named, concat(lit("name:"), "deployment")).otherwise(
                bucket
            ),
            "route": when(is_named, "named").otherwise("weighted"),
        }
    )
    routed = keyed.drop("deployment").join(
        _build_routing_table(deployments), ["endpoint", "_ticket"], "left"
    )
    route = when(col("deployment").isNull(), "unroutable").otherwise(col("route"))
    return routed.withColumn("route", route).drop("_ticket")


def load_deployed_models(deployments: DataFrame, models: DataFrame) -> ModelShelf:
    return ModelShelf.from_table(models.join(deployments, "model_id", "left_semi"))


def serve_requests(
    requests: DataFrame, deployments: DataFrame, models: DataFrame
) -> DataFrame:
    """Route batch or streaming requests and score each with its deployment's model."""
    routed = route_traffic(requests, deployments).select(
        "request_id", "endpoint", "deployment", "model_id", "body"
    )
    return predict_requests(
        routed, load_deployed_models(deployments, models), col("model_id")
    )


def _pivot_blue_green(deployments: DataFrame, column: str) -> DataFrame:
    """Pivot ``column`` into ``blue`` and ``green`` for endpoints that have both deployments."""
    return (
        deployments.groupBy("endpoint")
        .pivot("deployment", _BLUE_GREEN_DEPLOYMENTS)
        .agg(F.max(column))
        .dropna()
    )


def blue_green_agreement(
    requests: DataFrame, deployments: DataFrame, models: DataFrame
) -> DataFrame:
    """Replay requests through their endpoint's blue and green models and count prediction pairs."""
    model_pairs = broadcast_if_small(_pivot_blue_green(deployments, "model_id"))
    replayed = classify_requests(
        requests.select("request_id", "endpoint", "body").join(model_pairs, "endpoint"),
        load_deployed_models(
            deployments.where(col("deployment").isin(_BLUE_GREEN_DEPLOYMENTS)), models
        ),
        array(*_BLUE_GREEN_DEPLOYMENTS),
    )
    responses = replayed.select("request_id", "endpoint", "classes").distinct()
    exploded = responses.select("endpoint", explode("classes").alias("pair"))
    predictions = (
        col("pair")[i].alias(f"{name}_prediction")
        for i, name in enumerate(_BLUE_GREEN_DEPLOYMENTS)
    )
    return exploded.groupBy("endpoint", *predictions).agg(
        count("*").alias("vector_count")
    )


def shift_traffic(
    deployments: DataFrame, scores: DataFrame, step: int = 20
) -> DataFrame:
    """Compute each rollout's next traffic split from ``accuracy`` per ``model_id`` in ``scores``.

    If green is at least as accurate as blue, up to ``step`` percentage points shift to green.
    If it is worse, all its traffic rolls back to blue. The new split is in ``next_percent``.
    """
    scored = deployments.join(scores.select("model_id", "accuracy"), "model_id", "left")
    stats = struct("accuracy", col("traffic_percent").alias("percent"))
    pivoted = _pivot_blue_green(scored.withColumn("standing", stats), "standing")
    accuracy_diff = col("green.accuracy") - col("blue.accuracy")
    ramp_up = when(accuracy_diff >= 0, least(lit(step), "blue.percent"))
    shifts = pivoted.select(
        "endpoint", ramp_up.when(accuracy_diff < 0, -col("green.percent")).alias("gain")
    )
    deployment = col("deployment")
    shift = col("gain")
    delta = zeroifnull(
        when(deployment == "green", shift).when(deployment == "blue", -shift)
    )
    next_percent = (col("traffic_percent") + delta).alias("next_percent")
    return scored.join(shifts, "endpoint", "left").select(
        *deployments.columns, "accuracy", next_percent
    )
