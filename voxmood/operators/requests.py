"""Inference on JSON requests. Bodies are parsed and scored in the task that reads them."""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, posexplode_outer, when
from pyspark.sql.types import StructType

from voxmood.functions.arrow import split_batches, without_repeats
from voxmood.functions.network import Classifier
from voxmood.operators.models import ModelShelf

# Parsing a body into a string, floats and a matrix uses several times its raw size in memory.
_MAX_BODY_BYTES_PER_BATCH = 1 << 19


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_STRICT_JSON_DECODER = json.JSONDecoder(
    parse_int=float, parse_constant=_reject_json_constant
)


def parse_request(body: str | None, width: int) -> np.ndarray | None:
    """Parse ``{"data": [[...], ...]}`` into a matrix, or return None if the body is invalid.

    Every vector must contain ``width`` finite numbers. Spark's ``from_json`` is too permissive:
    it ignores trailing text, accepts ``"NaN"`` as a number and partially parses malformed records.
    """
    try:
        payload = _STRICT_JSON_DECODER.decode(body)
    except (TypeError, ValueError, RecursionError):
        return None
    vectors = payload.get("data") if isinstance(payload, dict) else None
    matches_schema = (
        isinstance(vectors, list)
        and all(isinstance(vector, list) and len(vector) == width for vector in vectors)
        and set(map(type, chain.from_iterable(vectors))) == {float}
    )
    if matches_schema and np.isfinite(matrix := np.array(vectors)).all():
        return matrix
    return None


def _classify_bodies(
    bodies: list[str | None], models: Sequence[Classifier]
) -> list[list | None]:
    """Classify each body's vectors with every model, using one batched call per model."""
    widths = {model.input_width for model in models}
    parsed = [
        parse_request(body, *widths) if len(widths) == 1 else None for body in bodies
    ]
    valid = [vectors for vectors in parsed if vectors is not None]
    if not valid:
        return parsed
    features = np.concatenate(valid)
    predictions = zip(*(model.classify(features)[0].to_pylist() for model in models))
    return [
        None if vectors is None else [next(predictions) for _ in vectors]
        for vectors in parsed
    ]


def classify_requests(
    requests: DataFrame, model_store: ModelShelf, model_ids: Column
) -> DataFrame:
    """Add ``classes``, the prediction from each of ``model_ids`` for every vector in ``body``.

    ``classes`` is null if the body is invalid or any model id is null. The ``body`` of a scored
    request is set to null, so downstream shuffles move only the bodies to be quarantined.
    Retries that are close together in the input are deduplicated before scoring.
    """
    passthrough_schema = requests.drop("body").schema
    result_schema = StructType.fromDDL("body string, classes array<array<string>>")
    output_schema = StructType(passthrough_schema.fields + result_schema.fields)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            without_repeats(batches, "request_id"), "body", _MAX_BODY_BYTES_PER_BATCH
        ):
            bodies, classes, indices_by_models = (
                batch["body"].to_pylist(),
                [None] * len(batch),
                {},
            )
            for index, ids in enumerate(batch["_models"].to_pylist()):
                if None not in ids:
                    indices_by_models.setdefault(tuple(ids), []).append(index)
            for ids, indices in indices_by_models.items():
                models = [model_store[model_id] for model_id in ids]
                results = _classify_bodies([bodies[index] for index in indices], models)
                for index, result in zip(indices, results):
                    classes[index] = result
            unscored_bodies = [
                None if result else body for body, result in zip(bodies, classes)
            ]
            columns = [
                *batch.select(passthrough_schema.names).columns,
                pa.array(unscored_bodies, batch["body"].type),
                pa.array(classes, pa.list_(pa.list_(pa.string()))),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return requests.withColumn("_models", model_ids).mapInArrow(
        classify_batches, output_schema
    )


def predict_requests(
    requests: DataFrame, model_store: ModelShelf, model_id: Column
) -> DataFrame:
    """Score batch or streaming requests with their assigned model, deduplicating on ``request_id``.

    A valid request yields one ``scored`` row per vector, with its ``position``. Any other yields
    one row at position -1 that retains its ``body``: ``unroutable`` if it has no model, otherwise
    ``rejected``. Remaining retries are dropped after scoring, when rows are only a few bytes each.
    """
    classified = classify_requests(requests, model_store, array(model_id))
    classified = classified.dropDuplicates(["request_id"])
    exploded = classified.select(
        "*", posexplode_outer("classes").alias("position", "_class")
    )
    status = when(model_id.isNull(), "unroutable").when(
        col("position").isNull(), "rejected"
    )
    responses = exploded.withColumns(
        {
            "position": coalesce("position", lit(-1)),
            "status": status.otherwise("scored"),
            "prediction": col("_class")[0],
        }
    )
    return responses.drop("classes", "_class")


def score_requests(requests: DataFrame, model: Classifier) -> DataFrame:
    """Score all requests with a single model, regardless of endpoint."""
    model_store = ModelShelf.of(requests.sparkSession, {0: model})
    return predict_requests(requests.select("request_id", "body"), model_store, lit(0))
