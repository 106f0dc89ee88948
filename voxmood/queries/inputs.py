"""The inputs that several queries share, as DataFrames and as SQL."""

import warnings
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from voxmood.functions.vectors import FEATURE_NAMES
from voxmood.operators.features import assemble_examples
from voxmood.operators.training import NoExamples
from voxmood.sources.feature_spec import FeatureSetSpec, Source
from voxmood.sources.scratch import materialize, new_scratch_path
from voxmood.sources.tables import (
    read_table,
    create_small_dataframe,
    spread,
    stream_table,
    table_path,
)
from voxmood.stores.workspace import Names, Workspace

Query = Callable[[SparkSession, str], DataFrame]
TrainingFallback = Callable[[DataFrame, str], DataFrame]

NAMES = Names()
PROSODY_SET = "speech-prosody"

# The first feature of each family, which stands for the whole vector in a query's result.
PREVIEW_FEATURES = ("feature0", "feature12", "feature140")

VECTOR_SQL = f"[{', '.join(FEATURE_NAMES)}]"

LATEST_FEATURES_SQL = f"""
    SELECT filename, feature_ts, emotion, {VECTOR_SQL} AS features
    FROM clip_features
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY feature_ts DESC) = 1
"""

ALL_FINITE_SQL = "len([x FOR x IN features IF isfinite(x)]) = len(features)"

EXAMPLES_SQL = f"""
    SELECT filename, emotion, features FROM ({LATEST_FEATURES_SQL})
    WHERE emotion IS NOT NULL AND {ALL_FINITE_SQL}
"""


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """A table whose rows are costly to process, on all cores however small it is."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def read_repartitioned_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return spread(stream_table(spark, data_dir, name), table_path(data_dir, name))


def read_lookup_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """The speakers and the sentences."""
    return read_table(spark, data_dir, "speakers"), read_table(
        spark, data_dir, "sentences"
    )


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filename's newest feature row as a labelled vector, if it is fit for training."""
    return assemble_examples(read_table(spark, data_dir, "clip_features"))


def materialize_example_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples without their vectors, written down for operators that read them repeatedly."""
    return materialize(examples(spark, data_dir).select("filename", "emotion"))


def create_empty_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_scratch_path(spark, "workspace"))


def create_seeded_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """A new workspace whose catalog starts as the ``asset_catalog`` table."""
    workspace = create_empty_workspace(spark)
    workspace.catalog.adopt(read_table(spark, data_dir, "asset_catalog"))
    return workspace


def register_histories(workspace: Workspace, data_dir: str) -> list[str]:
    """Register the acoustic and the prosodic history, and return each ``name:version``."""
    sources = {
        NAMES.feature_set: Source("parquet", table_path(data_dir, "clip_features")),
        PROSODY_SET: Source(
            "parquet", table_path(data_dir, "clip_prosody"), "measured_at"
        ),
    }
    references = []
    for name, source in sources.items():
        schema = workspace.spark.read.parquet(source.path).schema
        spec = FeatureSetSpec.describe(schema, source, infer_types=True)
        entry = workspace.features.register_feature_set(spec, name).feature_set
        references.append(f"{entry.name}:{entry.version}")
    return references


def handle_empty_training_set(
    columns: str, instead: TrainingFallback | None = None
) -> Callable[[Query], Query]:
    """For queries that train. With nothing to learn from they warn, and fit and store nothing.

    The result is then what ``instead`` makes of the examples set aside, with nulls in the other
    ``columns``, or else empty. The jobs fail, so that a scheduler notices that no model was made.
    """

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoExamples as problem:
                warnings.warn(f"{query.__name__}: {problem}", stacklevel=2)
                nothing = create_small_dataframe(spark, [], columns)
                rows = instead(problem.set_aside, data_dir) if instead else nothing
                return nothing.unionByName(rows, allowMissingColumns=True).select(
                    *nothing.columns
                )

        return guarded

    return decorate
