"""Queries that inspect the catalog, or publish versions to it and read them back."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, sha2, to_date, trunc

from voxmood.functions.times import TimeWindow
from voxmood.operators import versions
from voxmood.operators.features import ROW_KEY
from voxmood.operators.keyed import deduplicate
from voxmood.operators.models import describe_models
from voxmood.plans import feature_table
from voxmood.queries.inputs import (
    NAMES,
    create_seeded_workspace,
    create_empty_workspace,
)
from voxmood.sources.tables import read_table
from voxmood.stores.catalog import LATEST, VersionExistsError

FIRST_QUARTER = TimeWindow(end=datetime(2025, 4, 1))

_LATEST_ENTRIES_SQL = r"""
    SELECT *, count(DISTINCT version) OVER (PARTITION BY kind, name) AS version_count
    FROM (
        SELECT kind, name, version, path,
               CASE WHEN regexp_full_match(version, 'v?[0-9]{1,18}(\.[0-9]{1,18})*')
                    THEN string_split(ltrim(version, 'v'), '.')::BIGINT[] END AS numbers
        FROM asset_catalog
    )
    QUALIFY row_number() OVER (
        PARTITION BY kind, name ORDER BY numbers DESC NULLS LAST, version DESC
    ) = 1
"""

LATEST_VERSIONS_SQL = f"""
    SELECT kind, name, version_count,
           if(numbers IS NULL, NULL, version) AS latest_version,
           if(numbers IS NULL, NULL, path) AS path
    FROM ({_LATEST_ENTRIES_SQL})
"""


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each catalog asset, ordered numerically, not lexically."""
    return versions.latest_versions(read_table(spark, data_dir, "asset_catalog"))


NEXT_VERSIONS_SQL = f"""
    SELECT kind, name,
           if(kind IN ('entity', 'model'), coalesce(raised, '1'), 'v' || coalesce(raised, '1.0.0'))
               AS next_version
    FROM (
        SELECT *, if(numbers IS NULL, NULL,
                     array_to_string(numbers[:-2] || [numbers[-1] + 1], '.')) AS raised
        FROM ({_LATEST_ENTRIES_SQL})
    )
"""


def next_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next version to publish for each catalog asset."""
    return versions.next_versions(read_table(spark, data_dir, "asset_catalog"))


FIRST_FREE_VERSIONS_SQL = """
    SELECT name,
           'v1.0.' || [n FOR n IN range(len(used) + 1) IF 'v1.0.' || n NOT IN used][1]
               AS free_version
    FROM (
        SELECT name, list(version) AS used FROM asset_catalog WHERE kind = 'feature_set' GROUP BY 1
    )
"""


def first_free_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first unused patch version of each feature set."""
    return versions.first_free_versions(read_table(spark, data_dir, "asset_catalog"))


FEATURE_SET_ENTITIES_SQL = """
    WITH entries AS (SELECT DISTINCT * FROM asset_catalog), pointers AS (
        SELECT name, version, stage,
               unnest(if(len(entities) > 0, range(len(entities)), [-1]))::INT AS position,
               unnest(entities) AS entity_ref
        FROM entries WHERE kind = 'feature_set'
    )
    SELECT pointers.name, pointers.version, position, pointers.stage, entity_ref,
           entity.name IS NOT NULL AS resolved,
           CASE WHEN entity.index_columns IS NOT NULL THEN coalesce(
               list_aggregate([c.name FOR c IN entity.index_columns], 'string_agg', ','), ''
           ) END AS index_columns
    FROM pointers
    LEFT JOIN (SELECT * FROM entries WHERE kind = 'entity') entity
        ON contains(entity_ref, ':')
       AND entity.name = regexp_extract(entity_ref, '(?s)^(.*):', 1)
       AND entity.version = split_part(entity_ref, ':', -1)
"""


def list_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature set version with its entity references, flagging unresolved ones."""
    return versions.list_feature_sets(read_table(spark, data_dir, "asset_catalog"))


REGISTERED_CORPUS_SQL = f"""
    SELECT filepath, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           coalesce((
               SELECT next_version FROM ({NEXT_VERSIONS_SQL})
               WHERE kind = 'data' AND name = '{NAMES.corpus}'
           ), 'v1.0.0') AS version
    FROM audio_files
"""


def register_audio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recordings as a new version, resolve the latest and checksum its files."""
    catalog = create_seeded_workspace(spark, data_dir).catalog
    files = read_table(spark, data_dir, "audio_files")
    feature_table.register_audio_corpus(files, catalog, NAMES.corpus)
    latest_entry = catalog.resolve("data", NAMES.corpus)
    return catalog.read(latest_entry).select(
        "filepath",
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        lit(latest_entry.version).alias("version"),
    )


def _count_rows_per_filename(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by, "filename").agg(
        count("*").alias("row_count"), F.max("feature_ts").alias("newest_ts")
    )


WEEKLY_VERSIONS_SQL = """
    SELECT 'v1.0.' || (row_number() OVER (ORDER BY week_start) - 1) AS version, *
    FROM (
        SELECT date_trunc('week', feature_ts)::DATE AS week_start,
               count(DISTINCT (filename, feature_ts)) AS row_count,
               count(DISTINCT filename) AS filename_count, max(feature_ts) AS newest_ts
        FROM clip_features GROUP BY 1
    )
"""


def publish_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature history as weekly versions and summarise each one's stored rows.

    Also verifies that published versions are immutable by attempting to overwrite the first one.
    """
    catalog = create_empty_workspace(spark).catalog
    asset_name = NAMES.feature_table
    history = read_table(spark, data_dir, "clip_features")
    if feature_table.publish_weekly_versions(history, catalog, asset_name):
        try:
            catalog.publish_version(history, asset_name, "v1.0.0")
        except VersionExistsError:
            stored_df = catalog.read_all_versions(asset_name)
        else:
            raise RuntimeError("the catalog let a published version be replaced")
    else:
        stored_df = history.withColumn("version", lit(None).cast("string"))
    return (
        _count_rows_per_filename(stored_df, "version")
        .groupBy("version")
        .agg(
            trunc(to_date(F.max("newest_ts")), "week").alias("week_start"),
            F.sum("row_count").alias("row_count"),
            count("*").alias("filename_count"),
            F.max("newest_ts").alias("newest_ts"),
        )
    )


LOADED_VERSIONS_SQL = """
    SELECT requested, filename, version,
           count(DISTINCT feature_ts) AS row_count, max(feature_ts) AS newest_ts
    FROM clip_features
    JOIN (VALUES ('latest', 'v1.0.10'), ('v1.0.9', 'v1.0.9')) loads(requested, version)
        ON requested = 'latest' OR feature_ts < '2025-04-01'
    GROUP BY ALL
"""


def read_feature_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish v1.0.10 followed by v1.0.9, then load both v1.0.9 and the latest version."""
    catalog = create_empty_workspace(spark).catalog
    asset_name = NAMES.feature_table
    features_df = deduplicate(read_table(spark, data_dir, "clip_features"), ROW_KEY)
    full_history = catalog.read(
        catalog.publish_version(features_df, asset_name, "v1.0.10")
    )
    catalog.publish_version(
        full_history.where(FIRST_QUARTER.holds(col("feature_ts"))), asset_name, "v1.0.9"
    )

    def load_version_summary(requested_version: str) -> DataFrame:
        entry = catalog.resolve("data", asset_name, requested_version)
        return _count_rows_per_filename(catalog.read(entry)).select(
            lit(requested_version).alias("requested"),
            "filename",
            lit(entry.version).alias("version"),
            "row_count",
            "newest_ts",
        )

    return reduce(DataFrame.unionByName, map(load_version_summary, ["v1.0.9", LATEST]))


MODEL_DESCRIPTIONS_SQL = """
    SELECT model_name, model_version, len(centre)::INT AS input_width,
           len(hidden_bias)::INT AS hidden_units, activation, classes,
           len(parameters) AS parameter_count,
           list_sum([abs(x) FOR x IN parameters]) AS absolute_sum,
           model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest
    FROM (
        SELECT *, flatten(hidden_weights) || hidden_bias || flatten(output_weights) || output_bias
                      AS parameters
        FROM stored_models
    )
"""


def register_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored models in a new registry, and describe the copies loaded from it."""
    registry = create_empty_workspace(spark).models
    registry.register_all(read_table(spark, data_dir, "stored_models"))
    return describe_models(registry.models())
