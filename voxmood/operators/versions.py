"""Version catalog queries, evaluated for all names at once.

All queries use partial aggregations or equi-joins, so the rows for a name with many versions are
never sorted or collected in a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from voxmood.functions.versions import (
    increment_version,
    patch_number,
    patch_version,
    parse_version,
)
from voxmood.operators.keyed import deduplicate, salted_lookup_join

ENTRY_KEY = ("kind", "name", "version")


def _newest():
    """Aggregate to the numerically highest valid version, breaking ties lexicographically."""
    parsed_version = parse_version(col("version"))
    return F.max(
        when(parsed_version.isNotNull(), struct(parsed_version, "version", "path"))
    )


def latest_versions(entries: DataFrame) -> DataFrame:
    """Return the version count, numerically highest version and its path per kind and name."""
    versions = entries.select(*ENTRY_KEY, "path").distinct()
    latest = versions.groupBy("kind", "name").agg(
        count("*").alias("version_count"), _newest().alias("newest")
    )
    return latest.select(
        "kind",
        "name",
        "version_count",
        col("newest.version").alias("latest_version"),
        "newest.path",
    )


def next_versions(entries: DataFrame) -> DataFrame:
    """Return the next version per kind and name, or the initial version if none is valid."""
    latest = entries.groupBy("kind", "name").agg(_newest()["version"].alias("newest"))
    next_version = increment_version(col("kind"), col("newest"))
    return latest.select("kind", "name", next_version.alias("next_version"))


def first_free_versions(entries: DataFrame) -> DataFrame:
    """Return the lowest unused ``v1.0.N`` version per feature set, so that gaps are filled.

    N is either 0 or a used patch number plus 1, so each row generates both candidates and marks
    its own patch number as taken.
    """
    used_patches = entries.where(col("kind") == "feature_set").select(
        "name", coalesce(patch_number(col("version")), lit(-1)).alias("used")
    )
    candidates = used_patches.withColumn(
        "number", explode(array("used", col("used") + 1, lit(0)))
    )
    unused_patches = (
        candidates.groupBy("name", "number")
        .agg(bool_or(col("number") == col("used")).alias("taken"))
        .where(~col("taken"))
    )
    return unused_patches.groupBy("name").agg(
        patch_version(F.min("number")).alias("free_version")
    )


def list_feature_sets(entries: DataFrame) -> DataFrame:
    """Return one row per feature set version and entity reference, flagging whether it resolves."""
    feature_sets = deduplicate(
        entries.where(col("kind") == "feature_set"), ["name", "version"]
    )
    entity_refs = feature_sets.select(
        "name",
        "version",
        "stage",
        posexplode_outer("entities").alias("position", "entity_ref"),
    )
    # References are split on the last colon, so a version containing a colon cannot be referenced.
    entities = entries.where(
        (col("kind") == "entity") & ~col("version").contains(":")
    ).select(
        concat_ws(":", "name", "version").alias("entity_ref"),
        lit(True).alias("resolved"),
        array_join("index_columns.name", ",").alias("index_columns"),
    )
    joined = salted_lookup_join(
        entity_refs, entities, ["entity_ref"], spread_by=["name", "version", "position"]
    )
    return joined.fillna({"position": -1, "resolved": False}).select(
        "name",
        "version",
        "position",
        "stage",
        "entity_ref",
        "resolved",
        "index_columns",
    )
