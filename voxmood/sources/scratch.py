"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from voxmood.sources.tables import save_and_reload_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _create_temp_root() -> str:
    """Create the fallback scratch folder for local sessions. It is removed on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="voxmood-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_temp_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, in a folder named after the application.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_scratch_root(spark)}/voxmood-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that executor loss cannot change the result."""
    return save_and_reload_table(rows, new_scratch_path(rows.sparkSession, "rows"))
