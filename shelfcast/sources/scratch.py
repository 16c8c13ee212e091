"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Small row groups reduce writer memory use and let a file be split across tasks.
STAGING_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, making it the checkpoint directory if none is set.

    Only local mode has a default: a new temporary folder that is removed when the process
    exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "shelfcast", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint to avoid recomputing a DataFrame that is read repeatedly."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write Parquet to get compression and column pruning."""
    path = new_run_path(rows.sparkSession, prefix)
    rows.write.options(**STAGING_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
