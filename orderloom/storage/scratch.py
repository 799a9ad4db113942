"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.storage.folder import Folder, StagingTables

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder under the scratch root, for jobs with no explicit output location."""
    return get_scratch_root(spark) / f"{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a staging table that is deleted when the application exits.

    Unlike a checkpoint, the table supports column pruning and gives the join planner accurate size statistics.
    """
    staging_tables = StagingTables(get_scratch_root(df.sparkSession))
    materialized_df = staging_tables.write(uuid4().hex, df)
    staging_tables.drop_at_exit()
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def _temporary_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="orderloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
