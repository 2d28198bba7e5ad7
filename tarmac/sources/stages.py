"""Stage writes that cut lineage.

A stage is written as Parquet into a fresh folder under the cluster's shared
checkpoint folder and read back, so later steps start from files instead of
recomputing the whole plan, and a lost executor only costs the tasks of the
current stage. Every write goes to a new folder: a rerun produces the same
content next to the old one and never deletes anything.

A stage that other jobs look up has versions: each run writes a new folder and, once that is
complete, makes it current with an empty marker file. Readers only ever see the current
version, so a run that stopped half-way is never read and a rerun replaces the stage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.session import new_run_path, shared_root


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_stage(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as stage ``name`` in the shared folder and read it back."""
    return write_stage(df, new_run_path(df.sparkSession, name), partition_by)


def stage_root(spark: SparkSession, name: str, source: str) -> str:
    """The folder of the versions of stage ``name`` made from the tables in ``source``.

    It lies in the folder of ``spark.checkpoint.dir``, which later sessions share, and only
    without that setting in the session's own folder.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{shared.rstrip('/')}/tarmac-stages/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def _markers(spark: SparkSession, root: str):
    """The file system of ``root``, the folder of its markers, and their names in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_current")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return files, folder, sorted(f.getPath().getName() for f in found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Name of the version that was made current last, or None before the first one."""
    names = _markers(spark, root)[2]
    return names[-1].partition("-")[2] if names else None


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """Let readers of ``root`` see ``version`` from now on, whose files must be complete."""
    files, folder, names = _markers(spark, root)
    number = int(names[-1].partition("-")[0]) + 1 if names else 1
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:09d}-{version}")).close()


def publish_stage(df: DataFrame, root: str, note: str = "run") -> DataFrame:
    """Write ``df`` as the new current version under ``root``; ``note`` begins the version's name."""
    version = f"{note}-{uuid.uuid4().hex}"
    stage = write_stage(df, f"{root}/{version}")
    make_current(df.sparkSession, root, version)
    return stage


def read_stage(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The current version under ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete stage in {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{version}")
