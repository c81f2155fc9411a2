"""Session settings and the shared work folder the jobs write through.

Jobs never pick a machine-local temporary folder: anything they stage goes under
the shared folder the cluster names in ``spark.checkpoint.dir``. A session that
has none (a laptop, a test) can be given one with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shiftflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(directory)
    return directory.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/shiftflow-work/{label}-{uuid.uuid4().hex}"


def stage(df, label: str):
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder
    and read it back: the lineage is cut, and later readers prune columns.

    Unlike ``DataFrame.checkpoint()`` (serialized rows), every reader of the
    staged data scans only the columns it uses. Row order is not kept. Ids written as text take
    half the room under zstd that they take under Spark's default codec.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
