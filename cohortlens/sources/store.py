"""Work tables in the shared checkpoint folder.

Jobs write their intermediate and final tables under the folder that the
session names in ``spark.checkpoint.dir``.  Writing and reading back cuts the
lineage, so a lost executor costs a re-read of the written files rather than
a recomputation of the whole cohort.  In local mode, and only when the
setting is unset, a fresh temporary folder is created and registered; on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
    current = tempfile.mkdtemp(prefix="cohortlens-work-")
    spark.conf.set(_CONF, current)
    sc.setCheckpointDir(current)
    return current


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    order_by: list[str | Column] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet or header CSV; ``order_by`` sorts the rows across files."""
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def materialize(
    df: DataFrame, name: str, order_by: list[str | Column] | None = None
) -> DataFrame:
    """Write ``df`` to a new folder under the work folder and return it read back."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    write_table(df, path, "parquet", order_by)
    return spark.read.parquet(path)
