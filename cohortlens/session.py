"""A Spark session configured for this library's jobs.

Adaptive execution re-plans joins and coalesces partitions at run time, and
its skew-join rule splits oversized partitions.  On a cluster, pass the
shared folder for work tables as ``checkpoint_dir`` (or set
``spark.checkpoint.dir`` in the cluster's defaults).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "cohortlens",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_SHIPPED: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Arrow-batched Python stages refer to library functions by module name.
    In local mode, unless ``COHORTLENS_INSTALLED_ON_WORKERS=1`` says the
    package is installed for the workers' Python, a zip of it is built once per
    application and distributed with ``addPyFile``.  On a cluster the package
    is expected to be installed in the executors' environment, as any other
    dependency of the job.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if os.environ.get("COHORTLENS_INSTALLED_ON_WORKERS") == "1" or not sc.master.startswith("local"):
        _SHIPPED.add(app)
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    pkg = os.path.join(root, "cohortlens")
    target = os.path.join(tempfile.mkdtemp(prefix="cohortlens-py-"), "cohortlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
