"""Session-level helpers: reliable scratch locations for lineage cuts.

Jobs that reuse an intermediate result many times (dictionaries, fitted
factors, holdout samples) cut its lineage with ``DataFrame.checkpoint``, which
writes to ``spark.checkpoint.dir``.  On a cluster that setting must name a
shared, reliable folder; the library reads it from the session and only
falls back to a private temporary folder when Spark runs in local mode,
where the driver's disk is the cluster's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, making sure Spark uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="shelfcast-ckpt-")
        spark.conf.set(_CONF_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint folder (not created)."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/shelfcast-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and return a DataFrame reading it.

    Unlike ``localCheckpoint`` or ``persist``, the result survives the loss of
    executors, so downstream stages never recompute a non-deterministic
    upstream (a range partitioning, a sample) differently.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_by_value(module_name: str) -> None:
    """Send functions of ``module_name`` to Python workers by value.

    Operators that run Python on executors (``mapInArrow``) then work even
    where the package is installed only on the driver, as in notebooks or
    local sessions; a cluster install is picked up all the same.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed because its folder is missing or holds no committed file."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def join_path(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


__all__ = ["checkpoint_dir", "scratch_path", "cut_lineage", "local_path", "join_path", "nothing_stored", "ship_by_value"]
