"""Session helpers: where jobs keep the tables they write.

Jobs that must persist state (document stores, indexes, stream checkpoints)
write under the shared folder named by ``spark.checkpoint.dir``.  On a local
master with no such setting a private temporary folder is created once per
session, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.checkpoint.dir`` when set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="docfacts-")
    return _LOCAL_ROOTS[app]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return os.path.join(storage_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stream_dir(spark: SparkSession, name: str, folder: str) -> str:
    """The folder of a stream over the tables in ``folder``, where a restart finds its checkpoint."""
    return os.path.join(storage_root(spark), "streams", f"{name}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")


def input_dir(spark: SparkSession, name: str, *tables: DataFrame) -> str:
    """A folder that later runs over the same input files find again; changed files lead to another one."""
    prints = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        seen = files.agg(F.count("*"), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()
        prints.append(tuple(seen))
    return os.path.join(storage_root(spark), "stores", f"{name}-{hashlib.sha256(repr(prints).encode()).hexdigest()[:16]}")
