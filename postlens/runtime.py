"""Where jobs put the tables, lake folders and checkpoints they create.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir``, which on a cluster is a distributed file system every
executor can reach. Only in local mode, when that setting is absent, does the
library fall back to a fresh temporary folder on the one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        # The setting itself is fixed once the context starts; the context's
        # checkpoint folder can still be registered.
        root = tempfile.mkdtemp(prefix="postlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not created yet)."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name)
    return f"{checkpoint_root(spark)}/postlens/{safe}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows under ``path``, or none where nothing has been written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog identifier that does not exist yet."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def name_for(prefix: str, root: str) -> str:
    """The catalog identifier of what is kept under ``root``, the same in every session."""
    return f"{prefix}_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared checkpoint folder; read it back.

    Like :func:`cut_lineage`, the result survives the loss of the executors
    that computed it and ends the lineage. For wide tables it is also cheaper
    to read: later steps decode only the columns they select from compressed
    columnar files, instead of deserialising whole rows.
    """
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy per-row work.

    A table stored as one large Parquet row group is read by a single task.
    When the input would keep less than half of the cluster's cores busy, rows
    are redistributed round-robin so regex cleaning and scoring use every core.
    Above that a shuffle of the whole input costs more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
