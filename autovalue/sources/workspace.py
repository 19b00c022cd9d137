"""The shared working folder a cluster names for checkpoints."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    The folder must be on storage every executor shares; it is never a
    machine-local temporary folder.  When only the setting is present it is
    also installed as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_root(spark: SparkSession) -> str:
    """Folder for published tables and stream state of jobs run without explicit targets.

    ``autovalue.work.dir`` names it; otherwise it lies under the checkpoint
    folder.  Only a local session may go without both and use the SQL warehouse
    folder: on a cluster that can be a folder of one machine.
    """
    explicit = spark.conf.get("autovalue.work.dir", None)
    if explicit:
        return explicit.rstrip("/")
    try:
        return checkpoint_root(spark).rstrip("/") + "/autovalue"
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/autovalue"


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once for several later uses, surviving executor loss.

    With a checkpoint folder configured the rows are written there by an eager
    ``checkpoint()``: a lost executor costs nothing and the lineage is cut.
    Without one the rows are persisted, and lost blocks are recomputed.
    """
    try:
        checkpoint_root(df.sparkSession)
    except RuntimeError:
        return df.persist()
    return df.checkpoint(eager=True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have ``path``, an existing folder that this run made, deleted when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder under the working folder, and read back.

    Spark then knows the size in bytes and picks the join strategy itself, a
    lost executor costs nothing, and a later run never meets this run's rows.
    The folder goes when the application ends.  ``options`` are the writer's.
    """
    path = f"{work_root(df.sparkSession)}/kept/{uuid4().hex}"
    df.write.options(**options).parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
