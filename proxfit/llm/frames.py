"""DataFrame helpers shared by the corpus operators: stored intermediate tables, and texts joined to pairs.

Joins on keys that a few values dominate are left to Spark, which splits such partitions at run
time (``spark.sql.adaptive.skewJoin.enabled``, on by default). It cannot do so where a side was just
grouped by the key, so such sides are stored first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxfit.sources.storage import checkpoint_dir, output_root

def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share; set below the output folder where unset."""
    found = checkpoint_dir(spark)
    if found is None:
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/checkpoints")
        found = spark.sparkContext.getCheckpointDir()
    return found


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it from there, which cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Unlike :func:`settle` the copy is compressed and columnar, so later steps read only the
    columns they need. The folder is new and is deleted when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path, partitionBy=list(partition_by) or None)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column | str) -> DataFrame:
    """``df`` as one struct column ``row`` plus the named columns, so that no name can clash."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     *[(df[f"`{c}`"] if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def with_texts(source: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) of unlike ids, each once, with ``text_a`` and ``text_b`` from ``source`` (id, text).

    Both ends of a pair meet the texts in one join. An id that repeats has its smallest text. The
    number of partitions is fixed, as comparing two texts takes far longer than their size suggests.
    """
    parts = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pairs.withColumn("id", F.explode(F.array("a", "b"))).join(source, "id")
    return found.repartition(parts, "a", "b").groupBy("a", "b").agg(
        *[F.min(F.when(F.col("id") == F.col(end), F.col("text"))).alias(f"text_{end}") for end in ("a", "b")],
        *[F.first(c).alias(c) for c in pairs.columns if c not in ("a", "b")])
