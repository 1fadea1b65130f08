"""Shuffling a corpus into training shards of equal size.

A shuffle of data far larger than memory takes two passes.  The first scatters
the records by a seeded hash into buckets that fit in memory; the second
shuffles each bucket on its own (Fisher-Yates) and writes it.  Every order of
the records is then about as likely as any other, and each task holds one bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefold.operators.relational import sized_broadcast
from carefold.sources.tables import read_table
from carefold.sources.workspace import run_folder

SHARDS = 8
BUCKET_BYTES = 32 << 20


def write_shards(
    documents: DataFrame, path: str, shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write the documents, shuffled, to one folder per shard under ``path`` and return them as read back.

    Columns: ``record`` (the document's own columns, whatever their names), ``shard``
    and ``slot``, its gapless place in the shard from 0.  Shards differ by one document
    at most.  The same seed gives the same order again if no ``doc_id`` repeats.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total, n_bytes = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, math.ceil(n_bytes / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(buckets)).cast("int").alias("bucket")

    def shuffled(key: tuple, rows: pa.Table) -> pa.Table:
        by_id = pc.sort_indices(pc.struct_field(rows["record"].combine_chunks(), "doc_id")).to_numpy()
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(by_id)
        places = pa.array(np.arange(len(order)), pa.int64())
        return rows.take(pa.array(order)).append_column("place", places)

    scattered = documents.select(bucket, F.struct(*[documents[c] for c in documents.columns]).alias("record"))
    placed = scattered.groupBy("bucket").applyInArrow(shuffled, T.StructType([*scattered.schema, T.StructField("place", T.LongType())]))
    sizes = documents.select(bucket).groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    position = F.col("offset") + F.col("place")
    first_of_shard = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    (
        placed.join(sized_broadcast(offsets), "bucket")
        .withColumn("position", position)
        .withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)}L)"))
        .select("record", "shard", (F.col("position") - first_of_shard).alias("slot"))
        .write.partitionBy("shard")
        .parquet(path)
    )
    schema = T.StructType([T.StructField("record", scattered.schema["record"].dataType), T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def documents_in_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of ``tables`` in equal shards, one row per document with its size and checksum."""
    written = write_shards(read_table(spark, tables, "documents"), run_folder(spark, "shards"))
    text = F.coalesce("record.text", F.lit(""))
    return written.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
