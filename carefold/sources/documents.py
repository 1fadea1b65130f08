"""Document indexes: nested rows stored as JSON lines for a search engine.

Two kinds of index are offered:

* an **append index** (``append_documents``) gives every written document a
  new generated id, so writing a batch twice stores it twice, as a search
  engine does with auto-generated ids;
* an **upsert index** (``upsert_documents``) keys documents by an id column:
  a later document with the same id replaces the whole earlier one.  Each
  batch lands in its own ``batch_id=<n>`` folder, so replaying a batch
  rewrites the same folder and changes nothing.

Both store one JSON object per line with NULL fields kept and timestamps in
ISO-8601 to the microsecond.  ``export_json_lines`` renders any nested
frame the same way for hand-off to an external indexer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from carefold.sources.workspace import path_exists

# JSON rendering: keep NULL fields, and print timestamps with microseconds
# (the default keeps only milliseconds).
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("documents")), obs


def append_documents(df: DataFrame, index_path: str, id_column: str = "doc_id", batch_id: int | None = None) -> int:
    """Append every row of ``df`` as a new document with a generated id.

    With a ``batch_id`` the documents get a folder of their own, which a rerun of
    that batch replaces, so a run that failed before its commit leaves no duplicates.
    Returns the number of documents written, counted during the write.
    """
    docs = df.select(F.expr("uuid()").alias(id_column), *[F.col(c) for c in df.columns])
    docs, obs = _observed_count(docs, "append_documents")
    mode, path = ("append", index_path) if batch_id is None else ("overwrite", f"{index_path}/batch_id={int(batch_id)}")
    docs.write.mode(mode).options(**JSON_OPTIONS).json(path)
    return int(obs.get.get("documents") or 0)


def read_append_index(spark: SparkSession, index_path: str, schema: StructType, id_column: str = "doc_id") -> DataFrame:
    """Read an append index; ``schema`` is the document schema without the id."""
    full = StructType([StructField(id_column, StringType(), True), *schema.fields])
    if not path_exists(spark, index_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).options(**JSON_OPTIONS).json(index_path).select(*full.names)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row that is largest by ``order``.

    Ties on ``order`` are broken by all other columns, so the pick is
    deterministic whatever the input partitioning.
    """
    order = [c for c in order if c != key]
    rest = [c for c in df.columns if c != key and c not in order]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_row"))
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def upsert_documents(df: DataFrame, index_path: str, id_column: str, order_column: str, batch_id: int) -> int:
    """Upsert the documents of batch ``batch_id`` into a keyed index.

    Rows with a NULL id are not indexed.  Within the batch the row with the
    largest ``order_column`` wins for each id.  Writing the same batch id
    again replaces that batch's folder only, so replays are harmless; a batch that
    ``compact_index`` has folded in is not written again.
    Returns the number of documents written.
    """
    from carefold.sources.parquet import live_part, write_batch_partition

    live = live_part(df.sparkSession, index_path)
    if batch_id <= live.base:
        return 0
    batch, obs = _observed_count(latest_per_key(df, id_column, [order_column]), "upsert_documents")
    write_batch_partition(batch, live.folder, batch_id, fmt="json")
    return int(obs.get.get("documents") or 0)


def read_upsert_index(spark: SparkSession, index_path: str, schema: StructType, id_column: str) -> DataFrame:
    """The current documents of an upsert index: per id, the latest batch's document."""
    stored = _stored_documents(spark, index_path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    newest = stored.groupBy(id_column).agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, [id_column, "batch_id"], "left_semi").select(*schema.names)


def _stored_documents(spark: SparkSession, index_path: str, schema: StructType) -> DataFrame | None:
    from carefold.sources.parquet import live_part

    folder = live_part(spark, index_path).folder
    full = StructType([*schema.fields, StructField("batch_id", IntegerType(), True)])
    return spark.read.schema(full).options(**JSON_OPTIONS).json(folder) if path_exists(spark, folder) else None


def compact_index(spark: SparkSession, index_path: str, schema: StructType, id_column: str) -> int | None:
    """Fold the batches of an upsert index into one that holds each document once.

    Readers see the same documents before, during and after it.  Returns the number of
    the last batch folded in, or None when there is nothing new to compact.
    """
    from carefold.sources.parquet import live_part, switch_part

    stored = _stored_documents(spark, index_path, schema)
    last = None if stored is None else stored.agg(F.max("batch_id")).first()[0]
    if last is None or live_part(spark, index_path).base >= last:
        return None
    switch_part(read_upsert_index(spark, index_path, schema, id_column), index_path, last, fmt="json")
    return last


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines files, one document per line."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, id_column: str, id_type: str = "bigint") -> DataFrame:
    """Read exported JSON lines back as (id, json text) pairs."""
    text = spark.read.text(path)
    return text.select(
        F.get_json_object("value", f"$.{id_column}").cast(id_type).alias(id_column),
        F.col("value").alias("json"),
    )

