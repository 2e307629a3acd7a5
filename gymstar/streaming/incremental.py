"""Building blocks for exactly-once streaming jobs over file sources.

Streams here run with ``foreachBatch``. Each micro-batch is applied with
idempotent steps, so a batch re-executed after a failure (Spark replays the
last uncommitted batch from the checkpoint) changes nothing the second time:

* ``append_new_rows`` adds only keys not already stored, checking the store
  only in the partitions the batch touches (partition pruning); exact copies
  arriving in any later batch are therefore dropped, however late.
* ``publish_version`` writes a result table as a numbered version and then
  creates its commit marker; readers take the newest committed version.

No event-time watermark is needed, so rows of any lateness, and rows with
out-of-range timestamps, count exactly like in a batch run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gymstar.sources import publish


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A file-source stream of Parquet files under ``path``, oldest files first.

    ``path`` may also name a single file; its folder is then watched for that
    file name only.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if publish.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def store_exists(spark: SparkSession, path: str) -> bool:
    return publish.exists(spark, f"{path}/_SUCCESS") or publish.exists(spark, path)


def stored_keys(rows: DataFrame, store_path: str, key: str, partition_cols: Sequence[str]) -> DataFrame:
    """The store's keys in the partitions that ``rows`` fall into, one folder each; other folders are not read."""
    stored = rows.sparkSession.read.schema(rows.schema).parquet(store_path)
    touched = rows.select(*partition_cols).distinct().collect()
    for col in partition_cols:
        stored = stored.where(F.col(col).isin(sorted({r[col] for r in touched if r[col] is not None})))
    return stored.select(*partition_cols, key)


def append_new_rows(batch: DataFrame, store_path: str, key: str, partition_cols: Sequence[str]) -> None:
    """Append the rows of ``batch`` whose ``key`` is not in the store yet.

    Rows sharing a key are exact copies, so they share the partition columns
    too; only the partitions present in the batch are compared.
    """
    spark = batch.sparkSession
    rows = batch.distinct()
    if store_exists(spark, store_path):
        rows = rows.join(stored_keys(batch, store_path, key, partition_cols), [*partition_cols, key], "left_anti")
    # Few files per touched partition and batch (not one per task and partition);
    # adaptive execution splits a partition too large for one task.
    rows = rows.hint("rebalance", *partition_cols)
    rows.write.mode("append").partitionBy(*partition_cols).parquet(store_path)


def new_rows_of_batch(batch: DataFrame, store_path: str, key: str, partition_cols: Sequence[str],
                      stage_path: str) -> DataFrame:
    """The batch's rows with keys not stored yet, then added to the store.

    The delta is written to ``stage_path`` (one folder per batch id) before
    the store is touched; a replayed batch finds its staged delta and reuses
    it, so increments derived from it are the same on every attempt.
    """
    spark = batch.sparkSession
    if not publish.exists(spark, f"{stage_path}/_SUCCESS"):
        rows = batch.distinct()
        if store_exists(spark, store_path):
            rows = rows.join(stored_keys(batch, store_path, key, partition_cols), [*partition_cols, key], "left_anti")
        rows.write.mode("overwrite").parquet(stage_path)
    delta = spark.read.schema(batch.schema).parquet(stage_path)
    append_new_rows(delta, store_path, key, partition_cols)
    return delta


def version_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The newest committed version older than ``batch_id`` (empty before the first)."""
    path, fs = publish._fs(spark, f"{root.rstrip('/')}/{publish.MARKERS}")
    limit = f"{batch_id:012d}"
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    older = [n for n in names if n < limit]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(publish.run_path(root, older[-1]))


def add_counts(prev: DataFrame, inc: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per key, previous totals plus this batch's increments (missing sides count as zero)."""
    joined = prev.alias("p").join(inc.alias("i"), list(keys), "full_outer")
    return joined.select(*keys, *[(F.coalesce(F.col(f"p.{m}"), F.lit(0)) + F.coalesce(F.col(f"i.{m}"), F.lit(0)))
                                  .alias(m) for m in measures])


def publish_version(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> str:
    """Write ``df`` as version ``batch_id`` of ``root`` and commit it (idempotent per batch)."""
    version = f"{batch_id:012d}"
    path = publish.run_path(root, version)
    if publish.current_run(spark, root) == version:
        return path
    df.write.mode("overwrite").parquet(path)
    if not publish.exists(spark, f"{root.rstrip('/')}/{publish.MARKERS}/{version}"):
        publish.publish(spark, root, version)
    return path


def current_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version of ``root`` (an empty frame of ``schema`` before the first)."""
    run = publish.current_run(spark, root)
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(publish.run_path(root, run))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  stage: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    ``stage`` holds a folder per batch with what a replay of that batch needs. A
    batch is never replayed once the next one starts, so its folder goes then.
    """
    spark = stream.sparkSession
    staged: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        while staged:
            publish.remove(spark, staged.pop())
        folder = f"{stage}/{batch_id}"
        new = stage and not publish.exists(spark, folder)
        handler(batch, batch_id)
        if new:
            staged.append(folder)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
