"""Incremental upkeep of "the latest good fetch of each url" from a stream of page fetches.

Fetch rows arrive as Parquet files in a folder, in any order and possibly late. Each micro-batch
is reduced to its best row per url and written to ``<table>/batch=<id>`` in overwrite mode, so a
batch that is replayed after a restart rewrites exactly the same folder (no duplicates), and the
query's checkpoint records which files were consumed. The table is read back by reducing all
batch folders per url with the same rule, which is associative and idempotent: a late row older
than the kept one never wins, and the final rows equal the batch merge of the whole input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchsheet.plans.pages import FETCH_COLUMNS, latest_per_url
from matchsheet.session import checkpoint_dir
from matchsheet.sources.tables import PAGE_STORE, table_path


def start_latest_fetch_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                              file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Start the stream that folds new fetch files into the table at ``table_path``.

    Returns the running ``StreamingQuery``. With ``available_now`` the query processes what is in
    ``source_dir`` (a folder, or a glob pattern of files and folders) and stops; otherwise it keeps
    watching there.
    """
    reader = spark.readStream.schema(PAGE_STORE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fetches = reader.parquet(source_dir)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        latest_per_url(batch).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")

    writer = fetches.writeStream.foreachBatch(fold_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest_fetches(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: one row per url, its latest good fetch (else its latest fetch)."""
    schema = T.StructType([*PAGE_STORE.fields, T.StructField("batch", T.LongType())])
    batches = spark.read.schema(schema).parquet(table_path)
    return latest_per_url(batches.select(*FETCH_COLUMNS))


def compact_latest_fetches(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Write the reduced table to ``out_path`` (a new folder) and return it read back."""
    read_latest_fetches(spark, table_path).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(PAGE_STORE).parquet(out_path).select(*FETCH_COLUMNS)


def page_fetch_stream_latest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over the stored page table of a corpus folder and return the kept rows.

    The table and the stream checkpoint live below ``work_dir`` (by default a fresh folder in the
    session's checkpoint folder); rerunning with the same ``work_dir`` resumes from the checkpoint.
    """
    work = work_dir or f"{checkpoint_dir(spark).rstrip('/')}/page-stream-{uuid.uuid4().hex}"
    # As a glob pattern, the path may be one file or a folder of part files.
    source = table_path(root, "page_store")
    query = start_latest_fetch_stream(spark, f"{source[:-1]}[{source[-1]}]", f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return read_latest_fetches(spark, f"{work}/table")
