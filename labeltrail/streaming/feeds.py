"""Streaming readers for the source tables."""

import math

from pyspark.sql import DataFrame

from labeltrail.sources.reader import Sources
from labeltrail.sources.schemas import SCHEMAS
from labeltrail.storage.warehouse import Warehouse

# Split a backlog into several micro-batches so that an interruption loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_CORE = 64


def read_stream(
    sources: Sources, table: str, warehouse: Warehouse, num_batches: int = MIN_BATCHES
) -> DataFrame:
    """Read a source table as a stream with its declared schema, in micro-batches of bounded size.

    A directory is streamed in place, so files added later are picked up. A single file or a catalog
    table cannot be streamed directly, so it is copied once, unchanged, to files in ``warehouse``.
    """
    spark = sources.spark
    df = sources[table]
    path = sources.path(table)
    if not sources.is_folder(table):
        snapshot = warehouse.table(f"{table}_feed")
        fingerprint = sources.describe(table)
        if not snapshot.has(1, fingerprint):
            snapshot.replace(
                df, fingerprint, maxRecordsPerFile=math.ceil(df.count() / num_batches)
            )
        df = snapshot.read()
        path = snapshot.latest_folder()
    max_files = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_batch = max(
        1, min(math.ceil(len(df.inputFiles()) / num_batches), max_files)
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
