"""Incremental landing of raw CSV files into Bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketlake.sources.csv import CORRUPT, READ_OPTIONS, SOURCE_FILE, text_columns, text_schema
from marketlake.streaming.control import run_until


def ingest_new_files(spark: SparkSession, landing_dir: str, bronze_table: str,
                     checkpoint: str, columns: Sequence[str], glob: str = "*.csv",
                     files_per_batch: int | None = None, stop_after_batches: int | None = None):
    """Append to ``bronze_table`` only the CSV files not landed before, then stop.

    The file source's checkpoint records every file taken, and the Parquet
    sink's commit log makes each batch land exactly once, so a run stopped
    midway (``stop_after_batches`` simulates that) or repeated neither skips
    nor repeats a file. A file edited in place keeps its name and is not read
    again. A file with another header stops the run. Rows keep every column as text plus ``source_file``; a record that
    does not fit the header is kept with its raw text in ``corrupt_record``.
    Returns the streaming query after it stopped.
    """
    reader = (spark.readStream.schema(text_schema(columns)).options(**READ_OPTIONS)
              # Without it, files a week older than the newest are skipped, and forgotten.
              .option("maxFileAge", "36500d")
              .option("pathGlobFilter", glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.csv(landing_dir).select(
        *text_columns(columns, {}), F.col("_metadata.file_name").alias(SOURCE_FILE), CORRUPT)
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(bronze_table))
    return run_until(query, stop_after_batches)
