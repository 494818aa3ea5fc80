"""Stage department files as they arrive in a watched folder, each file name once.

The folder is watched by Structured Streaming's ``binaryFile`` source, whose
checkpoint remembers every file it delivered, so a restart resumes where it
stopped. Each micro-batch stages its new files with
:func:`retailstar.sources.staging.stage_files` into its own ``_batch_id``
partition; file names staged by an earlier micro-batch are skipped, so a file
copied in again under the same name is not staged twice, and a replayed
micro-batch overwrites only its own partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.sources.staging import stage_files
from retailstar.sources.store import BATCH_COLUMN, TableStore, make_dirs
from retailstar.session import scratch_path


@dataclass
class StagingStream:
    spark: SparkSession
    state_dir: str
    department: str = "operations"
    trust_pickle: bool = False
    batches: list[int] = field(default_factory=list)

    def __post_init__(self):
        self.store = TableStore(self.spark, self.state_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        name = F.element_at(F.split("path", "/"), -1)
        listing = batch.select("path", name.alias("file_name"),
                               F.lower(F.regexp_extract(name, r"\.([A-Za-z0-9]+)$", 1)).alias("extension"))
        staged = self.store.read_or_none("staged")
        start = 0
        if staged is not None:
            earlier = staged.filter(F.col(BATCH_COLUMN) < batch_id)
            listing = listing.join(earlier.select(F.col("_source_file").alias("file_name")).distinct(),
                                   "file_name", "left_anti")
            top = earlier.agg(F.max("_row")).first()[0]
            start = (top + 1) if top is not None else 0
        listing = listing.dropDuplicates(["file_name"])
        if listing.isEmpty():
            return
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        result = stage_files(self.spark, listing, self.department, run_ts,
                             store=TableStore(self.spark, scratch_path(self.spark, f"staging-batch-{batch_id}")),
                             trust_pickle=self.trust_pickle, row_offset=start)
        self.store.write_batch(result.rows, "staged", batch_id, ["_source_file", "_row"])
        self.store.write_batch(result.summary, "load_summary", batch_id, ["file_name"])
        self.batches.append(batch_id)

    def staged(self) -> DataFrame:
        return self.store.read("staged").drop(BATCH_COLUMN)


def start_staging_stream(spark: SparkSession, watch_dir: str, checkpoint: str, stager: StagingStream,
                         available_now: bool = False) -> StreamingQuery:
    """Watch ``watch_dir`` for new files; only the listing columns are read by the source.

    With ``available_now`` the query stages what has arrived and stops.
    """
    make_dirs(spark, watch_dir)
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).load(watch_dir) \
        .select("path", "length", "modificationTime")
    writer = files.writeStream.foreachBatch(stager.process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
