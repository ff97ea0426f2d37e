"""Helpers for starting streaming queries and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader

from tallyvault.schemas import TABLE_SCHEMAS
from tallyvault.session import default_settings
from tallyvault.sources.files import Location
from tallyvault.sources.footers import DeclaredTable
from tallyvault.sources.scratch import releasing_scratch
from tallyvault.sources.tables import get_declared_table, table_path

FILES_PER_BATCH = 1_000

# There is no watermark, so state grows without bound and must be kept off the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    Streaming `dropDuplicates` shuffles every duplicate of a row to the same task, whereas an aggregation
    combines them before the shuffle. In a stream, `current_timestamp` is the batch timestamp, so a
    row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("seen_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Location,
    interval: str | None,
) -> None:
    """Call `process_batch(batch_df, batch_id)` for each micro-batch until all available input is processed.

    With a trigger `interval` such as `1 minute`, the query runs indefinitely. On restart, Spark replays the
    unfinished batch with the same id and rows, so `process_batch` must be idempotent.
    Scratch tables are cleaned up after each batch.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch():
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_and_clean_up)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        query = writer.option("checkpointLocation", str(checkpoint)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class LandingZone:
    """The input tables in `data_dir` for one streaming query. Each file's schema is validated before it is processed."""

    def __init__(self, spark: SparkSession, data_dir: str, files_per_batch: int):
        self._spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._passed: dict[str, DeclaredTable | None] = {}

    def watch(self, table_name: str) -> DataFrame:
        """Read an input table's existing and future files as a stream with the declared schema."""
        self._passed[table_name] = None
        self._check_new_files(table_name)
        # Use a glob so the table can also be a single file. A plain path would have to be a folder.
        path_glob = table_path(self._data_dir, "{" + table_name + "}")
        return (
            file_reader(self._spark, self._files_per_batch)
            .schema(TABLE_SCHEMAS[table_name])
            .parquet(path_glob)
        )

    def run_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint: Location,
        interval: str | None,
    ) -> None:
        """Call the module-level `run_batches`, validating new files before each batch if `interval` is set.

        Without an `interval`, the query does not pick up files that arrive after it starts.
        """

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for table_name in self._passed:
                self._check_new_files(table_name)
            process_batch(batch_df, batch_id)

        run_batches(
            stream_df,
            process_batch if interval is None else validate_and_process,
            checkpoint,
            interval,
        )

    def _check_new_files(self, table_name: str) -> None:
        if Location(self._spark, table_path(self._data_dir, table_name)).exists():
            table = get_declared_table(self._spark, self._data_dir, table_name)
            table.check(self._passed[table_name])
            self._passed[table_name] = table
