"""Run a streaming query that writes to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import Settings
from pacewright.filesystem import Folder
from pacewright.session import create_empty_df
from pacewright.sinks.outputs import Outputs
from pacewright.sinks.table import Table
from pacewright.sources.tables import stream_table
from pacewright.streaming.appends import (
    BATCH_ID_COLUMN,
    AppendTable,
    Transform,
    unchanged,
)

# Spark writes the query id to the first file. The second is a copy stored alongside the tables.
_QUERY_ID = "checkpoint/metadata"
_OWNER = "owner.json"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob:
    """Manages the source, output tables and checkpoint of one streaming query.

    The tables record their last committed batch id, so they are only valid with the
    checkpoint that assigned it. Both are stored under `streams/<name>`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings, name: str
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings
        self._outputs = Outputs(spark, settings)
        self._folder = f"streams/{name}"
        self._files = Folder(spark, f"{self._outputs.path}/{self._folder}")
        self._tables: list[Table] = []

    def read(self, table_name: str) -> DataFrame:
        return stream_table(
            self._spark, self._data_dir, table_name, self._settings.files_per_batch
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        self._tables.append(self._outputs.table(f"{self._folder}/{name}", partition_by))
        return self._tables[-1]

    def appends(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        merge_fn: Transform = unchanged,
    ) -> AppendTable:
        return AppendTable(self.table(name, [*partition_by, BATCH_ID_COLUMN]), merge_fn)

    def run(
        self,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        refresh: Callable[[], None] = lambda: None,
    ) -> None:
        """Pass each micro-batch's new or changed rows to `on_batch`, resuming from the checkpoint.

        Apply projections and filters in `stream`: nothing in `on_batch` is pushed down to the source.
        `refresh` picks up changes to the static inputs. It is called at startup, and also before every
        batch of a long-running stream. Returns once all available data has been processed,
        unless `stream_interval` is set.
        """
        self._check_checkpoint()
        refresh()
        interval = self._settings.stream_interval

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._files.exists(_OWNER):
                self._files.create_text(_OWNER, self._files.read_text(_QUERY_ID))
            if interval:
                refresh()
            on_batch(batch_df, batch_id)

        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self._files.path}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _use_rocksdb_state_store(self._spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not all(table.exists for table in self._tables):
            # No input has arrived yet. Create empty tables so that readers do not fail on missing ones.
            on_batch(create_empty_df(self._spark, stream.schema), -1)

    def _check_checkpoint(self) -> None:
        """Reject a checkpoint that does not match the tables, as its batches would be mistaken for replays."""
        files = self._files
        if not files.exists(_OWNER):
            return
        query_id_matches = files.exists(_QUERY_ID) and files.read_text(
            _QUERY_ID
        ) == files.read_text(_OWNER)
        planned_batch_ids = [
            int(name) for name in files.children("checkpoint/offsets") if name.isdigit()
        ]
        if not query_id_matches or max(planned_batch_ids, default=-1) < max(
            table.last_batch_id for table in self._tables
        ):
            raise ValueError(
                f"the checkpoint in {files.path} was lost or replaced; restore it, or use a new output_dir"
            )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    Without a watermark state is never evicted, so it is kept off-heap. A query copies the
    session config when it starts, after which the config can be restored.
    """
    if spark.conf.get(_STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
