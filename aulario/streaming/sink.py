"""Exactly-once delivery of micro-batches into a store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aulario.session import get_parallelism
from aulario.sources.files import Location
from aulario.sources.store import Snapshot, Store, Transaction

# Without a watermark, state grows with the number of distinct keys, so keep it in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``apply`` function that writes each micro-batch to a store.

    The batch ID is committed atomically with the batch's changes, so a batch replayed after a restart
    is not applied twice. ``settings`` are defaults for Spark configs that the session has not set.
    """

    name: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict, hash=False)

    def checkpoint_folder(self, store: Store) -> Location:
        """Return the checkpoint location for the job's progress and state."""
        return store.root / "checkpoints" / self.name

    def opened(self, store: Store) -> DataFrame:
        """Return the streaming DataFrame to run against ``store``."""
        return self.stream

    def replay(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        """Write an already committed batch to the noop sink. Spark only saves a batch's state if it is consumed."""
        batch_df.write.format("noop").mode("append").save()

    def catch_up(self, store: Store) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(store, availableNow=True).awaitTermination()

    def start(self, store: Store, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        spark = self.stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            marker_key = batch_marker_key(self.name, spark)
            snapshot = store.snapshot()
            if batch_id <= snapshot.marks.get(marker_key, -1):
                self.replay(snapshot, batch_df)
                return
            with store.transaction() as txn:
                self.apply(txn, batch_df)
                txn.marks[marker_key] = batch_id

        writer = (
            self.opened(store)
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_folder(store).uri)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the defaults can be unset right afterwards.
        default_conf = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
            **self.settings,
        }
        temp_conf = {
            key: value
            for key, value in default_conf.items()
            if spark.conf.get(key, None) is None
        }
        try:
            for key, value in temp_conf.items():
                spark.conf.set(key, value)
            return writer.start()
        finally:
            for key in temp_conf:
                spark.conf.unset(key)


def batch_marker_key(name: str, spark: SparkSession) -> str:
    """Return the key that stores the running job's last committed batch ID.

    The key includes the query ID, which has the same lifetime as the checkpoint and its batch IDs.
    """
    return f"{name}/{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
