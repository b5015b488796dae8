"""Write file streams to a warehouse, applying each micro-batch exactly once.

A correction can arrive for any past hour, so no event-time watermark could safely evict
operator state, and any watermark would drop late rows. The streams keep their state in
warehouse tables instead, where a micro-batch reads and rewrites only the affected days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.catalog import Table
from wattledger.sources.warehouse import Transaction, Warehouse


def read_inbox_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using the table's declared schema.

    Related files, such as one delivery or one register snapshot, must arrive atomically:
    write them to a staging directory, then move that directory under `path`.
    """
    return (
        spark.readStream.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (`rows`) and a function (`apply`) that writes each micro-batch."""

    name: str
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], object]

    def start(
        self,
        warehouse: Warehouse,
        every: str | None = None,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query from `checkpoint`, which defaults to a path in the warehouse.

        `every` is the processing-time trigger interval, such as '5 minutes'. If omitted, the
        query processes all available files and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.commit(warehouse, batch_df, query_id, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                checkpoint or warehouse.resolve(f"_streams/{self.name}"),
            )
            .trigger(**trigger)
            .start()
        )

    def commit(
        self, warehouse: Warehouse, batch_df: DataFrame, query_id: str, batch_id: int
    ) -> None:
        """Commit a micro-batch and its batch ID in one transaction, unless already committed.

        Spark replays a micro-batch if the query failed before checkpointing its completion. A new
        checkpoint restarts batch IDs at 0 under a new query ID.
        """
        last_batch_key = f"stream:{self.name}:{query_id}"
        with warehouse.transaction() as tx:
            if batch_id > tx.marks.get(last_batch_key, -1):
                self.apply(tx, batch_df)
                tx.marks[last_batch_key] = batch_id
