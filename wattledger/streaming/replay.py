"""Replay stored tables as streams to backfill history or test restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.catalog import Table
from wattledger.functions.clock import literal
from wattledger.runtime.files import HadoopFileSystem
from wattledger.runtime.scratch import COMPRESSION_OPTIONS, create_temp_folder
from wattledger.runtime.session import unsorted_writes
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.sink import StreamJob, read_inbox_stream


class Replay:
    """Splits a table into batches and delivers them to a dedicated inbox folder one at a time.

    Batches cover equal-width ranges of the `order_by` column, so rows with the same value arrive
    together. Rows with a null value go in the last batch.
    """

    def __init__(
        self, rows: DataFrame, table: Table, order_by: str, num_batches: int = 3
    ) -> None:
        spark = rows.sparkSession
        folder = create_temp_folder(spark, "replay").location
        self._files = HadoopFileSystem(spark, folder)
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"

        min_value, max_value = rows.agg(F.min(order_by), F.max(order_by)).first()
        batch_index = F.lit(num_batches - 1)
        for index in reversed(range(num_batches - 1 if min_value is not None else 0)):
            upper_bound = (
                min_value + (max_value - min_value) * (index + 1) // num_batches
            )
            batch_index = F.when(
                F.col(order_by) <= literal(upper_bound), index
            ).otherwise(batch_index)
        writer = rows.withColumn("increment", batch_index).write.partitionBy(
            "increment"
        )
        with unsorted_writes(spark):
            writer.options(**COMPRESSION_OPTIONS).parquet(self._waiting)

        written_names = set(self._files.names(self._waiting))
        self._pending = [
            index
            for index in range(num_batches)
            if f"increment={index}" in written_names
        ]
        self._files.make_folder(self._inbox)
        self.stream = read_inbox_stream(spark, self._inbox, table)

    def deliver_next(self) -> bool:
        """Move the next batch into the inbox. Return `False` if no batches remain."""
        if not self._pending:
            return False
        index = self._pending.pop(0)
        self._files.publish(
            f"{self._waiting}/increment={index}", f"{self._inbox}/{index}"
        )
        return True


def run_replays(job: StreamJob, warehouse: Warehouse, *replays: Replay) -> None:
    """Deliver all batches in order. The job stops after each and resumes from its checkpoint."""
    while sum(replay.deliver_next() for replay in replays):
        job.start(warehouse).awaitTermination()
