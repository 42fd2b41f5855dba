"""Run a streaming job indefinitely or until all available data is processed."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.frames import empty_dataframe
from starloom.storage.warehouse import Version, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that commits each micro-batch to the warehouse."""

    name: str
    stream: DataFrame
    warehouse: Warehouse
    commit_batch: Callable[[DataFrame], object]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background from its checkpoint, with an optional Spark trigger."""
        writer = self.stream.writeStream.foreachBatch(
            lambda batch_df, _: self.commit_batch(batch_df)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> Version:
        """Process all available data, stop, and return the current warehouse version."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        ):
            # Spark runs no batch when the source has no files, but readers expect the tables.
            self.commit_batch(empty_dataframe(self.warehouse.spark, self.stream.schema))
        return self.warehouse.current()


def interval(duration: timedelta) -> Column:
    return make_dt_interval(days=lit(duration.days), secs=lit(duration.seconds))
