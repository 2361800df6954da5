"""Start and manage a job's streaming queries, each with its own checkpoint."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldlake.sinks.layout import COMPRESSION, repartition_for_write

_POLL_SECONDS = 0.05


class StreamJob:
    """Streaming queries that write under one output directory and resume from its checkpoints.

    By default, the queries process all available data and then stop, which suits scheduled runs.
    With a trigger ``interval`` such as ``"5 minutes"``, they keep running.
    """

    def __init__(self, output: str, interval: str | None = None):
        self.output = output
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.output}/checkpoints/{name}"
        )
        self._queries.append(writer.trigger(**self._trigger).start())

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Callable[[], DataFrame]:
        """Append each row exactly once to a Parquet table and return a function that reads it."""
        path = f"{self.output}/{name}"
        output_df = repartition_for_write(df, partition_by) if partition_by else df
        writer = output_df.writeStream.format("parquet").partitionBy(*partition_by)
        self._start(name, writer.options(path=path, compression=COMPRESSION))
        return lambda: df.sparkSession.read.schema(df.schema).parquet(path)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_fn: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Call ``batch_fn`` per micro-batch. It must be idempotent, as a restart can replay one."""
        writer = df.writeStream.outputMode(mode)
        self._start(name, writer.foreachBatch(lambda batch_df, _: batch_fn(batch_df)))

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self._queries]
            ):
                pass
        finally:
            for query in self._queries:
                query.stop()
