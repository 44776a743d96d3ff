"""Loads into a warehouse that takes rows in batches, so that a repeated task doubles nothing.

Every task sends its rows in numbered batches.  The warehouse keeps them out of sight.  When all
tasks have ended, one final commit names the batches of those that succeeded; batches of tasks
that failed half-way are not among them.  If the job fails, nothing becomes visible.

A warehouse is reached through a :class:`BatchStore`, and made known to Spark as a Python data
source whose ``writer`` returns a :class:`BatchWriter`:

    class Warehouse(DataSource):
        @classmethod
        def name(cls):
            return "our_warehouse"

        def writer(self, schema, overwrite):
            return BatchWriter(OurStore(self.options["table"]), overwrite)

    spark.dataSource.register(Warehouse)
    write_table(trips, "trips", "our_warehouse", mode="append")
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

BATCH_ROWS = 100_000


class BatchStore(ABC):
    """What a warehouse must offer.  It is copied to every task."""

    @abstractmethod
    def put(self, batch: str, rows: pa.Table) -> None:
        """Keep a batch out of sight.  No other batch of the load has its name."""

    @abstractmethod
    def commit(self, batches: list[str], overwrite: bool) -> None:
        """Show the rows of exactly these batches at once, in place of all earlier rows if ``overwrite``."""

    @abstractmethod
    def abort(self) -> None:
        """Drop all batches of the load."""


@dataclass
class Sent(WriterCommitMessage):
    """The batches of one task that ended well."""

    batches: list[str]


class BatchWriter(DataSourceArrowWriter):
    """Sends the rows of a data frame to a :class:`BatchStore`, ``batch_rows`` at a time."""

    def __init__(self, store: BatchStore, overwrite: bool, batch_rows: int = BATCH_ROWS):
        self.store, self.overwrite, self.batch_rows = store, overwrite, batch_rows

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        task = TaskContext.get()
        sent: list[str] = []
        waiting: list[pa.RecordBatch] = []

        def send(rows: pa.Table) -> None:
            # The attempt is unique among all tasks, so a repeated task never meets its own old batches.
            name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{len(sent):06d}"
            self.store.put(name, rows)
            sent.append(name)

        for part in iterator:
            waiting.append(part)
            while sum(p.num_rows for p in waiting) >= self.batch_rows:
                rows = pa.Table.from_batches(waiting)
                send(rows.slice(0, self.batch_rows))
                waiting = rows.slice(self.batch_rows).to_batches()
        if any(p.num_rows for p in waiting):
            send(pa.Table.from_batches(waiting))
        return Sent(sent)

    def commit(self, messages: list[Sent | None]) -> None:
        self.store.commit([name for message in messages if message for name in message.batches], self.overwrite)

    def abort(self, messages: list[Sent | None]) -> None:
        self.store.abort()
