"""Poll a table for new rows and publish them as a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from paperloom.operators.messages import MessageType
from paperloom.sources.warehouse import Warehouse


class ChangeFeed:
    """Emits rows whose ``time_column`` is later than a persisted cursor, initially ``start``.

    The cursor is derived from the emitted rows and committed last. The next poll therefore resumes an
    interrupted one with the same rows, even if more have arrived since.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, time_column: str, start: str
    ):
        self.time_column = time_column
        self.start = start
        self.emitted = warehouse.table(f"feeds/{name}/rows", f"{schema}, poll_no int")
        self.cursors = warehouse.table(
            f"feeds/{name}/cursors", "poll_no int, next_cursor timestamp_ntz"
        )
        self.topic = warehouse.topic(
            MessageType(
                name, {column: column for column in self.emitted.schema.names[:-1]}
            )
        )

    def poll(self, df: DataFrame) -> None:
        """Publish the rows of ``df`` that are newer than the cursor, then advance the cursor."""
        last_poll, last_cursor = self._position()
        label = f"poll-{last_poll + 1}"
        poll_no = lit(last_poll + 1).alias("poll_no")
        cursor = lit(last_cursor).cast("timestamp_ntz")
        emitted = self.emitted.append(
            df.filter(col(self.time_column) > cursor).select("*", poll_no), label
        )
        self.topic.publish(emitted, label)
        next_cursor = coalesce(F.max(self.time_column), cursor).alias("next_cursor")
        self.cursors.append(emitted.agg(poll_no, next_cursor), label)

    def history(self) -> DataFrame:
        """Return every emitted row with its ``poll_no`` and the ``next_cursor`` committed by that poll."""
        joined = self.emitted.read().join(self.cursors.read(), "poll_no")
        return joined.select(*self.emitted.schema.names, "next_cursor")

    def _position(self) -> tuple[int, str]:
        latest = self.cursors.read_commits(self.cursors.commits()[-1:]).orderBy(
            desc("poll_no")
        )
        return latest.select("poll_no", col("next_cursor").cast("string")).first() or (
            0,
            self.start,
        )
