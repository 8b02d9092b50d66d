"""Scheduled entity extraction: publish the mentions in unprocessed blocks, then mark those blocks as processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paperloom.operators.entities import Tagger
from paperloom.operators.messages import MENTION, encode
from paperloom.sources.endpoints import Endpoint
from paperloom.sources.inputs import repartition_small_scan
from paperloom.sources.stores import BlockIndex
from paperloom.sources.tables import get_active_commits
from paperloom.sources.warehouse import Warehouse
from paperloom.storage import MaterializationScope

MENTIONS = "block_id string, mention_no int, doc_id string, page_no int, entity string, category string"
INDEX_RECORDS = "_id string, Doc_id string, Text string, Processed string"


class EntityJob:
    """Publishes each mention exactly once, even if a run is interrupted.

    A run processes all unflagged block index commits in one query plan, and its label records the last one included.
    Commits are immutable, so the next run resumes an interrupted one by skipping completed writes.
    Blocks that arrive in the meantime are deferred to a later run.
    """

    def __init__(self, warehouse: Warehouse, tagger: Tagger):
        self.tagger = tagger
        self.index = BlockIndex(warehouse)
        self.mentions = warehouse.table("mentions", MENTIONS)
        self.topic = warehouse.topic(MENTION)

    def run(self) -> None:
        """Process the currently pending blocks. Reads and writes no data if there are no new commits."""
        for backlog in self.index.blocks.backlogs(
            self.index.flags, begun_in=self.mentions
        ):
            blocks = self.index.pending(get_active_commits(backlog.commits))
            self.publish(blocks, backlog.label)
            self.flag(blocks, backlog.label)

    def publish(self, blocks: DataFrame, label: str) -> None:
        """Store the blocks' mentions, and publish a message for each."""
        mentions = self.tagger.mentions(
            blocks.select("block_id", "doc_id", "page_no", "text"), ["block_id"]
        )
        self.topic.publish(self.mentions.append(mentions, label), label)

    def flag(self, blocks: DataFrame, label: str) -> None:
        """Mark the blocks as processed, including those without mentions."""
        self.index.flags.append(blocks, label)


def tag_external_index(
    spark: SparkSession,
    index: Endpoint,
    messages: Endpoint,
    updates: Endpoint,
    tagger: Tagger,
) -> None:
    """Run the entity job on an externally managed index with the ``INDEX_RECORDS`` schema.

    Unprocessed records are read once. Their mentions are written to ``messages`` as ``topic``, ``key`` and ``value``,
    then their ``id`` and ``Processed`` flag are written to ``updates``. Those flags are the only progress state, so
    delivery is at-least-once: an interruption between the two writes causes mentions to be republished. A sink that
    retains the additional ``source_id`` and ``mention_no`` columns can deduplicate on them.
    """
    unprocessed = index.read(spark, INDEX_RECORDS).filter(col("Processed") == "false")
    with MaterializationScope(spark) as scope:
        batch = scope.materialize(
            unprocessed.selectExpr(
                "_id AS id", "string(Doc_id) AS doc_id", "Text AS text"
            )
        )
        mentions = tagger.mentions(repartition_small_scan(batch), ["id"]).withColumn(
            "topic", lit(MENTION.topic)
        )
        encoded = encode(mentions, MENTION, "topic", "id", "mention_no")
        messages.append(
            encoded.withColumnsRenamed(
                {"msg_key": "key", "msg_value": "value", "id": "source_id"}
            )
        )
        updates.append(batch.select("id", lit(True).alias("Processed")))
