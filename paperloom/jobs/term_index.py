"""A persistent inverted index from terms to the blocks and positions where they occur."""

from pyspark.sql import DataFrame

from paperloom.operators.groups import count_batches
from paperloom.operators.search import (
    match_postings,
    postings,
    term_dictionary,
    explode_query_terms,
)
from paperloom.sources.tables import Table
from paperloom.sources.warehouse import Warehouse

# Sorting postings takes roughly 25 times the size of the source text in memory.
TEXT_BYTES_PER_FILE = 4 << 20


class TermIndex:
    """Stores postings sorted by term within each file, so that term filters can skip most of the data."""

    def __init__(self, warehouse: Warehouse):
        schema = "term string, block_id string, doc_id string, positions array<int>"
        self.postings = warehouse.table("postings", schema, sorted_by=["term"])
        self._indexed = warehouse.table("blocks_with_postings", "block_id string")

    def add(self, blocks: DataFrame, label: str | None = None) -> None:
        """Index new blocks. The partition count scales with text size to limit how much each task sorts."""
        new_blocks = blocks.join(self._indexed_blocks(), "block_id", "left_anti")
        if (n_files := count_batches(new_blocks, TEXT_BYTES_PER_FILE)) > 1:
            new_blocks = new_blocks.repartition(n_files, "block_id")
        self.postings.append(postings(new_blocks), label)

    def follow(self, blocks: Table) -> None:
        """Incrementally index a table of blocks, reading only the rows appended since the last call."""
        for backlog in blocks.backlogs(self.postings):
            self.add(backlog.new_rows(), backlog.label)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the blocks that match any term of each query, without reading their text."""
        return match_postings(
            queries,
            self.postings.lookup(explode_query_terms(queries)),
            ["block_id", "doc_id"],
        )

    def dictionary(self) -> DataFrame:
        """Return each indexed term with its frequency and first occurrence."""
        return term_dictionary(self.postings.read())

    def _indexed_blocks(self) -> DataFrame:
        """Return the indexed block ids, refreshed from the postings so that the two stay consistent after a crash."""
        for backlog in self.postings.backlogs(self._indexed):
            self._indexed.append(
                backlog.new_rows().filter("positions[0] = 0"), backlog.label
            )
        return self._indexed.read()
