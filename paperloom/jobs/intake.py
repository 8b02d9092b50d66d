"""Upload ingestion: store accepted files, publish a message for each, and record rejected uploads with their error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, sha2

from paperloom.functions.files import sanitize_filename
from paperloom.operators.messages import NEW_DOCUMENT
from paperloom.operators.uploads import (
    ACCEPTED,
    REFUSED,
    accepted_uploads,
    refused_uploads,
)
from paperloom.schemas import UPLOADS_SCHEMA
from paperloom.session import run_concurrently
from paperloom.sources.warehouse import Warehouse


class UploadIntake:
    """Ingests uploads keyed by ``doc_id``, so files with the same name or content never overwrite each other."""

    def __init__(self, warehouse: Warehouse):
        self.files = warehouse.table(
            "files", f"{UPLOADS_SCHEMA}, stored_name string", sorted_by=["doc_id"]
        )
        schema = (
            "doc_id string, received_at timestamp_ntz, filename string, error string"
        )
        self.refused = warehouse.table("refused_uploads", schema, sorted_by=["doc_id"])
        self.topic = warehouse.topic(NEW_DOCUMENT)

    def run(self, uploads: DataFrame, label: str | None = None) -> None:
        """Ingest new uploads, skipping those already recorded."""
        accepted = accepted_uploads(uploads).withColumn(
            "stored_name", sanitize_filename("filename")
        )
        run_concurrently(
            uploads.sparkSession,
            lambda: self.files.insert_absent(accepted, ["doc_id"], label),
            lambda: self.refused.insert_absent(
                refused_uploads(uploads), ["doc_id"], label
            ),
        )
        self.topic.announce(
            self.files,
            lambda files: files.select("doc_id", col("stored_name").alias("filename")),
        )

    def receipts(self) -> DataFrame:
        """Return each upload's status, with either its error or the stored file's name, size and checksum."""
        rejected = self.refused.read().select(
            "doc_id", lit(REFUSED).alias("status"), "error"
        )
        accepted = self.files.read().select(
            "doc_id",
            lit(ACCEPTED).alias("status"),
            "stored_name",
            length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
        )
        return rejected.unionByName(accepted, allowMissingColumns=True)
