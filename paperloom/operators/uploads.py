"""Upload validation and filename collision detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, sha2, struct, when

from paperloom.functions.files import get_file_route, sanitize_filename

# HTTP status codes and error messages returned to the client.
ACCEPTED = 201
REFUSED = 400
NO_FILE = "No file present"
WRONG_TYPE = "Incorrect file type"


def upload_rejection_reason() -> Column:
    """Return an upload's rejection reason, or null if it is accepted. An empty file does not count as missing."""
    is_missing = isnull("filename") | isnull("content")
    return when(is_missing, NO_FILE).when(
        get_file_route("filename").isNull(), WRONG_TYPE
    )


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the accepted uploads with their ``route``: 'pdf' or 'image'."""
    return uploads.withColumn("route", get_file_route("filename")).filter(
        isnotnull("content") & isnotnull("route")
    )


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """Return the rejected uploads with their ``error``."""
    return uploads.withColumn("error", upload_rejection_reason()).filter(
        isnotnull("error")
    )


def find_filename_collisions(uploads: DataFrame) -> DataFrame:
    """Find sanitized filenames shared by accepted uploads, and count the uploads a store keyed by name would lose."""
    files = accepted_uploads(uploads).select(
        "doc_id", "received_at", "filename", sha2("content", 256).alias("sha256")
    )
    upload_counts = (
        files.groupBy(
            sanitize_filename("filename").alias("stored_name"), "sha256", "filename"
        )
        .agg(
            count("*").alias("n"), F.max(struct("received_at", "doc_id")).alias("last")
        )
        .groupingSets(
            [["stored_name", "sha256"], ["stored_name", "filename"]],
            "stored_name",
            "sha256",
            "filename",
        )
        .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    )
    is_content_group = isnotnull("sha256")
    latest_content = F.max(when(is_content_group, struct("last", "n")))
    n_uploads = F.sum(when(is_content_group, col("n")))
    return (
        upload_counts.groupBy("stored_name")
        .agg(
            n_uploads.alias("n_uploads"),
            count("filename").alias("n_raw_names"),
            count("sha256").alias("n_contents"),
            latest_content["last"]["doc_id"].alias("last_doc_id"),
            (n_uploads - latest_content["n"]).alias("n_lost"),
        )
        .filter("n_uploads >= 2")
    )
