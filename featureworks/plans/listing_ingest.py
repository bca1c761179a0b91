"""Ingesting raw listing deliveries (``listing_files``) into the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import listings as L
from featureworks.operators.copies import copies_of_first
from featureworks.plans.stores import AppendOnlyTable
from featureworks.session import job_folder
from featureworks.sources import listing_files as LF
from featureworks.sources.tables import read_table


def deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "listing_files")


def parse_listing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every CSV record of every delivery, repeated deliveries included."""
    return LF.listing_records(deliveries(spark, tables))


def detect_file_charsets(spark: SparkSession, tables: str) -> DataFrame:
    """Charset and byte-order mark of every CSV, plain or zip member."""
    return LF.with_charset(LF.csv_contents(deliveries(spark, tables))).select(
        "file_id", "member", "charset", "has_bom"
    )


def list_archive_members(spark: SparkSession, tables: str) -> DataFrame:
    """Members of every zip delivery with uncompressed size and whether each is a CSV."""
    return LF.archive_members(deliveries(spark, tables))


def with_body_digest(files: DataFrame) -> DataFrame:
    """Add ``body_digest``: SHA-256 of the bytes plus their length, for byte-equality tests."""
    return files.withColumn(
        "body_digest", F.concat_ws(":", F.sha2("body", 256), F.length("body").cast("string"))
    )


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries repeating an earlier one's name and bytes, with the first delivery's id."""
    files = with_body_digest(deliveries(spark, tables)).select("file_id", "file_name", "received_at", "body_digest")
    return copies_of_first(
        files,
        "file_id",
        ["file_name", "body_digest"],
        first_by=[F.col("received_at"), F.col("file_id")],
        first_name="first_file_id",
    )


CLEAN_COLUMNS = [
    "listing_id",
    "title",
    "detail",
    "additional_details",
    "listing_date",
    "regular_price",
    "desert_price",
    "offer_price",
    "review_rating",
    "number_of_beds",
    "luxe_name",
    "distance",
    "desert_name",
    "rating",
]


class ListingsTable:
    """The cleaned listings table, replaced in full by each load.

    Each load writes a complete new version and commits it only after the stored row
    count matches the records read; until then readers keep the previous version.
    ``listing_id`` continues after the largest id of every earlier version.
    """

    def __init__(self, spark: SparkSession, namespace: str, name: str = "listings"):
        self.versions = AppendOnlyTable(spark, f"{namespace}/{name}", id_col="listing_id")
        self.quarantine = AppendOnlyTable(spark, f"{namespace}/{name}_quarantine")

    def current(self) -> DataFrame:
        commits = self.versions.commits()
        return self.versions.read_append(commits[-1]["append"]).select(*CLEAN_COLUMNS)

    def replace(self, records: DataFrame) -> DataFrame:
        """Store ``records`` as the new version; they are parsed once and counted on the way."""
        read = Observation("records")
        counted = records.observe(read, F.count(F.lit(1)).alias("rows"))
        typed = L.standardized(counted, keep=("file_id", "member", "record_no", "_bad"))

        def complete(stored: int) -> None:
            if stored != read.get["rows"]:
                raise RuntimeError(f"stored {stored} listings but read {read.get['rows']} records")

        written = self.versions.append(typed, check=complete).written
        self.quarantine.append(written.where("_bad").drop("_bad"))
        return written.select(*CLEAN_COLUMNS)


def clean_listings(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Parse every delivery, type and default-fill the records, replace the listings table.

    Records whose price text is not a number are also written to a quarantine table.
    """
    namespace = f"{workdir or job_folder(spark, 'listing_load')}/listing_db"
    records = LF.listing_records(deliveries(spark, tables)).withColumn("_bad", L.bad_price())
    return ListingsTable(spark, namespace).replace(records)
