"""Raw listing deliveries: plain CSV bodies and zip archives of CSV members.

Deliveries are rows of ``file_id, file_name, content_type, received_at, body``. Opening
archives and splitting quoted, multi-line CSV text need Python, so those two steps run
on executors, one delivery per row, the latter by column in Arrow; everything else (charset and
byte-order-mark detection, decoding, header mapping, typing) is Spark SQL.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import zip_longest

import pandas as pd
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The executor-side functions below travel with the job by value, so executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZIP_TYPE = "application/zip"
CSV_TYPE = "text/csv"
BATCH_RECORDS = 10_000
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
BOM = b"\xef\xbb\xbf"

# Field names of parsed records, in output order.
RECORD_FIELDS = (
    "title",
    "detail",
    "details",
    "date",
    "price_regular",
    "price_desert",
    "offer_price",
    "review_and_rating",
    "number_of_bed",
    "luxe_name",
    "distance",
    "desert_name",
    "rating",
)

# Headers whose names need an explicit, case-sensitive mapping: the regular and desert
# price headers differ only in the case of one letter and must stay apart.
HEADER_NAMES = {
    "Price(in dollar)": "price_regular",
    "Price(In dollar)": "price_desert",
    "Offer price(in dollar)": "offer_price",
}

# Field text that means "missing".
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA")

MEMBER_SCHEMA = "file_id long, member string, content binary"
LISTING_SCHEMA = "file_id long, member string, uncompressed_bytes long, is_csv boolean"
RECORD_SCHEMA = "file_id long, member string, record_no long, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)


def header_field(name: str) -> str:
    """Output field for a CSV header: the explicit map, else lower case with underscores."""
    return HEADER_NAMES.get(name, name.lower().replace(" ", "_"))


def is_csv_name(name: str) -> bool:
    return name.lower().endswith(".csv")


def _zip_members(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in pdfs:
        for file_id, body in zip(pdf["file_id"], pdf["body"]):
            with zipfile.ZipFile(io.BytesIO(body)) as archive:
                for info in archive.infolist():
                    if not info.is_dir() and is_csv_name(info.filename):
                        yield pd.DataFrame({"file_id": [file_id], "member": [info.filename], "content": [archive.read(info)]})


def _zip_listing(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in pdfs:
        out = []
        for file_id, body in zip(pdf["file_id"], pdf["body"]):
            with zipfile.ZipFile(io.BytesIO(body)) as archive:
                for info in archive.infolist():
                    out.append((file_id, info.filename, info.file_size, is_csv_name(info.filename)))
        yield pd.DataFrame(out, columns=["file_id", "member", "uncompressed_bytes", "is_csv"])


def archive_members(files: DataFrame) -> DataFrame:
    """Every member of every zip delivery: name, uncompressed size, whether it is a CSV."""
    zips = files.where(F.col("content_type") == ZIP_TYPE).select("file_id", "body")
    return zips.mapInPandas(_zip_listing, LISTING_SCHEMA)


def csv_contents(files: DataFrame) -> DataFrame:
    """``file_id, member, content`` for every CSV: plain bodies and ``*.csv`` zip members."""
    plain = files.where(F.col("content_type") != ZIP_TYPE).select(
        "file_id", F.col("file_name").alias("member"), F.col("body").alias("content")
    )
    zips = files.where(F.col("content_type") == ZIP_TYPE).select("file_id", "body")
    return plain.unionByName(zips.mapInPandas(_zip_members, MEMBER_SCHEMA))


def with_charset(contents: DataFrame) -> DataFrame:
    """Add ``charset`` (UTF-8 when every byte sequence is valid UTF-8, else ISO-8859-1)
    and ``has_bom`` (content starts with EF BB BF)."""
    return contents.withColumn(
        "charset", F.when(F.is_valid_utf8("content"), F.lit(UTF8)).otherwise(F.lit(LATIN1))
    ).withColumn("has_bom", F.substring("content", 1, 3) == F.lit(BOM))


def decoded(contents: DataFrame) -> DataFrame:
    """``file_id, member, text``: content decoded by its charset, byte-order mark dropped."""
    df = with_charset(contents)
    utf8 = F.decode(F.when(F.col("has_bom"), F.expr("substring(content, 4)")).otherwise(F.col("content")), UTF8)
    text = F.when(F.col("charset") == UTF8, utf8).otherwise(F.decode("content", LATIN1))
    return df.select("file_id", "member", text.alias("text"))


def _positions(header: list[str]) -> dict[str, int]:
    """The column of each output field; of equal headers the first counts."""
    return {header_field(h): i for i, h in reversed(list(enumerate(header)))}


def _columns(text: str, width: int) -> pa.Table:
    """All records of a CSV text but its header, by column. Raises ArrowInvalid if records differ in length."""
    body = pa.py_buffer(text.encode())
    return arrow_csv.read_csv(
        body,
        arrow_csv.ReadOptions(autogenerate_column_names=True, block_size=max(len(body), 1 << 16), use_threads=False),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types={f"f{i}": pa.string() for i in range(width)},
                                 null_values=list(MISSING_TOKENS), strings_can_be_null=True, quoted_strings_can_be_null=True),
    ).slice(1)


def _uneven_columns(text: str) -> pa.Table:
    """As :func:`_columns`, record by record, for files whose records differ in length; missing fields are null."""
    csv.field_size_limit(2**31 - 1)  # fields may be as long as a file
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return pa.table({f"f{i}": pa.array([None if v in MISSING_TOKENS else v for v in values], pa.string())
                     for i, values in enumerate(zip_longest(*records))}).slice(1)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_id", "member", "record_no", *RECORD_FIELDS]
    for batch in batches:
        for file_id, member, text in zip(*[column.to_pylist() for column in batch.columns]):
            header = next(csv.reader(io.StringIO(text, newline="")), None)
            if not header:
                continue
            try:
                table = _columns(text, len(header))
            except pa.ArrowInvalid:
                table = _uneven_columns(text)
            n, at = table.num_rows, _positions(header)
            fields = [table[f"f{at[f]}"] if f in at else pa.nulls(n, pa.string()) for f in RECORD_FIELDS]
            yield from pa.table([pa.repeat(file_id, n), pa.repeat(member, n), pa.array(range(1, n + 1), pa.int64()), *fields], names).to_batches(BATCH_RECORDS)


def parse_records(texts: DataFrame) -> DataFrame:
    """One row per data record of each decoded CSV, fields under fixed names.

    Quoted fields may hold commas, doubled quotes and line breaks; a quoted line break
    does not start a record. Missing tokens become NULL; fields a file lacks are NULL.
    """
    return texts.select("file_id", "member", "text").mapInArrow(_records, RECORD_SCHEMA)


def listing_records(files: DataFrame) -> DataFrame:
    """Every data record of every CSV delivery, plain or zipped."""
    return parse_records(decoded(csv_contents(files)))


def deliveries_in(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV and zip files below ``folder``, as the deliveries that :func:`listing_records` reads.

    ``file_id`` is a hash of the path, so a file keeps its id between reads.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{csv,CSV,zip,ZIP}").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(
        F.xxhash64("path").alias("file_id"), name.alias("file_name"),
        F.when(F.lower(name).endswith(".zip"), ZIP_TYPE).otherwise(CSV_TYPE).alias("content_type"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"), F.col("content").alias("body"))
