"""Raw listing deliveries: archives, charsets, quoted CSV, and the cleaned table."""

import csv
import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featureworks.plans import listing_ingest as I
from featureworks.plans import listings
from featureworks.sources import listing_files as LF
from tests.helpers import tables

FILES = "file_id long, file_name string, content_type string, received_at timestamp_ntz, body binary"


def brute_force_records(path):
    """Every record of every CSV, read with zipfile and csv directly from the bodies."""
    out = []
    for row in pq.read_table(path).to_pylist():
        bodies = [(row["file_name"], row["body"])]
        if row["content_type"] == LF.ZIP_TYPE:
            with zipfile.ZipFile(io.BytesIO(row["body"])) as z:
                bodies = [(n, z.read(n)) for n in z.namelist() if n.lower().endswith(".csv")]
        for member, raw in bodies:
            try:
                text = raw.decode("utf-8")
                text = text[1:] if text.startswith("﻿") else text
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            reader = csv.DictReader(io.StringIO(text, newline=""))
            names = {h: LF.header_field(h) for h in reader.fieldnames}
            for no, rec in enumerate(reader, start=1):
                fields = {names[k]: v for k, v in rec.items() if k in names}
                out.append((row["file_id"], member, no) + tuple(
                    None if fields.get(f) in LF.MISSING_TOKENS or fields.get(f) is None else fields[f] for f in LF.RECORD_FIELDS
                ))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsed_records_match_a_direct_read(spark, scale):
    got = sorted((tuple(r) for r in I.parse_listing_files(spark, tables(scale)).collect()), key=lambda r: (r[0], r[1], r[2]))
    assert got == brute_force_records(f"{tables(scale)}/listing_files.parquet")


def made_up_deliveries(spark):
    # Made-up deliveries for the test: one UTF-8 file with a byte-order mark and awkward
    # quoting, one ISO-8859-1 file, and a zip holding a CSV and a README.
    main = (
        'Title,Detail,Date,Price(in dollar),Offer price(in dollar),Review and rating,Number of bed\r\n'
        '"Cabin, with comma","He said ""hi""","2023-06-11","$1,234.50",NA,"4.5 (3)","2 beds"\r\n'
        '"Two\r\nlines",café,n/a,306,,NULL,Studio\r\n'
    ).encode("utf-8")
    desert = "Desert name,Details,Price(In dollar),Rating\r\nDune café,Café x,$99.00,4.2\r\n".encode("latin-1")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("data/luxe.CSV", "Luxe name,Date,Price(in dollar),Distance\r\nPalace,2024-01-02,$900.00,\r\n")
        z.writestr("README.txt", "not data")
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "main.csv", LF.CSV_TYPE, t, LF.BOM + main),
        (2, "desert.csv", LF.CSV_TYPE, t, desert),
        (3, "bundle.zip", LF.ZIP_TYPE, t, buf.getvalue()),
        (4, "main.csv", LF.CSV_TYPE, t + dt.timedelta(days=1), LF.BOM + main),
    ]
    return spark.createDataFrame(rows, FILES)


def test_quoting_missing_tokens_and_charsets(spark):
    files = made_up_deliveries(spark)
    recs = {(r["file_id"], r["record_no"]): r for r in LF.listing_records(files).collect()}
    first = recs[(1, 1)]
    assert first["title"] == "Cabin, with comma" and first["detail"] == 'He said "hi"'
    assert first["price_regular"] == "$1,234.50" and first["offer_price"] is None
    second = recs[(1, 2)]
    assert second["title"] == "Two\r\nlines" and second["detail"] == "café" and second["date"] is None
    assert second["offer_price"] is None and second["review_and_rating"] is None
    assert recs[(2, 1)]["desert_name"] == "Dune café" and recs[(2, 1)]["price_desert"] == "$99.00"
    assert recs[(3, 1)]["luxe_name"] == "Palace" and recs[(3, 1)]["price_regular"] == "$900.00"
    assert len(recs) == 6
    charsets = {(r["file_id"], r["member"]): (r["charset"], r["has_bom"]) for r in LF.with_charset(LF.csv_contents(files)).collect()}
    assert charsets[(1, "main.csv")] == ("UTF-8", True)
    assert charsets[(2, "desert.csv")] == ("ISO-8859-1", False)
    assert charsets[(3, "data/luxe.CSV")] == ("UTF-8", False)
    members = {r["member"]: r["is_csv"] for r in LF.archive_members(files).collect()}
    assert members == {"data/luxe.CSV": True, "README.txt": False}


def test_price_headers_stay_apart(spark):
    recs = LF.listing_records(made_up_deliveries(spark))
    row = recs.where(F.col("file_id") == 2).first()
    assert row["price_desert"] == "$99.00" and row["price_regular"] is None


def test_redelivery_and_clean_table(spark, tmp_path):
    files = made_up_deliveries(spark)
    redelivered = I.copies_of_first(
        I.with_body_digest(files), "file_id", ["file_name", "body_digest"],
        first_by=[F.col("received_at"), F.col("file_id")], first_name="first_file_id",
    )
    assert [tuple(r) for r in redelivered.collect()] == [(4, 1)]
    records = LF.listing_records(files).withColumn("_bad", I.L.bad_price())
    table = I.ListingsTable(spark, str(tmp_path / "db"))
    first = table.replace(records).collect()
    second = table.replace(records).collect()
    assert len(first) == len(second) == 6
    assert max(r["listing_id"] for r in first) < min(r["listing_id"] for r in second)
    assert {r["distance"] for r in first if r["luxe_name"]} == {"Unknown"}


def test_uneven_records_are_read_like_even_ones(spark):
    # A file made up for the test: short and long records, a blank line, quotes inside a field.
    body = 'Luxe name,Date,Price(in dollar),Distance\r\nA,2024-01-02\r\n\r\nB "x",NA,$5,"1,5 km",extra\r\n"C\r\nD",,,\r\n'.encode()
    files = spark.createDataFrame([(1, "uneven.csv", LF.CSV_TYPE, dt.datetime(2024, 1, 1), body)], FILES)
    rows = LF.listing_records(files).orderBy("record_no").select("record_no", "luxe_name", "date", "price_regular", "distance").collect()
    assert [tuple(r) for r in rows] == [(1, "A", "2024-01-02", None, None), (2, 'B "x"', None, "$5", "1,5 km"), (3, "C\r\nD", None, None, None)]


def test_a_folder_gives_the_same_records_as_the_deliveries_table(spark, tmp_path):
    deliveries = spark.read.parquet(f"{tables('sf0.001')}/listing_files.parquet")
    for r in deliveries.collect():
        (tmp_path / str(r["file_id"])).mkdir()
        (tmp_path / str(r["file_id"]) / r["file_name"].split("/")[-1]).write_bytes(r["body"])
    (tmp_path / "notes.txt").write_text("not a delivery")
    found, expected = (sorted((tuple(r)[1:] for r in LF.listing_records(d).select("file_id", *LF.RECORD_FIELDS).collect()), key=str)
                       for d in (LF.deliveries_in(spark, str(tmp_path)), deliveries))
    assert found == expected and found


def test_listing_ids_continue_from_the_stored_maximum(spark, tmp_path):
    rows = spark.createDataFrame([("b.csv", 5), ("a.csv", 9), ("a.csv", 3)], "source_file string, record_id long")
    rows.write.parquet(str(tmp_path / "listing_rows.parquet"))
    ids = lambda: sorted(tuple(r) for r in listings.assign_listing_ids(spark, str(tmp_path), str(tmp_path / "run")).collect())
    assert ids() == [(3, 1), (5, 3), (9, 2)] == ids()
    spark.createDataFrame([("aa.csv", 1), ("c.csv", 0)], rows.schema).write.mode("append").parquet(str(tmp_path / "listing_rows.parquet"))
    spark.catalog.refreshByPath(str(tmp_path))
    assert ids() == [(0, 5), (1, 4), (3, 1), (5, 3), (9, 2)]
