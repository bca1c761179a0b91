"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept. ``run`` writes the result of a
stage as Parquet below ``spark.checkpoint.dir`` and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.frames import if_small, quoted, word_count
from featureworks.llm.line_duplicates import without_repeated_lines
from featureworks.llm.mixing import mixed_documents
from featureworks.llm.near_duplicates import near_duplicates
from featureworks.llm.piece_codec import encode_texts
from featureworks.llm.pieces import vocabulary_file
from featureworks.llm.quality import THRESHOLD, score_quality, trained_on_tables
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

NEAR_PERCENT = 80  # similarity from which documents count as near-duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents whose text the quality classifier rejects."""
    whole = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("document"), "text")
    return score_quality(whole, trained_on_tables(spark, tables)).where(F.col("quality") >= THRESHOLD).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take repeated lines out of the texts.

    A document that keeps a fifth of its words or less was a near copy of earlier lines and goes, rather than
    leave a fragment. n_chars is brought up to date where a text changed.
    """
    whole = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("document"), "doc_id", "text")
    changed = F.col("n_removed") > 0
    found = without_repeated_lines(whole).where(~changed | (5 * word_count(F.col("text")) > word_count(F.col("document.text"))))
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("document.n_chars")) if "n_chars" in docs.columns else None}
    return found.select([new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document of the smallest doc_id of each group of near-duplicates.

    Documents without a doc_id stay too, unless they resemble another one that stays. Rows that repeat doc_id and text count as one document and leave one row.
    """
    found = near_duplicates(docs, NEAR_PERCENT)
    rank = F.struct("doc_id", "text_hash")
    extra = reliable_checkpoint(found.where("not kept").select("doc_id", "text_hash").distinct(), "dropped-documents")
    repeats = reliable_checkpoint(found.groupBy("doc_id", "text_hash").count().where("count > 1").select(rank.alias("again")), "repeated-rows")
    keyed = docs.withColumn("__hash", F.xxhash64("text"))
    drop = if_small(extra.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__drop")))
    kept = keyed.join(drop, keyed["doc_id"].eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__drop")), "left_anti")
    return (kept if repeats.isEmpty() else kept.dropDuplicates(["doc_id", "__hash"])).select(docs.columns)


def mix_sources_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's share of words; documents of small sources may come up to three times."""
    return mixed_documents(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training tokens: every document with its subword ids, checked by decoding them."""
    return encode_texts(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources_to_weights),
    ("encode", encode_as_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, tables), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables)
