"""Mix sources to target weights by whole documents.

Every document gets a hash-random key. Documents are taken in key order within their
source until the source's word budget is met; a budget beyond the source's size repeats
the whole source first (epochs). Keys are cut into equal ranges, so the position of a
document in its source is the sum of earlier ranges plus a running sum inside its own
range. No task ever sees more than one range, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.frames import packed, unpacked, word_count
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
KEY_RANGES = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the words to take, to one row per ``source`` with its ``source_size``.

    Sources in code-point order (null last) get the weights in turn and share the total size
    by weight. No target exceeds ``max_epochs`` times its source; what is cut off is shared
    by weight among the others until none is above. That fixed point gives every source
    min(limit, level * weight), where the level is the largest of the levels found by
    capping sources in the order of limit / weight.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights) + 1)
    limited = sources.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size").cast("double") * max_epochs)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (limited.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: tuple[str, ...] = ("doc_id",),
                weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Every input row with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    ``key`` names the columns whose hash orders documents, so reruns agree. The last
    document is taken if at least half of it fits the budget, so a source misses its target
    by half a document at most. A null source is a source of its own, a null size
    counts as 0, repeated rows are separate documents, and an empty table stays empty.
    """
    order = F.xxhash64(F.lit("mix"), *[F.col(k) for k in key], size)
    work = packed(docs, source=F.col(source), size=F.coalesce(size.cast("long"), F.lit(0).cast("long")), order=order,
                  range=F.shiftrightunsigned(order, 54).cast("int"))
    ranges = reliable_checkpoint(work.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("range").alias("of_range"), "start", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy(F.shiftleft("order", 10)).rowsBetween(Window.unboundedPreceding, -1)
    placed = (work.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1)).cast("int")
    rest = F.col("target") - epochs * F.col("source_size")
    fits = (rest > 0) & (F.col("start") + F.col("inside") + F.col("size") / 2 <= rest)
    return unpacked(placed, docs.columns, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                    copies=epochs + F.when((F.col("source_size") > 0) & fits, 1).otherwise(0))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: the columns of ``docs``, each document as often as the mix takes it."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", "text"),
                        word_count(F.col("text")), key=("doc_id", "text"))
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from each document of ``documents``."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
