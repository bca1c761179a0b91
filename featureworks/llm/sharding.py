"""Deal documents out to shards of equal row counts, keeping linked documents together.

Balanced label propagation: every document starts on a hash-random shard. In each round,
linked documents move to the shard where most of their neighbours are, in exchange for others
or as far as that shard's quota of rows allows. Documents of one group that share a start shard move as one
block, so the rounds work on a table of blocks with at most one row per group and shard.
Afterwards unlinked documents, whose moves cut no link, even the row counts out exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.frames import packed, unpacked
from featureworks.session import reliable_checkpoint
from featureworks.sources.tables import read_table

SHARDS = 40
ROUNDS = 6
KEY_RANGES = 256


def propagate(blocks: DataFrame, shards: int, quota: float, rounds: int = ROUNDS) -> DataFrame:
    """Move ``blocks`` (group, start, rows) towards their groups; adds ``shard``.

    A block moves only to a shard that holds more of its group than its present one. Rows that want to
    go from one shard to another change places with those that want to go back; beyond these, as many may enter a
    shard as it has room for. If more want to, a hash-random share of them may. In every other round only shards with
    room are considered, so that groups too large for one shard fill further ones.
    """
    state = reliable_checkpoint(blocks.withColumn("shard", F.col("start")), "shard-blocks")
    for turn in range(rounds):
        load = {r["shard"]: r["rows"] for r in state.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
        room = F.array(*[F.lit(float(max(0.0, quota - load.get(s, 0)))) for s in range(shards)])
        held = state.groupBy("group", "shard").agg(F.sum("rows").alias("held"))
        best = held.where(F.lit(turn % 2 == 0) | (F.get(room, F.col("shard")) >= 1)).groupBy("group").agg(
            F.max(F.struct("held", F.xxhash64("group", "shard").alias("tie"), F.col("shard").alias("to"))).alias("best"))
        wishes = (state.join(held, ["group", "shard"]).join(best, "group", "left")
                  .withColumn("moves", F.coalesce((F.col("best.to") != F.col("shard")) & (
                      F.struct(F.col("best.held"), F.col("best.tie")) > F.struct("held", F.xxhash64("group", "shard"))), F.lit(False))))
        wishes = reliable_checkpoint(wishes.select("group", "start", "rows", "shard", "moves", F.col("best.to").alias("to")), "shard-wishes")
        flows = wishes.where("moves").groupBy("shard", "to").agg(F.sum("rows").alias("wanted"))
        back = flows.select(F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("wanted").alias("back"))
        flows = reliable_checkpoint(flows.join(back, ["shard", "to"], "left").withColumn("swapped", F.least("wanted", F.coalesce("back", F.lit(0)))), "shard-flows")
        if flows.isEmpty():
            if turn % 2:
                continue
            break
        more = flows.groupBy("to").agg(F.sum(F.col("wanted") - F.col("swapped")).alias("more"))
        entering = F.least(F.lit(1.0), F.get(room, F.col("to")) / F.greatest(F.lit(1), F.col("more")))
        allowed = flows.join(more, "to").select("shard", "to", "wanted", (F.col("swapped") + (F.col("wanted") - F.col("swapped")) * entering).alias("allowed"))
        draw = F.pmod(F.xxhash64("group", "start", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        # At most one row of ``allowed`` for each pair of shards.
        state = wishes.join(F.broadcast(allowed), ["shard", "to"], "left").select("group", "start", "rows", F.when(
            F.col("moves") & (F.col("rows") <= F.greatest(F.lit(1.0), "allowed")) & (draw < F.col("allowed") / F.col("wanted")), F.col("to")).otherwise(F.col("shard")).alias("shard"))
    return state


def balanced_shards(docs: DataFrame, group: Column, key: tuple[str, ...] = ("doc_id",), shards: int = SHARDS,
                    rounds: int = ROUNDS) -> DataFrame:
    """Every input row with its ``shard`` and its ``slot``, counted from 0 without gaps in each shard.

    Rows of equal ``group`` are linked; a null group links nothing. Row counts of any two
    shards differ by one at most, so a group larger than a shard is spread over several.
    ``key`` names the columns whose hash deals rows out, so reruns agree but for the order of
    rows that repeat in full. An empty table stays empty.
    """
    order = F.xxhash64(F.lit("shard"), *[F.col(k) for k in key])
    work = packed(docs, group=group, order=order, start=F.pmod(order, F.lit(shards)).cast("int"))
    blocks = reliable_checkpoint(work.groupBy("group", "start").agg(F.count("*").alias("rows")), "shard-starts")
    total = blocks.agg(F.sum("rows")).first()[0] or 0
    linked = blocks.where("group is not null").groupBy("group").agg(F.sum("rows").alias("all")).where("all > 1")
    moved = propagate(blocks.join(linked.select("group"), "group", "left_semi"), shards, total / shards, rounds)
    placed = work.join(moved.select(F.col("group").alias("of"), F.col("start").alias("of_start"), F.col("shard").alias("moved")),
                       (F.col("group") == F.col("of")) & (F.col("start") == F.col("of_start")), "left")
    placed = (placed.withColumn("home", F.coalesce("moved", "start")).withColumn("single", F.col("moved").isNull())
              .withColumn("range", F.pmod(F.shiftright("order", 20), F.lit(KEY_RANGES)).cast("int")))

    # Positions in each shard: linked rows first, so that the rows beyond the quota are unlinked ones.
    ranges = reliable_checkpoint(placed.groupBy("home", "single", "range").agg(F.count("*").alias("rows")), "shard-ranges")
    before = Window.partitionBy("home").orderBy("single", "range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    inside = Window.partitionBy("home", "single", "range").orderBy("order")
    numbered = placed.withColumn("inside", F.row_number().over(inside)).join(starts, ["home", "single", "range"]).withColumn(
        "position", F.col("before") + F.col("inside") - 1)

    load = {r["home"]: r["rows"] for r in ranges.groupBy("home").agg(F.sum("rows").alias("rows")).collect()}
    loads = [load.get(s, 0) for s in range(shards)]
    fullest = sorted(range(shards), key=lambda s: (-loads[s], s))[: total % shards]
    quotas = [total // shards + (s in fullest) for s in range(shards)]
    over, gaps = [0], [0]  # rows beyond the quota, and free slots, of the shards before each one
    for rows, quota in zip(loads, quotas):
        over.append(over[-1] + max(0, rows - quota))
        gaps.append(gaps[-1] + max(0, quota - rows))

    def longs(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    home = F.col("home")
    spare = F.when(F.col("position") >= F.get(longs(quotas), home), F.get(longs(over), home) + F.col("position") - F.get(longs(quotas), home))
    numbered = numbered.withColumn("spare", spare).withColumn(
        "to", F.when(F.col("spare").isNotNull(), F.size(F.filter(longs(gaps[1:]), lambda g: g <= F.col("spare")))))
    return unpacked(numbered, docs.columns, shard=F.coalesce("to", "home").cast("int"), slot=F.coalesce(
        F.get(longs(loads), F.col("to")) + F.col("spare") - F.get(longs(gaps), F.col("to")), F.col("position")).cast("long"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document; documents of equal text are linked."""
    text = F.col("text")
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("same_text"))
    placed = balanced_shards(docs, F.col("same_text"), ("doc_id", "same_text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
