"""Mixing sources of documents to target weights, with whole documents and exact quotas.

Each source's documents are dealt at random into blocks. Weights give every
source a number of words to deliver, which says how many of its blocks are
drawn and how often. A splitting tree then shares these block quotas out: at
every node the tickets of all sources are permuted and cut in half, so that the
halves follow a multivariate hypergeometric draw, and the leaves are the output
shards. Each shard takes its quotas from disjoint stretches of the sources'
permuted blocks and is shuffled by itself. All of it is DataFrame operations on
blocks; documents only look up where their block goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.columns import packed, unpacked

#: Up to this many sources their table is broadcast; a longer one is joined by shuffle.
MAX_BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, share: float, max_passes: float) -> DataFrame:
    """Add ``target``, the words each source delivers (``source``, ``source_size``, ``weight``).

    All targets add up to ``share`` times all sizes and are in proportion to
    the weights, except that none exceeds ``max_passes`` times its source's
    size: what is above goes to the others by weight, until none is above.
    """
    room = F.col("source_size") * max_passes
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source")
    from_here = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    # With the sources that fill up first already full, each further one in turn
    # gives the words per weight left for the rest; the largest is where it settles.
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
    return (sources.withColumn("room", room)
            .withColumn("level", left / F.sum("weight").over(from_here))
            .withColumn("target", F.least("room", F.col("weight") * F.max("level").over(everything)))
            .drop("room", "level"))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Share ``quota`` tickets per ``source`` out among ``2 ** levels`` shards of equal size.

    Returns ``shard``, ``source`` and ``quota``. Shards differ by a ticket at
    most per level. Which source's tickets meet in a shard is random, but the
    same on every run.
    """
    nodes = quotas.withColumn("shard", F.lit(0))
    for level in range(levels):
        ticket = F.xxhash64(F.lit(seed), F.lit(level), "shard", "source", "ticket")
        node = Window.partitionBy("shard")
        nodes = (nodes.where("quota > 0")
                 .withColumn("ticket", F.explode(F.sequence(F.lit(1), F.col("quota"))))
                 .withColumn("place", F.row_number().over(node.orderBy(ticket, "source", "ticket")))
                 .withColumn("half", (F.col("place") * 2 > F.count(F.lit(1)).over(node)).cast("int"))
                 .groupBy((F.col("shard") * 2 + F.col("half")).alias("shard"), "source")
                 .agg(F.count(F.lit(1)).cast("int").alias("quota")))
    return nodes.select("shard", "source", "quota")


def fill_up(docs: DataFrame, order: Column, passes: int = 6) -> DataFrame:
    """Choose documents of a block whose sizes add up to nearly ``missing`` words per source.

    Adds ``chosen``. Goes through the documents that still fit several times,
    each time taking them in order up to the first that is too much, and at
    last takes the one that comes nearest if that is nearer than none.
    """
    source = Window.partitionBy("source")
    docs = docs.withColumn("chosen", F.lit(False)).withColumn("order", order)
    for _ in range(passes):
        fits = ~F.col("chosen") & (F.col("size") <= F.col("missing"))
        so_far = F.sum(F.when(fits, F.col("size"))).over(source.orderBy("order", "id"))
        docs = (docs.withColumn("now", fits & (so_far <= F.col("missing")))
                .withColumn("chosen", F.col("chosen") | F.col("now"))
                .withColumn("missing", F.col("missing") - F.coalesce(
                    F.sum(F.when(F.col("now"), F.col("size"))).over(source), F.lit(0))))
    off = F.abs(F.col("missing") - F.col("size"))
    nearest = F.min(F.when(~F.col("chosen"), F.struct(off, "id"))).over(source)
    return (docs.withColumn("chosen", F.col("chosen") | F.coalesce(
        (nearest == F.struct(off, "id")) & (off < F.col("missing")), F.lit(False)))
        .drop("now", "order"))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_passes: int = 2,
             levels: int = 3, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", block_docs: int = 256, max_blocks: int = 1_024,
             seed: int = 17) -> DataFrame:
    """Decide how often each document is taken and which of ``2 ** levels`` shards get it.

    ``weights`` has a row (``source``, ``weight`` above 0) for every source, NULL
    being one of its own; documents of other sources are not taken. Returns a
    row per document: its id, ``size`` in words (NULL text: 0), ``source_size``,
    ``target`` and ``shards``, an array with one entry each time it is taken,
    ``max_passes`` at most. Documents are taken whole, and a source's words come
    within about half a document of its target. Rows that share an id are
    taken alike. The same rows give the same mix on every run.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.struct(F.col(source_col).alias("name")).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.count(F.lit(1)).alias("docs"))
               .join(weights.select(F.struct(F.col("source").alias("name")).alias("source"), "weight"),
                     "source"))
    per_block = F.greatest(F.lit(block_docs), F.ceil(F.col("docs") / max_blocks))
    sources = (source_targets(sources, share, max_passes)
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
               .withColumn("blocks", F.ceil(F.col("docs") / per_block).cast("int"))
               .select("source", "source_size", "target", "passes", "blocks").checkpoint())
    # A source may hold a third of all documents: these aren't shuffled by source.
    few = sources.count() <= MAX_BROADCAST_SOURCES
    placed = (sized.join(F.broadcast(sources) if few else sources, "source", "left")
              .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("blocks")).cast("int")))

    # The last pass over a source draws blocks up to its target; the one in which
    # it is reached is drawn in part.
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    blocks = (placed.where("block IS NOT NULL")
              .groupBy("source", "source_size", "target", "passes", "block")
              .agg(F.sum("size").alias("words"))
              .withColumn("missing", F.floor(F.col("target") - F.col("passes") * F.col("source_size")
                                             - F.sum("words").over(permuted) + F.col("words")))
              .withColumn("last", F.when(F.col("missing") >= F.col("words"), "whole")
                          .when(F.col("missing") > 0, "part")))
    draws = (blocks.withColumn("draws", F.col("passes") + F.col("last").isNotNull().cast("int"))
             .where("draws > 0")
             .select("source", "block", "missing", "last", "passes",
                     F.explode(F.sequence(F.lit(1), F.col("draws"))).alias("draw")))
    draws = draws.withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy(
        F.xxhash64(F.lit(seed), "source", "block", "draw"), "block", "draw"))).checkpoint()
    quotas = split_quotas(draws.groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("quota")),
                          levels, seed)
    until = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    stretches = quotas.select("source", "shard", until.alias("until"),
                              (until - F.col("quota")).alias("after"))
    drawn = draws.join(stretches, "source").where("turn > after AND turn <= until")
    partial = (F.col("last") == "part") & (F.col("draw") > F.col("passes"))
    homes = drawn.groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.when(~F.coalesce(partial, F.lit(False)), F.col("shard"))))
        .alias("shards"),
        F.max(F.when(partial, F.col("shard"))).alias("part_shard"),
        F.max(F.when(partial, F.col("missing"))).alias("missing"))
    settled = placed.join(homes, ["source", "block"], "left")
    columns = [F.col("id").alias(id_col), "size", "source_size", "target"]
    none = F.array().cast("array<int>")
    whole = settled.where("part_shard IS NULL").select(
        *columns, F.coalesce("shards", none).alias("shards"))
    in_part = fill_up(settled.where("part_shard IS NOT NULL"), F.xxhash64(F.lit(seed + 1), "id"))
    return whole.unionByName(in_part.select(*columns, F.when(
        F.col("chosen"), F.array_append("shards", F.col("part_shard"))).otherwise(F.col("shards"))
        .alias("shards")))


def draw_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mixed documents: each row as often as the plan takes it, shard by shard, shuffled.

    Returns the columns of ``docs``. Every shard is one stretch of the output in
    random order. Ids must be distinct; rows without one are not drawn.
    """
    taken = plan.select(F.col(id_col).alias("id"), F.posexplode("shards").alias("draw", "shard"))
    rows = docs.select(packed(docs.columns).alias("row"), F.col(id_col).alias("id"))
    mixed = rows.join(taken, "id").withColumn("place", F.xxhash64(F.lit(seed), "shard", "id", "draw"))
    return (mixed.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
            .select(unpacked(docs.columns, "row", {})))
