"""Mix sources to target weights in fixed-length token blocks.

Each source's documents form one token stream, cut into blocks of equal length.
The mix is a sequence of slots, dealt out in equal output shards. A slot's source
is drawn at random by target weight; the draws are made without replacement from
the sources' quotas, so the counts per shard are multinomial, given that every
source's total meets its target. A second pseudorandom permutation, one per
source, maps a source's slots to its blocks: each block is used once before any
is used again. Slots and blocks meet in a join on (source, block).

A token is a run of characters other than space, tab and line breaks.

Defined results: a null or empty text has no tokens and is taken 0 times. Null
is a source of its own. Repeated rows are documents of their own with equal
shares of the stream. An empty table gives an empty mix. Input columns named like
a result are replaced. All steps are DataFrame expressions and depend on the
values and the seed alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.session import stored

TOKEN_GAP = "[ \\t-\\r]+"
# A token with the white space before it; white space at the very end stays with the last token.
TOKEN_WITH_GAP = "[ \\t-\\r]*[^ \\t-\\r]+(?:[ \\t-\\r]+$)?"
PERMUTATION_ROUNDS = 24
RESULTS = ("size", "start", "block", "shard", "slot", "from_token", "tokens", "piece_text")


def token_count(text: Column) -> Column:
    """Number of tokens of ``text``; 0 for null."""
    inner = F.regexp_replace(text, "^[ \\t-\\r]+|[ \\t-\\r]+$", "")
    return F.coalesce(F.when(F.length(inner) > 0, F.size(F.split(inner, TOKEN_GAP))), F.lit(0)).cast("long")


def permuted(index: Column, n: Column, key: Column) -> Column:
    """Pseudorandom permutation of 0..n-1, by swap-or-not rounds.

    Each round pairs an index with its mirror image around a random point and
    swaps the two or not by one hashed bit, which both of them see alike.
    """

    def swap_or_not(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        upper = F.greatest(x, partner)
        return F.when(F.xxhash64(key, r, upper).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    rounds = F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def source_targets(sizes: DataFrame, cycle: Sequence[float], most: float) -> DataFrame:
    """Target tokens per source, from (source, source_size).

    Sources in code-point order, null last, weigh ``cycle``, repeating, and share
    the total by weight. None gets more than ``most`` times its size: the excess
    is shared again among the rest by weight. With sources sorted by size per
    weight, those that reach their limit are a prefix, so two running sums find
    them all at once.
    """
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    # One row per source: a few thousand at most in a corpus of any size.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("_weight", F.get(weights, F.pmod(rank, F.lit(len(cycle)))))
    by_room = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = weighed.withColumn("_level", left / F.sum("_weight").over(onward))
    level = level.withColumn("_full", F.col("_level") * F.col("_weight") > F.col("source_size") * most)
    final = F.max(F.when(~F.col("_full"), F.struct((-F.col("source_size") / F.col("_weight")).alias("s"),
                                                   F.col("_level").alias("level")))).over(whole)["level"]
    return (level.withColumn("target", F.when(F.col("_full"), F.col("source_size") * F.lit(float(most)))
                             .otherwise(final * F.col("_weight")))
            .drop("_level", "_full", "_weight"))


def place_documents(documents: DataFrame, rows_per_lane: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Add ``size`` and ``start``, a document's offset in its source's stream.

    A source's documents are spread over lanes by hash and follow each other
    lane by lane, so a source of any size is summed in many small windows.
    Also returns (source, source_size).
    """
    sized = documents.withColumn("size", token_count(F.col("text")))
    identity = F.xxhash64("doc_id", "text")
    lanes = F.lit(max(1, -(-documents.count() // rows_per_lane)))
    laned = sized.withColumn("_key", identity).withColumn("_lane", F.pmod("_key", lanes))
    in_lane = (Window.partitionBy("source", "_lane").orderBy("doc_id", "_key")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lane_sizes = stored(laned.groupBy("source", "_lane").agg(F.sum("size").alias("_lane_size")))
    by_lane = Window.partitionBy("source").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    firsts = lane_sizes.select(F.col("source").alias("_s"), F.col("_lane").alias("_l"),
                               F.coalesce(F.sum("_lane_size").over(by_lane), F.lit(0)).alias("_first"))
    inside = laned.withColumn("_inside", F.sum("size").over(in_lane) - F.col("size"))
    placed = (inside.join(firsts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_lane") == F.col("_l")))
              .withColumn("start", F.col("_first") + F.col("_inside"))
              .drop("_s", "_l", "_key", "_lane", "_first", "_inside"))
    return placed, lane_sizes.groupBy("source").agg(F.sum("_lane_size").alias("source_size"))


def mix_sources(documents: DataFrame, block_tokens: int = 1024, blocks_per_shard: int = 4096,
                cycle: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 0,
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``documents`` (doc_id, text, source, ...) and return three tables.

    * ``pieces``: what the mix holds, one row per slot and document in it: shard,
      slot, source, block, ``from_token``, ``tokens`` and the document's columns.
      ``piece_text`` is the exact cut of the text; a document's pieces join to it.
    * ``placed``: every document with its ``size``; (source, start) tells apart those that have tokens.
    * ``sources``: source, source_size, target, and how many blocks it has and fills.
    """
    placed, sizes = place_documents(documents.drop(*RESULTS))
    sources = stored(
        source_targets(sizes, cycle, most)
               .withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block_tokens)))
               .withColumn("quota", F.when(F.col("source_size") > 0, F.least(
                   F.round(F.col("target") / F.col("source_size") * F.col("blocks")),
                   F.floor(F.lit(most) * F.col("blocks")))).otherwise(0).cast("long")))
    slots = draw_slots(sources, blocks_per_shard, seed)
    return join_blocks(placed, slots, block_tokens), placed, sources


def draw_slots(sources: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, slot, source and block.

    Every source owns ``quota`` consecutive tickets. Ticket t goes to the place
    that a permutation of all tickets gives it, which fixes shard and slot.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    owned = sources.withColumn("_from", F.sum("quota").over(by_source) - F.col("quota"))
    owned = owned.withColumn("_all", F.sum("quota").over(Window.partitionBy()))
    # Tickets are made in runs, so that a large source is spread over many tasks.
    runs = owned.where("quota > 0").select(
        "source", "blocks", "quota", "_from", "_all",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / F.lit(blocks_per_shard)))).alias("_run"))
    parallel = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.repartition(parallel, F.xxhash64("source", "_run"))
    last = F.least(F.col("quota"), (F.col("_run") + 1) * F.lit(blocks_per_shard)) - 1
    tickets = runs.select("*", F.explode(F.sequence(F.col("_run") * F.lit(blocks_per_shard), last)).alias("_ticket"))
    place = permuted(F.col("_from") + F.col("_ticket"), F.col("_all"), F.lit(seed))
    turn = F.floor(F.col("_ticket") / F.col("blocks"))
    block = permuted(F.pmod("_ticket", "blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source", turn))
    return (tickets.withColumn("_place", place).withColumn("block", block)
            .select("source", "block", F.floor(F.col("_place") / F.lit(blocks_per_shard)).alias("shard"),
                    F.pmod("_place", F.lit(blocks_per_shard)).alias("slot")))


def join_blocks(placed: DataFrame, slots: DataFrame, block_tokens: int) -> DataFrame:
    """Join the documents' shares of every block to the slots that use it."""
    length = F.lit(block_tokens)
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)

    def begin(block: Column) -> Column:
        return F.greatest(F.lit(0), block * length - F.col("start"))

    def end(block: Column) -> Column:
        return F.least(F.col("size"), (block + 1) * length - F.col("start"))

    def cut(words: Column) -> Column:
        return F.transform(F.sequence(first, last), lambda block: F.array_join(F.slice(
            words, (begin(block) + 1).cast("int"), (end(block) - begin(block)).cast("int")), ""))

    # A text is taken apart once, as the one element of an array, and each share carries its own piece
    # alone: a long text has many shares.
    words = F.array(F.regexp_extract_all("text", F.lit(TOKEN_WITH_GAP), F.lit(0)))
    filled = placed.where("size > 0").withColumn("_pieces", F.transform(words, cut)[0])
    shares = (filled.select("*", F.posexplode(F.sequence(first, last)).alias("_at", "_block"))
              .withColumn("piece_text", F.get("_pieces", F.col("_at"))).drop("_pieces", "_at"))
    shares = (shares.withColumn("from_token", begin(F.col("_block")))
              .withColumn("tokens", end(F.col("_block")) - F.col("from_token")))
    # Slots grow with the corpus, but Spark sees only the few rows they are made from; without the
    # hint it would broadcast them.
    used = slots.withColumnRenamed("source", "_source").hint("merge")
    joined = shares.join(used, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("block")))
    return joined.drop("_source", "_block")
