"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, which may pass twice.  A
document's virtual finish time is the words its queue has sent with it, divided
by the source's target.  All queues run at the same virtual speed, so sorting
by finish time interleaves the sources in the asked proportions at every point
of the mix.  The targets add up to the word budget, so the budget is used up
at virtual time 1: what starts later is cut off, and a document under way at
that moment gives only its first words and finishes then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.columns import unused_prefix

WORD = r"[^\x20\x09-\x0D]+"
#: A source's shuffled queue has parts, each summed and ordered on its own: so many at least, and more where they would hold more documents than this.
PARTS, PART_DOCS = 4096, 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, passes: int = 2) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has rows with ``source`` and ``size``.  Sources in code point
    order, null last, take ``weights`` in turn and share ``budget`` times all
    words.  No target exceeds ``passes`` times its source; the rest is shared
    anew by weight among the others.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = total.withColumn("weight", weight).withColumn("most", passes * F.col("source_size").cast("double"))
    # Fill the sources that run out first; the first that doesn't sets the level for all after it.
    fullness = F.col("most") / F.col("weight")
    order = Window.orderBy(fullness, F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(0))
    left = budget * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    runs_out = F.col("level") > fullness
    level = F.min(F.when(~runs_out, F.struct(fullness.alias("fullness"), "level"))).over(everyone)["level"]
    return levels.withColumn("target", F.least(level * F.col("weight"), F.col("most"))).select("source", "source_size", "target")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, passes: int = 2, seed: int = 0, into: str = "mix") -> DataFrame:
    """What the mix takes of each document: ``docs`` with a column ``into``.

    It holds ``size`` (words), ``source_size``, the source's ``target``,
    ``taken`` (words taken over all passes) and ``turns``: for each pass that
    takes the document, its virtual finish ``time`` and ``words`` taken.

    Documents without words are never taken; a null source is a source of its
    own; the order within a source depends only on ids and texts, so reruns
    agree; repeated rows are documents of their own; an empty table stays empty.
    """
    p = unused_prefix(docs)
    size, turn, part, queue, before, state = (F.col(p + name) for name in ("size", "turn", "part", "queue", "before", "state"))
    parts_wanted = max(PARTS, -(-docs.count() // PART_DOCS))
    by_chance = F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.encode("text", "utf-8")))
    held = docs.withColumns({
        f"{p}size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        f"{p}turn": by_chance,
        f"{p}part": F.pmod(by_chance, F.lit(parts_wanted)),
        f"{p}queue": _queue(F.col("source")),
    })
    # The queues' parts are summed before anything is shuffled; their start is the sum of earlier parts.
    parts = held.groupBy(queue, part).agg(F.first("source").alias("source"), F.sum(size).alias("size"))
    targets = source_targets(parts.select("source", "size"), weights, budget, passes)
    targets = targets.select(_queue(F.col("source")).alias(f"{p}queue"), "source_size", "target")
    earlier = Window.partitionBy(queue).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(queue, part, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets, f"{p}queue").select(queue, part, F.struct("start", "source_size", "target").alias(f"{p}state"))

    within = Window.partitionBy(queue, part).orderBy(turn, "doc_id", size).rowsBetween(Window.unboundedPreceding, -1)
    placed = held.withColumn(f"{p}before", F.coalesce(F.sum(size).over(within), F.lit(0))).join(starts, [f"{p}queue", f"{p}part"])

    def turn_of(one: Column) -> Column:
        sent = state["start"] + before + one * state["source_size"]
        words = F.greatest(F.lit(0), F.least(size, F.round(state["target"]).cast("long") - sent))
        return F.struct(F.try_divide((sent + words).cast("double"), state["target"]).alias("time"), words.alias("words"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), turn_of), lambda t: t["words"] > 0)
    taken = F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t["words"])
    mixed = F.struct(size.alias("size"), state["source_size"].alias("source_size"), state["target"].alias("target"), taken.alias("taken"), turns.alias("turns"))
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns if c != into), mixed.alias(into))


def _queue(source: Column) -> Column:
    """A key that joins: a null source has one too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def in_order(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """The mix itself: one row per document and pass, sorted by virtual finish time over all partitions.

    Of a document that the budget cuts, only the words taken remain.
    """
    p = unused_prefix(mixed)
    rows = mixed.withColumn(f"{p}turn", F.explode(f"{into}.turns"))
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, 1, F.col(f"{p}turn.words").cast("int")), "")
    rows = rows.withColumn("text", F.when(F.col(f"{p}turn.words") < F.col(f"{into}.size"), cut).otherwise(F.col("text")))
    rows = rows.repartitionByRange(f"{p}turn.time", "doc_id").sortWithinPartitions(f"{p}turn.time", "doc_id")
    return rows.drop(f"{p}turn", into)
