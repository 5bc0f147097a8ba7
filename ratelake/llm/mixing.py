"""Mix sources to target weights that change over training.

Each source has a weight at the start and one at the end of training; in between it changes
evenly.  The integral of this schedule is the source's share of the words.  Its documents queue in
hashed order, and each takes the moment at which the source's cumulative demand reaches its place
in the queue: the inverse of the integrated schedule.  Sorting by that moment gives the curriculum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ratelake.llm.tables import free_name, own_columns, saved, small_side

WORD = r"[^\x20\x09-\x0D]+"

#: (weight at the start, weight at the end); the means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))

_SLICE_BITS = 10


def source_targets(sizes: DataFrame, schedules=SCHEDULES, max_repeats: int = 3) -> DataFrame:
    """Words to take from each source, for a table of ``source`` and ``source_size``.

    Sources in code point order, null last, go through ``schedules`` again and again.  They share
    all words by mean weight, but none gets more than ``max_repeats`` times its own size; what is
    over goes to the others by weight.  That is one common level: each source gets its weight
    times the level or its cap.  Sources are taken in the order in which a rising level caps them.
    """
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    schedule = F.element_at(F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last"))
                                      for a, b in schedules]), (number % len(schedules) + 1).cast("int"))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    filling = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    onward = filling.rowsBetween(0, W.unboundedFollowing)
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    level = F.col("level")
    capped = F.col("cap") <= F.col("weight") * level
    return (sizes.withColumn("schedule", schedule)
            .withColumn("weight", (F.col("schedule.first") + F.col("schedule.last")) / 2)
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.when(capped, level).otherwise(F.max(F.when(~capped, level)).over(everything)))
            .select("source", "source_size", "schedule",
                    F.least(F.col("cap"), F.col("weight") * level).alias("target")))


def _moment(share: Column, schedule: Column) -> Column:
    """When, from 0 to 1, a source has met ``share`` of its demand."""
    first, last = schedule["first"], schedule["last"]
    doubled = share * (first + last)
    return F.when(share <= 0, 0.0).otherwise(doubled / (first + F.sqrt(first * first + (last - first) * doubled)))


def plan_mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
             schedules=SCHEDULES, max_repeats: int = 3, output: str = "mix") -> DataFrame:
    """Add a struct column that says what the mix takes of each row.

    ``size`` in words (null text: 0), ``source_size``, ``target`` of the source, ``taken`` words
    with repeats, ``offset`` in the source's queue, and ``position``, the moment of the first
    copy (null if nothing is taken).  Texts are taken whole: passes through a source's queue, the last of
    which ends before or after the text in which the target is met, whichever is nearer.  So a source's
    taken words miss its target by half a text at most.  A null source is a source.  Equal keys queue by size; without documents there are no rows.
    """
    size, place, slice_ = (free_name(docs, n) for n in ("size", "place", "slice"))
    rows = (docs.withColumn(size, F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn(place, F.xxhash64(F.col(key), F.lit("queue")))
            .withColumn(slice_, F.shiftrightunsigned(F.col(place), 64 - _SLICE_BITS)))
    # A source's queue is cut into slices by hash, so that no task sees all of a large source.
    slices = saved(rows.groupBy(F.col(source).alias("source"), F.col(slice_).alias("slice"))
                   .agg(F.sum(size).alias("words")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                             schedules, max_repeats)
    before = W.partitionBy("source").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    starts = (slices.select("source", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
              .withColumnRenamed("source", "slice_source"))
    lookup = saved(starts.join(targets, F.col("slice_source").eqNullSafe(F.col("source")))
                   .select(F.struct("*").alias(free_name(docs, "found"))))
    found = F.col(lookup.columns[0])
    queue = (W.partitionBy(source, slice_).orderBy(place, key, size)
             .rowsBetween(W.unboundedPreceding, -1))
    offset = found["start"] + F.col(free_name(docs, "within"))
    passes = F.floor(found["target"] / found["source_size"])
    rest = found["target"] - passes * found["source_size"]
    words = F.col(size)
    taken = F.when(words == 0, F.lit(0)).otherwise(
        words * (passes + (offset + words / 2 <= rest).cast("int"))).cast("long")
    return (rows.withColumn(free_name(docs, "within"), F.coalesce(F.sum(size).over(queue), F.lit(0)))
            .join(small_side(lookup), F.col(source).eqNullSafe(found["slice_source"])
                  & (F.col(slice_) == found["slice"]))
            .withColumn(output, F.struct(
                words.alias("size"), found["source_size"].alias("source_size"),
                found["target"].alias("target"), taken.alias("taken"), offset.alias("offset"),
                F.when(taken > 0, _moment(offset / found["target"], found["schedule"])).alias("position"),
                found["schedule"].alias("schedule")))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != output.lower()], output))


def curriculum(docs: DataFrame, text: str = "text", **parameters) -> DataFrame:
    """The mixed corpus in training order, with the columns of ``docs``.

    A document is there once for each copy taken, always with its whole text.  Empty texts are left out.
    """
    mix, copy = free_name(docs, "mix"), free_name(docs, "copy")
    m, number = F.col(mix), F.col(copy)
    moment = _moment((m["offset"] + number * m["source_size"]) / m["target"], m["schedule"])
    planned = (plan_mix(docs, text, output=mix, **parameters).where(m["taken"] > 0)
               .withColumn(copy, F.explode(F.sequence(F.lit(0), (m["taken"] / m["size"]).cast("int") - 1))))
    return own_columns(planned.orderBy(moment, number), docs)
