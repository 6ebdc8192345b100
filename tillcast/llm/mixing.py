"""Mixing sources to target weights by Pareto order sampling.

A source that should appear f times its size takes every document floor(f)
times. For the rest each document has an inclusion probability; documents are
ranked by random odds over inclusion odds, and the source takes them in that
order until its words are met. A document that no longer fits is skipped for
later ones that do. One last document closes what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import written

#: Sources take these weights in turn, in order of their names.
WEIGHTS = (5, 2, 1)
#: Ranges of the sampling order that are summed before single documents are looked at.
RANGES = 1024
#: A place behind the whole sampling order.
END = 2.0


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Share the total of ``source_size`` by weight: adds ``target``.

    No target exceeds ``most`` times its source; what is above goes to the
    others by weight. ``sizes`` has one row per source; names are ordered by
    code point with null last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # the sources whose cap is lowest for their weight stop first
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; columns that have the
    added names are replaced. Every row gets 0 to ``most`` copies. A null
    source is a source of its own. Rows with the same doc_id and text share
    one draw. Null and empty texts have size 0 and take no words. Reruns agree.
    """
    added = ["size", "source_size", "target", "copies"]
    drawn = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = written(docs.select("source", word_count(F.col("text")).alias("size"), drawn.alias("_drawn")), "mix-sizes")
    targets = written(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "mix-targets")
    rules = written(_sampling_rules(rows, targets), "mix-rules")
    kept = [c for c in docs.columns if c not in added]
    joined = docs.select(*kept, word_count(F.col("text")).alias("size"), drawn.alias("_drawn")).alias("d").join(
        rules.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", (F.col("_whole") + _taken().cast("int")).cast("int")).select(*kept, *added)


def _order() -> Column:
    """Random odds over inclusion odds, mapped to 0..1; null where nothing is sampled."""
    odds = F.col("_drawn") / (1 - F.col("_drawn")) * (1 - F.col("_share")) / F.expr("nullif(_share, 0D)")
    return odds / (1 + odds)


def _taken() -> Column:
    stretch = F.exists("_stretches", lambda s: (_order() > s["after"]) & (_order() < s["before"]) & (F.col("size") <= s["room"]))
    return F.coalesce(stretch | (_order() == F.coalesce("_closing", F.lit(-1.0))), F.lit(False))


def _by_source(left: DataFrame, right: DataFrame, *also: Column, how: str = "left") -> DataFrame:
    return left.alias("l").join(right.withColumnRenamed("source", "_of"), [F.col("l.source").eqNullSafe(F.col("_of")), *also], how).drop("_of")


def _next_stretch(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Go on along each source's order up to the first document that does not fit.

    The order is summed in ``RANGES`` ranges first, so only the documents of
    the one range in which a source runs out of room are sorted.
    """
    fitting = (_by_source(ranked, state.select("source", "_after", "_room"), how="inner").where("_at > _after and size <= _room")
               .withColumn("_range", F.floor(F.col("_at") * RANGES)))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("_range")) - F.col("n")
    ranges = fitting.groupBy("source", "_range", "_room").agg(F.sum("size").alias("n")).withColumn("_before", before)
    edge = F.col("_before") + F.col("n") > F.col("_room")
    ends = ranges.groupBy("source").agg(F.min(F.when(edge, F.col("_range"))).alias("_edge"),
                                        F.max(F.when(~edge, F.col("_before") + F.col("n"))).alias("_used"))
    ends = written(ends.withColumn("_used", F.coalesce("_used", F.lit(0))), "mix-ranges")
    so_far = F.col("_used") + F.sum("size").over(Window.partitionBy("source").orderBy("_at"))
    in_edge = _by_source(fitting, ends, F.col("_range") == F.col("_edge"), how="inner").withColumn("_sum", so_far)
    stops = in_edge.groupBy("source").agg(F.min(F.when(F.col("_sum") > F.col("_room"), F.col("_at"))).alias("_stop"),
                                          F.max(F.when(F.col("_sum") <= F.col("_room"), F.col("_sum"))).alias("_sum"))
    stop = F.coalesce("_stop", F.lit(END))
    stretch = F.struct(F.col("_after").alias("after"), stop.alias("before"), F.col("_room").alias("room"))
    return (_by_source(_by_source(state, ends), stops)
            .select("source", stop.alias("_after"), (F.col("_room") - F.coalesce("_sum", "_used", F.lit(0))).alias("_room"),
                    F.concat("_stretches", F.array(stretch)).alias("_stretches")))


def _sampling_rules(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: certain whole copies, and which stretches of its sampling order it takes."""
    times = F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0))
    sources = targets.withColumn("_whole", F.floor(times)).withColumn("_share", times - F.col("_whole"))
    ranked = written(_by_source(rows.where("size > 0"), sources).where("_share > 0").select("source", "size", "_drawn", "_share", _order().alias("_at")), "mix-order")
    state = sources.select("source", F.lit(-1.0).alias("_after"), (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_room"),
                           F.expr("cast(array() as array<struct<after: double, before: double, room: double>>)").alias("_stretches"))
    while True:
        # each stretch ends at a document larger than the room left, so the room shrinks quickly
        state = written(_next_stretch(ranked, state), "mix-stretches")
        if state.where((F.col("_after") < END) & (F.col("_room") >= 1)).isEmpty():
            break
    miss = F.abs(F.col("size") - F.col("_room"))
    closing = (_by_source(ranked, state.withColumn("_closing", F.lit(None).cast("double"))).where(~_taken() & (miss < F.col("_room")))
               .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), F.col("_at").alias("order")))["order"].alias("_closing")))
    return _by_source(_by_source(sources, state.drop("_after", "_room")), closing)
