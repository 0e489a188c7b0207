"""Mixing sources to target weights by repeating and thinning their documents.

The words of each source are summed, and each source gets a repetition rate:
its target over what it has. Every document is then taken ``floor(rate)``
times, plus once more where a number drawn from its own hash falls below the
fraction that is left. The draw depends only on the document and a seed, so a
rerun takes the same copies, and no source is ever sorted or gathered.

One very long document could carry its source far from the target. So the few
documents above ``1 / LARGE`` of their source draw first, by decreasing size,
and each draw counts against what the source still needs: the fraction for the
next ones follows. The expected copies of every document stay the same.

A source may not be repeated more than ``max_rate`` times. What it cannot take
goes to the others by weight, until none is above its limit. With limits
``max_rate * size`` and weights ``w`` this is one level ``l`` for which the
sources together take ``min(limit, l * w)``; it is found by a running sum over
the sources in the order in which they reach their limits.

Odd rows: a null text has size 0 and a null source is a source of its own. An
empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.joins import join_narrow, settled
from tillroll.tables import read_table

MAX_RATE = 3
#: At most so many documents of a source draw one after another.
LARGE = 256
#: Sources whose rates may be broadcast; a row may list ``LARGE`` draws, so this is some 200 MB at most.
BROADCAST_SOURCES = 50_000
_DRAWS = 1 << 52

# Draws one by one: what the source still needs over what is still to draw is the chance of each.
_DRAW_LARGE = f"""
aggregate(
  coalesce(large, array()),
  struct(extra AS need, double(source_size) AS rest, cast(array() AS array<struct<draw: bigint, taken: boolean>>) AS done),
  (s, x) -> struct(
    s.need - if(x.draw < {_DRAWS} * s.need / s.rest, x.size, 0) AS need,
    s.rest - x.size AS rest,
    array_append(s.done, struct(x.draw AS draw, coalesce(x.draw < {_DRAWS} * s.need / s.rest, false) AS taken)) AS done
  )
)"""


def n_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weight(order: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by the 1-based position of a source."""
    return (order - 1) % 3 + 1


def targets(sizes: DataFrame, weight=cycled_weight, max_rate: int = MAX_RATE) -> DataFrame:
    """``sizes(source, source_size)`` with the ``target`` of each source; the targets share all sizes.

    ``weight`` maps a source's position by name (null last) to its weight. The
    table has one row per source, so ordering it whole is cheap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    reached = Window.orderBy("_reach", F.col("source").asc_nulls_last())
    earlier = reached.rowsBetween(Window.unboundedPreceding, -1)
    everything = reached.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = max_rate * F.col("source_size")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    )
    return (
        sizes.withColumn("_weight", weight(F.row_number().over(by_name)))
        .withColumn("_reach", limit / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_position", F.row_number().over(reached))
        # The first source that stays within its limit sets the level for all; sources may tie in reach, not in position.
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_reach"), F.struct("_position", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce("_level", F.lit(0.0)) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def _rates(narrow: DataFrame, weight, max_rate: int) -> DataFrame:
    """By source: size, target, whole copies, the outcome of each large document's draw and the chance of the others."""
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = targets(sizes, weight, max_rate).withColumn("key", _key())
    rates = rates.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    rates = settled(rates.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))
    units = narrow.groupBy(_key().alias("key"), "draw").agg(F.sum("size").alias("size"))
    large = join_narrow(units, rates.select("key", "source_size"), ["key"]).where(F.col("size") * LARGE > F.col("source_size"))
    large = large.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False).alias("large"))
    drawn = rates.join(large, "key", "left").withColumn("drawn", F.expr(_DRAW_LARGE))
    return drawn.select(
        "key",
        "source_size",
        "target",
        "whole",
        F.map_from_entries("drawn.done").alias("large"),
        F.coalesce(F.expr("drawn.need / nullif(drawn.rest, 0)"), F.lit(0.0)).alias("chance"),
    )


def _key() -> Column:
    return F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null"))


def with_copies(docs: DataFrame, seed: int = 0, weight=cycled_weight, max_rate: int = MAX_RATE) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_DRAWS)).alias("draw")
    narrow = settled(docs.select("source", n_words().alias("size"), draw))
    sized = docs.select(F.struct("*").alias("doc"), n_words().alias("size"), draw, _key().alias("key"))
    joined = join_narrow(sized, _rates(narrow, weight, max_rate), ["key"], rows=BROADCAST_SOURCES)
    again = F.coalesce(F.col("large")[F.col("draw")], F.col("draw") < F.col("chance") * _DRAWS)
    copies = F.least(F.col("whole") + again.cast("long"), F.lit(max_rate))
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, seed: int = 0, weight=cycled_weight, max_rate: int = MAX_RATE) -> DataFrame:
    """The mix: each document as often as it is taken, with the columns of ``docs``."""
    taken = with_copies(docs, seed, weight, max_rate).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
