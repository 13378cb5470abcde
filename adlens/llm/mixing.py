"""Copies of documents such that each source supplies its share of a training mix.

Sources have a target number of words. Entropy balancing finds rates per
document that meet the targets and stay as close as they can to one copy each:
the rates are the base rate tilted exponentially by document length, with one
multiplier per source, and stay below ``most`` copies. The multipliers solve a
convex dual problem by Newton steps. Documents of one source and length share a
rate, so the steps run over a table of lengths and not over the documents.

Rates are then rounded into whole copies, length by length, such that rounding
errors cancel; a few last corrections bring each source close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.row_copies import repeat_rows, row_key
from adlens.llm.storage import stored
from adlens.llm.words import word_count

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
NEWTON_STEPS = 40
CLOSE = 1e-4  # of a target: where the Newton steps may stop
STEEPEST = 1e6  # bound of a multiplier
CELL_ROWS = 5000  # documents ranked together
CORRECTIONS = 6


def source_targets(lengths: DataFrame, most: int = 3) -> DataFrame:
    """(source, source_size, target) from ``lengths`` (source, words, rows).

    Sources in code point order, null last, weigh ``WEIGHTS`` in turn and share
    the words of all sources. None gets more than ``most`` times its own words;
    what is left over goes to the others by weight.
    """
    totals = lengths.groupBy("source").agg(F.sum(F.col("words") * F.col("rows")).alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * most
    # Sources reach their limit in the order of limit / weight; each then leaves its weight to the rest.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = totals.select("source", "source_size", number.alias("number"), weight.alias("weight"), limit.alias("limit"))
    levels = ranked.withColumn("level", level)
    below_limit = F.col("level") * F.col("weight") <= F.col("limit")
    first = F.min(F.when(below_limit, F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)
    water = first["level"]
    return levels.withColumn("water", water).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("water") * F.col("weight"), F.col("limit"))).alias("target"))


def _rate(multiplier: Column, most: int) -> Column:
    """Copies per document: one, tilted by length and bounded by ``most``."""
    return most / (1 + (most - 1) * F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), multiplier * F.col("words") / F.col("typical")))))


def balanced_rates(lengths: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """``lengths`` with the source's target and the rate of each length."""
    size = F.col("words") * F.col("rows")
    joined = lengths.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    typical = F.greatest(F.lit(1.0), F.sum(size * F.col("words")).over(Window.partitionBy("source")) / F.greatest(F.col("source_size"), F.lit(1)))
    table = stored(joined.withColumn("typical", typical), "lengths")
    whole = F.col("source_size") * most
    even = F.ln(F.col("target") * (most - 1) / (whole - F.col("target")))  # right if all documents were of typical length
    first = F.when((F.col("target") > 0) & (F.col("target") < whole), even).otherwise(F.lit(0.0))
    state = targets.select(F.col("source").alias("of"), first.alias("multiplier"), F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high"))
    for _ in range(NEWTON_STEPS):
        rated = table.join(state, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", _rate(F.col("multiplier"), most))
        slope = F.col("rate") * (1 - F.col("rate") / most) * F.col("words") / F.col("typical")
        sums = rated.groupBy("of", "multiplier", "low", "high", "target", "source_size").agg(
            F.sum(size * F.col("rate")).alias("taken"), F.sum(size * slope).alias("slope"))
        # Newton on the log odds of the share taken, which are nearly linear in the multiplier.
        odds = F.ln(F.col("target") * (whole - F.col("taken")) / (F.col("taken") * (whole - F.col("target"))))
        step = F.col("multiplier") + odds * F.col("taken") * (whole - F.col("taken")) / (whole * F.col("slope"))
        low = F.when(F.col("taken") < F.col("target"), F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("taken") > F.col("target"), F.col("multiplier")).otherwise(F.col("high"))
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        full = F.col("target") >= whole * (1 - 1e-9)
        done = full | (F.abs(F.col("taken") - F.col("target")) <= CLOSE * F.col("target"))
        following = sums.select(
            "of", F.when(full, F.lit(STEEPEST)).when(done, F.col("multiplier")).otherwise(moved).alias("multiplier"),
            low.alias("low"), high.alias("high"), done.alias("done"))
        state = stored(following, "multipliers")
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    final = table.join(state, F.col("source").eqNullSafe(F.col("of")))
    return final.select("source", "source_size", "target", "words", "rows", _rate(F.col("multiplier"), most).alias("rate"))


def whole_copies(rated: DataFrame, most: int = 3) -> DataFrame:
    """``rated`` with the number of copies that the documents of each length have together."""
    upto = Window.partitionBy("source").orderBy(F.col("words").desc())
    table = rated.withColumn("total", F.floor(F.sum(F.col("rows") * F.col("rate")).over(upto) + 0.5))
    copies = F.col("total") - F.coalesce(F.lag("total").over(upto), F.lit(0))
    table = table.withColumn("copies", F.greatest(F.lit(0), F.least(F.col("rows") * most, copies))).drop("total", "rate")
    whole = Window.partitionBy("source")
    for _ in range(CORRECTIONS):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("words")).over(whole)
        sign = F.signum("missing")
        room = F.when(sign > 0, F.col("copies") < F.col("rows") * most).otherwise(F.col("copies") > 0)
        left = F.when(room, F.abs(F.col("missing") - sign * F.col("words")))
        best = F.min(F.when(left < F.abs("missing"), F.struct(left.alias("left"), "words"))).over(whole)
        table = table.withColumn("missing", missing).withColumn("best", best).withColumn(
            "copies", F.col("copies") + F.when(F.col("best.words") == F.col("words"), sign.cast("long")).otherwise(F.lit(0))).drop("missing", "best")
    return table


def mix_sources(docs: DataFrame, most: int = 3) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, copies, taken) of every row of ``docs``.

    ``docs`` has doc_id, text and source. size counts words, taken the words of
    all copies. Null and empty texts have size 0; a null source is a source.
    Which documents of a length get the extra copy depends on ids and texts
    alone, so reruns agree. No rows give no rows; other columns are ignored.
    """
    keys = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), row_key().alias("row_key"))
    sized = stored(keys, "sizes")
    lengths = stored(sized.groupBy("source", "words").agg(F.count("*").alias("rows")), "lengths")
    copies = stored(whole_copies(balanced_rates(lengths, source_targets(lengths, most), most), most), "copies")
    classes = copies.select(F.col("source").alias("of"), F.col("words").alias("length"), "source_size", "target", "rows", "copies")
    placed = sized.join(classes, F.col("source").eqNullSafe(F.col("of")) & (F.col("words") == F.col("length")))
    cell = F.pmod(F.xxhash64("row_key"), F.floor(F.col("rows") / CELL_ROWS) + 1)
    placed = placed.withColumn("cell", cell)
    group = ["source", "words"]
    cells = placed.groupBy(*group, "cell").agg(F.count("*").alias("in_cell"))
    before = F.sum("in_cell").over(Window.partitionBy(*group).orderBy("cell")) - F.col("in_cell")
    starts = cells.select(F.col("source").alias("s"), F.col("words").alias("w"), F.col("cell").alias("c"), before.alias("before"))
    rank = F.row_number().over(Window.partitionBy(*group, "cell").orderBy("row_key", "doc_id"))
    ranked = placed.withColumn("rank", rank).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("words") == F.col("w")) & (F.col("cell") == F.col("c")))
    extra = (F.col("before") + F.col("rank") <= F.col("copies") % F.col("rows")).cast("long")
    each = F.floor(F.col("copies") / F.col("rows")) + extra
    return ranked.select("doc_id", "row_key", F.col("words").alias("size"), "source_size", "target", each.alias("copies"), (each * F.col("words")).alias("taken"))


def mixed(docs: DataFrame, most: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, all columns kept."""
    return repeat_rows(docs, mix_sources(docs, most).groupBy("row_key").agg(F.sum("copies").alias("times")))
