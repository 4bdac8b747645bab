"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.small_joins import join_small

#: Ranks are first cut into so many ranges per source, to find the one in which the sample ends.
_RANGES = 4096


def n_words(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def rank_range() -> Column:
    """The range of a document's rank: ranks are odds, which are spread over the ranges as probabilities."""
    odds = F.col("rank.odds")
    return F.least(F.floor(odds / (1 + odds) * _RANGES), F.lit(_RANGES - 1)).cast("int")


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, mean_size, target`` from ``source, size`` rows.

    Sources in code-point order, null last, take ``weights`` in turn.  Together they get ``share`` of
    all sizes by weight, none above ``most`` times its own size; what that cuts off goes to the others
    by weight.  The windows run over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
    # A source is full at the level (size per weight) cap / weight.  Going up the levels, those before a
    # source are full.  The true level is the first that leaves its own source unfilled, the highest such.
    cap = most * F.col("source_size")
    totals = totals.withColumn("full_at", cap / F.col("weight"))
    upward = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = (upward.rowsBetween(Window.unboundedPreceding, -1),
                      upward.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    totals = totals.withColumn("level", level)
    totals = totals.withColumn("level", F.max(
        F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    return totals.select("source", "source_size", "mean_size",
                         F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))


def _place() -> Column:
    """A document's place in its source: the range of its rank, then the rank."""
    return F.struct(rank_range().alias("range"), F.col("rank"))


def is_taken() -> Column:
    """Whether the sample has a document: one of its source's ``runs`` goes over its place and has room for its size."""
    return F.exists("runs", lambda run: (_place() > run["after"]) & (_place() <= run["end"]) & (F.col("size") <= run["most"]))


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole copies of every document and which documents the sample of further copies has.

    ``sized`` has ``source, size, rank``.  The sample goes down the ranks and passes over documents larger
    than what is missing from the target.  Each of the ``runs`` leads to the next such document, for all sources at once.
    ``filler`` is the rank of one more document whose size fits best what is missing in the end, if it helps.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same_source = lambda other: F.col("s.source").eqNullSafe(F.col(f"{other}.source"))
    # A null rank comes before all others.
    before = lambda number: F.struct(number.cast("int").alias("range"), F.lit(None).cast(sized.schema["rank"].dataType).alias("rank"))
    run_type = "array<struct<after:{0},end:{0},most:double>>".format(
        f"struct<range:int,rank:{sized.schema['rank'].dataType.simpleString()}>")
    plan = (targets.drop("mean_size").withColumn("copies", F.floor(ratio).cast("long"))
            .withColumn("gap", (F.col("target") - F.col("copies") * F.col("source_size")).cast("double"))
            .withColumn("after", before(F.lit(-1))).withColumn("runs", F.array().cast(run_type))
            .withColumn("going", F.col("gap") > 0)).checkpoint()
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    while not plan.filter("going").isEmpty():
        going = plan.filter("going").select("source", "gap", "after")
        fitting = (join_small(sized.alias("s"), going.alias("p"), same_source("p"))
                   .filter((F.col("size") <= F.col("gap")) & (_place() > F.col("after")))
                   .select("s.source", "size", "rank", "gap", rank_range().alias("range")))
        ranges = (fitting.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
                  .withColumn("upto", upto))
        over = F.col("upto") > F.col("gap")
        reached = (ranges.groupBy("source").agg(
            F.min(F.when(over, F.col("range"))).alias("end_range"),
            F.coalesce(F.max(F.when(~over, F.col("upto"))), F.lit(0)).alias("whole"))).checkpoint()
        at_end = (join_small(fitting.alias("s"), reached.alias("r"), same_source("r") & (F.col("range") == F.col("end_range")))
                  .select("s.*", "whole")
                  .withColumn("upto", F.col("whole") + F.sum("size").over(
                      Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
                  .filter("upto <= gap").groupBy("source").agg(F.max("rank").alias("last"), F.max("upto").alias("upto")))
        end = F.when(F.col("last").isNull(), before(F.coalesce("end_range", F.lit(_RANGES)))).otherwise(
            F.struct(F.col("end_range").alias("range"), F.col("last").alias("rank")))
        run = F.array(F.struct(F.col("after"), F.col("end"), F.col("gap").alias("most"))).cast(run_type)
        plan = (plan.alias("s").join(reached.alias("r"), same_source("r"), "left").join(at_end.alias("e"), same_source("e"), "left")
                .select("s.*", "end_range", "last", F.coalesce("upto", "whole", F.lit(0)).alias("added"), end.alias("end"))
                .select("source", "source_size", "target", "copies", (F.col("gap") - F.col("added")).alias("gap"),
                        F.when(F.col("going"), F.col("end")).otherwise(F.col("after")).alias("after"),
                        F.when(F.col("going"), F.concat("runs", run)).otherwise(F.col("runs")).alias("runs"),
                        (F.col("going") & F.col("end_range").isNotNull()).alias("going"))).checkpoint()
    left_over = join_small(sized.alias("s"), plan.select("source", "gap", "runs").alias("p"), same_source("p")).filter(~is_taken())
    off = F.abs(F.col("size") - F.col("gap"))
    filler = (left_over.filter(off < F.col("gap")).groupBy("s.source")
              .agg(F.min(F.struct(off, F.col("rank"))).alias("best")))
    return (plan.alias("s").join(filler.alias("f"), same_source("f"), "left")
            .select("s.source", "source_size", "target", "copies", "runs", F.col("best.rank").alias("filler"))).checkpoint()


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """``row, doc_id, size, source_size, target, copies`` per document: how often the mix takes it.

    ``row`` is a struct of all columns of ``docs``, whatever their names.

    A source whose target is r times its size takes every document floor(r) times for certain; for the
    rest, documents are ranked by Pareto's rule, a random number's odds over the odds of inclusion, and
    taken in that order, without those larger than what is missing, until the target is met in words.
    Sizes are numbers of words.  The odds of inclusion rise with the square root of a document's size, as
    longer texts show a model more context.  The random numbers are hashes of ``doc_id`` and text, so reruns
    and retries agree.

    No document is taken more than ``ceil(most)`` times.  Null or empty text has size 0.  Rows alike in
    ``doc_id`` and text share a rank and thus their number of copies.  A null source is a source.  The
    ranks are never sorted as a whole: sums over ranges of ranks show where each source's sample ends.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = docs.select("source", "doc_id", n_words().alias("size"), uniform.alias("uniform")).checkpoint()
    targets = source_targets(sized, weights, share, most).checkpoint()

    def ranked(rows: DataFrame) -> DataFrame:
        # A factor common to a source's inclusion odds changes no order: the target decides how far down the sample goes.
        inclusion = F.sqrt(F.greatest("size", F.lit(1)) / F.greatest("mean_size", F.lit(1)))
        odds = F.col("uniform") / (1 - F.col("uniform")) / inclusion
        return rows.withColumn("rank", F.struct(odds.alias("odds"), "doc_id"))

    by_source = lambda rows, few: join_small(rows.alias("d"), few.alias("t"),
                                             F.col("d.source").eqNullSafe(F.col("t.source")))
    plan = sampling_plan(ranked(by_source(sized, targets)).select("d.source", "size", "rank"), targets)
    mixed = ranked(by_source(docs.select(
        F.struct("*").alias("row"), "doc_id", "source", n_words().alias("size"), uniform.alias("uniform")),
        plan.join(targets.select(F.col("source").alias("of"), "mean_size"), F.col("source").eqNullSafe(F.col("of"))).drop("of")))
    further = is_taken() | F.coalesce(F.col("rank") == F.col("filler"), F.lit(False))
    return mixed.select("row", "d.doc_id", "size", "source_size", "target", (F.col("copies") + further.cast("long")).alias("copies"))
