"""Remove lines that many sites share.

For every distinct line a HyperLogLog sketch counts the sites it occurs on.  Sketches are built next to the
data and merged, so a line that occurs in a third of all documents costs a few bytes per task.  The sketch
decides clear cases; lines near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: 256 of them give a standard error of 6.5 %.
_SKETCH_SIZE = 8
#: Estimates within this share of the threshold, over four standard errors, are counted exactly.
_NEAR = 0.3


def line_key(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(docs: DataFrame, site: str, least_sites: int) -> DataFrame:
    """``line, first_doc`` of the lines on ``least_sites`` distinct sites or more."""
    lines = (docs.select("doc_id", F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("text"))
             .select("doc_id", "site", line_key(F.col("text")).alias("line")).filter("line is not null"))
    # A line on that many sites occurs at least as often; most lines occur once and need no sketch.
    frequent = (lines.groupBy("line").agg(F.count("site").alias("times"), F.min("doc_id").alias("first_doc"))
                .filter(F.col("times") >= least_sites).checkpoint())
    occurrences = lines.join(frequent.select("line"), "line", "left_semi").groupBy("line", "site").count().checkpoint()
    spread = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_SIZE)).alias("sites"))
    clear = spread.filter(F.col("sites") > least_sites * (1 + _NEAR)).select("line")
    near = spread.filter(F.col("sites").between(least_sites * (1 - _NEAR), least_sites * (1 + _NEAR))).select("line")
    exact = (occurrences.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
             .filter(F.col("sites") >= least_sites).select("line"))
    return clear.union(exact).join(frequent.select("line", "first_doc"), "line")


def remove_widespread_lines(docs: DataFrame, site: str, least_sites: int = 5) -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every document without the lines that ``least_sites`` sites share.

    Lines are compared without white space at their ends; blank lines always stay.  A shared line stays in
    the document with the smallest ``doc_id`` that has it, so that no text vanishes from the corpus.  ``site``
    names the column of sites; a null site counts for no line.  Null text stays null with 0 lines.
    Rows that repeat a ``doc_id`` lose the same lines.  Other columns are ignored.
    """
    spread = widespread_lines(docs, site, least_sites).checkpoint()
    lines = (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
             .select("doc_id", line_key(F.col("text")).alias("line")))
    surplus = (lines.join(spread, "line").filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
               .groupBy("doc_id").agg(F.collect_set("line").alias("surplus")))
    d, s = docs.select("doc_id", "text").alias("d"), surplus.alias("s")
    both = d.join(s, F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left").select("d.*", "surplus")
    old = F.split("text", "\n")
    kept = F.when(F.col("surplus").isNull(), old).otherwise(
        F.filter(old, lambda line: ~F.coalesce(F.array_contains("surplus", line_key(line)), F.lit(False))))
    sizes = both.select("doc_id", F.coalesce(F.size(old), F.lit(0)).alias("n_lines"), kept.alias("kept"))
    return sizes.select("doc_id", F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                        F.greatest(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
                        F.array_join("kept", "\n").alias("text"))
