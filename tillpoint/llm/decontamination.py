"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item is much shorter than a document that quotes it, so their plain MinHash signatures hardly ever
agree.  Containment is searched from the item's side instead: its signature is its ``k`` smallest shingle
hashes, and a document is a candidate if it holds one of them.  Items are partitioned by size, and ``k`` grows
with the size so that a document with the required share of an item must hold a signature value: of
``n`` shingles it may miss ``(1 - share) * n``, and ``k`` is one more.  Candidates are then verified on all
shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.small_joins import join_small

#: Upper bounds of the size partitions double from this number of shingles.
_SMALLEST_PARTITION = 8


def with_words(rows: DataFrame, keys: list[str | Column]) -> DataFrame:
    """``keys`` and ``words``, the text's runs without ASCII white space, A-Z lower-cased."""
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rows.select(*keys, F.split(F.trim(F.regexp_replace(folded, "[ \\t-\\r]+", " ")), " ").alias("words"))


def exploded_shingles(rows: DataFrame, keys: list[str | Column], width: int) -> DataFrame:
    """``keys`` and ``shingle``, one row per run of ``width`` words."""
    words = with_words(rows, keys)
    placed = words.select("*", F.posexplode("words").alias("place", "word"))
    run = [F.get("words", F.col("place") + i) for i in range(width)]
    return (placed.filter(F.col("place") <= F.size("words") - width)
            .select(*[c for c in words.columns if c != "words"], F.xxhash64(*run).alias("shingle")))


def find_contained(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80,
                   most_rows: int = 200_000) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment`` where a document holds ``percent`` of an item's shingles.

    A shingle is ``width`` words.  An item of fewer words is one shingle of all its words, so a document holds it whole
    or not at all; each such length takes a search of its own.  Null and blank items are held by nothing, null and
    blank documents hold nothing.  Repeated documents are reported once per id, and so are repeated items of
    one length.  Other columns are ignored.  The items' hashes are sent to all tasks if they are at most
    ``most_rows`` rows, else joined by a shuffle.
    """
    items = with_words(items, ["item_id", "text"]).withColumn("width", F.least(F.size("words"), F.lit(width)))
    items = items.filter("text is not null and words[0] <> ''").select("item_id", "text", "width").checkpoint()
    widths = sorted(row["width"] for row in items.select("width").distinct().collect())
    found = [_find_contained(docs, items.filter(F.col("width") == w), w, percent, most_rows) for w in widths or [width]]
    return reduce(DataFrame.union, found)


def _find_contained(docs: DataFrame, items: DataFrame, width: int, percent: int, most_rows: int) -> DataFrame:
    shingles = exploded_shingles(items, ["item_id"], width).distinct().checkpoint()
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.sort_array(F.collect_set("shingle")).alias("all"))
    partition = F.greatest(F.lit(_SMALLEST_PARTITION), F.pow(2, F.ceil(F.log2("n_shingles"))))
    length = (F.floor(partition * (100 - percent) / 100) + 1).cast("int")
    signatures = sizes.select("item_id", F.explode(F.slice("all", F.lit(1), length)).alias("shingle")).checkpoint()
    found = join_small(exploded_shingles(docs, ["doc_id"], width), signatures.select("shingle").distinct(), "shingle",
                       "left_semi", most_rows)
    candidates = found.distinct().join(signatures, "shingle").select("doc_id", "item_id").distinct().checkpoint()
    ids = candidates.select("doc_id").distinct()
    suspects = join_small(docs.select("doc_id", "text"), ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    held = join_small(exploded_shingles(suspects, ["doc_id"], width), shingles.select("shingle").distinct(), "shingle",
                      "left_semi", most_rows).distinct()
    c, h, s = candidates.alias("c"), held.alias("h"), shingles.alias("s")
    shared = (h.join(s, "shingle")
              .join(c, F.col("h.doc_id").eqNullSafe(F.col("c.doc_id")) & F.col("s.item_id").eqNullSafe(F.col("c.item_id")))
              .groupBy("h.doc_id", "s.item_id").agg(F.count("*").alias("n_shared")))
    n = sizes.select("item_id", "n_shingles").alias("n")
    return (shared.alias("h").join(n, F.col("h.item_id").eqNullSafe(F.col("n.item_id")))
            .filter(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
            .select("doc_id", "h.item_id", "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
