"""Near-duplicate documents by min-max hashing.

Every permutation of the shingles gives two signature values, the smallest and the largest, so a
signature takes half the hash evaluations of plain MinHash.  Bands of values propose pairs of
similar documents; a pair becomes a link only if the full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.key_filter import key_filter, may_hold
from tillpoint.llm.words import SPACED_WORDS_FOLDED, hashed_words, mixed, shingle_sets, text_slices
from tillpoint.operators.components import connected_components
from tillpoint.sources.tables import shuffle_files_removed


#: Holders of shingles are counted in this many slots (a power of two), and sets with a common shingle meet in parts of so many.
_SLOT_BITS, _MEETING = 20, 4096


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _SLOT_BITS)


def _set_id(shingles: np.ndarray) -> int:
    both = np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + np.sum(shingles, keepdims=True)
    return int(mixed(both).view(np.int64)[0])


def signatures(docs: DataFrame, width: int, permutations: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands`` per document.

    ``set_id`` is a hash of the shingle set, null for an empty one.  ``bands`` holds the keys of
    ``2 * permutations / rows`` bands, half of minima and half of maxima.
    """
    rng = np.random.default_rng(7)
    masks = rng.integers(0, 1 << 64, permutations, np.uint64)
    factors = rng.integers(0, 1 << 64, permutations, np.uint64) | np.uint64(1)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                sets = shingle_sets(hashed_words(data, offsets, SPACED_WORDS_FOLDED), part.num_rows, width)
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                bands = [None] * len(sets)
                if len(filled):
                    shingles = np.concatenate(sets)
                    at = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
                    ends = np.empty((2 * permutations, len(filled)), np.uint64)
                    for p in range(permutations):
                        order = (shingles ^ masks[p]) * factors[p]
                        ends[p] = np.minimum.reduceat(order, at)
                        ends[permutations + p] = np.maximum.reduceat(order, at)
                    keys = np.arange(2 * permutations // rows, dtype=np.uint64)[:, None]
                    for r in range(rows):
                        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + ends[r::rows])
                    for d, own in zip(filled, np.ascontiguousarray(keys.T).view(np.int64)):
                        bands[d] = own
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        of_batches, "doc_id long, n_shingles long, set_id long, bands array<long>")


def _wanted_sets(docs: DataFrame, width: int, wanted: np.ndarray, shape: Callable, schema: str) -> DataFrame:
    """``shape`` of the set ids and shingle sets of documents whose ``doc_id`` hash may be in the filter ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = may_hold(shared.value, batch.column("key").to_numpy().view(np.uint64))
            for part, data, offsets in text_slices(batch.filter(pa.array(chosen)), "text"):
                sets = [s for s in shingle_sets(hashed_words(data, offsets, SPACED_WORDS_FOLDED),
                                                part.num_rows, width) if len(s)]
                if sets:
                    yield shape([_set_id(s) for s in sets], [s.view(np.int64) for s in sets])

    return docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(of_batches, schema)


def full_sets(docs: DataFrame, width: int, wanted: np.ndarray) -> DataFrame:
    """``set_id, shingles`` of the wanted documents."""
    return _wanted_sets(docs, width, wanted, lambda ids, sets: pa.record_batch({
        "set_id": pa.array(ids, pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64()))}),
        "set_id long, shingles array<long>")


def slot_holders(docs: DataFrame, width: int, wanted: np.ndarray) -> np.ndarray:
    """How often the wanted documents hold shingles of each of ``2 ** _SLOT_BITS`` slots, however many shingles there are."""

    def added_up(_: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        slots, n = np.unique(_slots(mixed(np.concatenate(sets).view(np.uint64))), return_counts=True)
        return pa.record_batch({"slot": pa.array(slots.view(np.int64)), "n": pa.array(n, pa.int64())})

    found = (_wanted_sets(docs, width, wanted, added_up, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    holders = np.zeros(1 << _SLOT_BITS, np.int64)
    holders[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return holders


def rarest_shingles(docs: DataFrame, width: int, percent: int, wanted: np.ndarray) -> DataFrame:
    """``set_id, parity, rarest`` of the wanted documents.

    All sets order their shingles alike, by the holders of the shingle's slot.  ``rarest`` has the first ones, with the
    number ``left`` from there on, until too few are left for a similar set to share no earlier one.  Those
    that no other set holds are left out.  ``parity`` tells for 1024 classes of shingles whether the set holds an
    odd number of them, so two sets differ in at least as many shingles as they do in these bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(slot_holders(docs, width, wanted))

    def of_sets(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        parities, rarest = [], []
        for shingles in sets:
            hashes = mixed(shingles.view(np.uint64))
            odd = np.bincount((hashes & np.uint64(1023)).view(np.int64), minlength=1024) & 1
            parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            holders = shared.value[_slots(hashes)]
            order = np.lexsort((shingles, holders))
            left = len(order) - np.arange(len(order))
            early = (100 * left >= percent * len(order)) & (holders[order] > 1)
            rarest.append([{"shingle": s, "left": n, "holders": h} for s, n, h in zip(
                shingles[order][early].tolist(), left[early].tolist(), holders[order][early].tolist())])
        item = pa.struct([("shingle", pa.int64()), ("left", pa.int64()), ("holders", pa.int64())])
        return pa.record_batch({"set_id": pa.array(ids, pa.int64()), "parity": pa.array(parities, pa.list_(pa.int64())),
                                "rarest": pa.array(rarest, pa.list_(item))})

    return _wanted_sets(docs, width, wanted, of_sets, "set_id long, parity array<long>, "
                        "rarest array<struct<shingle: long, left: long, holders: long>>")


def band_members(sets: DataFrame) -> DataFrame:
    """``band, set_id, n_shingles, members`` of every band that sets share; ``members`` is their number."""
    keys = sets.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    return keys.join(shared, "band").checkpoint()


def candidate_pairs(members: DataFrame, percent: int, hubs: int) -> DataFrame:
    """Pairs ``a, b`` of sets that share a band and whose sizes allow the similarity.

    The members of a band are compared with its ``hubs``, the members that share bands with most
    others.  Up to ``hubs + 1`` members, that is every pair.  In a larger group of variants of one text
    the hubs are the variants nearest to all others, so the pairs stay in proportion to the members.
    ``pairs_between_groups`` finds all that the hubs do not show.
    """
    reach = members.groupBy("set_id").agg(F.sum("members").alias("reach"))
    by_reach = Window.partitionBy("band").orderBy(F.desc("reach"), "set_id")
    hub = (members.join(reach, "set_id").withColumn("place", F.row_number().over(by_reach))
           .filter(F.col("place") <= hubs)
           .select("band", F.col("set_id").alias("hub"), F.col("n_shingles").alias("hub_size")))
    fits = 100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")
    return (members.join(hub, "band").filter((F.col("set_id") != F.col("hub")) & fits)
            .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())


def sets_between_groups(docs: DataFrame, sets: DataFrame, members: DataFrame, groups: DataFrame, width: int,
                        percent: int, hubs: int) -> DataFrame | None:
    """The sets that may be similar to one in another of the ``groups`` though no hub has shown it, None without any.

    ``groups`` has the ``node, root`` of the links so far.  These are the members of bands of more than ``hubs + 1`` with
    several groups.  Of two members in different groups, one at least is ``outside`` the band's largest group.
    Returns ``set_id, n_shingles, outside`` with the columns of :func:`rarest_shingles`.
    """
    grouped = (members.filter(F.col("members") > hubs + 1)
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    largest = (grouped.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"))
               .filter("groups > 1"))
    open_sets = (grouped.join(largest, "band").groupBy("set_id", "n_shingles")
                 .agg(F.max(F.col("root") != F.col("largest")).alias("outside")).checkpoint())
    if open_sets.isEmpty():
        return None
    rarest = rarest_shingles(docs, width, percent, _documents_of(sets, open_sets))
    return rarest.join(open_sets, "set_id").dropDuplicates(["set_id"]).checkpoint()


def pairs_between_groups(open_sets: DataFrame, groups: DataFrame, percent: int, one_each: bool = False) -> DataFrame:
    """All pairs ``a, b`` of ``open_sets`` in different ``groups`` that may be similar, one of them being outside.

    Two similar sets have one of their rarest shingles in common and differ in few parity bits.  ``one_each`` gives
    only one pair for each set outside, with the smallest id that it may be similar to.  These few pairs join most
    groups, which leaves little to compare when all pairs are asked for.
    """
    held = (open_sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("set_id", F.coalesce("root", "set_id").alias("root"), "n_shingles", "outside", "parity", F.inline("rarest"))
            .withColumn("parts", F.expr(f"holders div {_MEETING} + 1")))
    own = held.filter("outside").select(
        "shingle", F.expr("pmod(set_id, parts)").alias("part"), F.col("set_id").alias("own"), F.col("root").alias("own_root"),
        F.col("n_shingles").alias("own_size"), F.col("left").alias("own_left"), F.col("parity").alias("own_parity"))
    others = held.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    # Two similar sets of n and m shingles share at least percent * (n + m) / (100 + percent) of them.
    both = F.col("n_shingles") + F.col("own_size")
    differing = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("own_parity")[i])) for i in range(16))
    similar = (((100 + percent) * F.least("left", "own_left") >= percent * both)
               & ((100 + percent) * differing <= (100 - percent) * both))
    pairs = own.join(others, ["shingle", "part"]).filter((F.col("root") != F.col("own_root")) & similar)
    if one_each:
        pairs = pairs.groupBy("own").agg(F.min("set_id").alias("set_id"))
    return (pairs.select(F.least("set_id", "own").alias("a"), F.greatest("set_id", "own").alias("b")).distinct())


def _documents_of(sets: DataFrame, wanted: DataFrame) -> np.ndarray:
    """A filter of the documents from which the ``wanted`` sets are read, one for each."""
    return key_filter(sets.join(wanted, "set_id", "left_semi").select(F.xxhash64("first_doc").alias("key")), "key")


def sets_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set_id, shingles`` of the ``wanted`` sets, each read from one document."""
    found = full_sets(docs, width, _documents_of(sets, wanted))
    return found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def similar_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    full = sets_of(docs, sets, wanted, width)
    both = (pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, permutations: int = 70,
                    rows: int = 5, hubs: int = 4) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs without ASCII white space, A-Z lower-cased; a set holds the distinct shingles of
    ``width`` words, or the whole text as one shingle if it is shorter.  Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links
    lead to) and ``kept`` (whether the document is that one).

    Exact copies are first merged into one set, so a text copied millions of times costs one row in
    all later steps.  A null, empty or blank text has no shingles and stands alone.  Rows that repeat
    a ``doc_id`` count as one document.  A null ``doc_id`` is never the smallest while there is another;
    such a row is kept only if it stands alone or all ids of its group are null.  Other columns are ignored.
    """
    features = signatures(docs, width, permutations, rows).checkpoint()
    sets = (features.filter("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"),
                 F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    with shuffle_files_removed(docs.sparkSession):
        members = band_members(sets)
        pairs = candidate_pairs(members, percent, hubs).checkpoint()
        groups = connected_components(similar_pairs(docs, sets, pairs, width, percent))
        open_sets = sets_between_groups(docs, sets, members, groups, width, percent, hubs)
        one_each = True
        while open_sets:
            pairs = pairs_between_groups(open_sets, groups, percent, one_each).checkpoint()
            if pairs.isEmpty():
                break
            links = similar_pairs(docs, sets, pairs, width, percent).checkpoint()
            found = links.count()
            if found:
                groups = connected_components(groups.toDF("a", "b").union(links))
            if not one_each:
                break
            one_each = 2 * found > pairs.count()  # while most pairs join groups, few groups are soon left
    grouped = sets.select("set_id", "first_doc", "copies").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = (grouped.filter("root is not null").groupBy("root")
                .agg(F.min("first_doc").alias("smallest")))
    merged = (grouped.filter("copies > 1 or root is not null").join(smallest, "root", "left")
              .select("set_id", F.coalesce("smallest", "first_doc").alias("smallest"), F.lit(True).alias("merged")))
    component = F.when(F.col("merged"), F.col("smallest")).otherwise(F.col("doc_id"))
    return (features.select("doc_id", "n_shingles", "set_id").join(merged, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
