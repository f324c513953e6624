"""Groups of near-duplicate texts: a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets is high enough.
With shingles in one common order, rarest first, linked texts share one among the
first few, the prefix. Work falls in three steps:

1. Sets that cannot have a partner leave: too few of their shingles occur elsewhere.
   A first, cheap look takes only shingles with a small hash.
2. Sets with the same prefix and size form a group. Groups meet where a prefix
   shingle is shared; each first meets the most typical group there only, which
   usually ties a whole family of copies together.
3. Groups expand to their sets, and the exact similarity decides. Sets that share
   a prefix shingle but are not yet in one component then meet each other.

So no link between components is lost, yet a family of n copies costs about n
comparisons. Equal sets are one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.llm.components import components
from trigon.llm.frames import compressed, documents, packed, plain, stored, text_key
from trigon.llm.words import hash_words, shingle_sets, text_blocks

SHINGLE_WORDS = 4
PERCENT = 85

SMALL_HASHES = 3 / 16
"""Share of all shingles that the first look takes; it must exceed the share that linked sets may differ in."""


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(column):
        yield from shingle_sets(*hash_words(data, offsets, fold_case=True), size)


def _set_rows(size: int, percent: int, share: float):
    """Key and size of each row's shingle set, its small hashes, and how many of them must occur elsewhere."""
    limit = np.uint64(int(share * 2**64))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, sizes, small, needed = [], [], [], []
            for shingles in _sets(batch["text"], size):
                key = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64).item() if len(shingles) else None
                few = shingles[: np.searchsorted(shingles, limit)]
                may_differ = len(shingles) * (100 - percent) // 100
                keys.append(key)
                sizes.append(len(shingles))
                needed.append(len(few) - may_differ)
                # Copies that one task meets again need not be looked up again.
                small.append(None if key in seen or key is None else few.view(np.int64))
                seen.add(key)
            columns = [batch["doc_id"], batch["text_key"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array(needed, pa.int32()), pa.array(small, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "set_key", "size", "needed", "small"])

    return rows


PARITY_WORDS = 8
_PARITIES = [f"parity_{i}" for i in range(PARITY_WORDS)]


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles: whether the set holds an odd number of them, as eight 64-bit words.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _shingled(possible: DataFrame, size: int) -> DataFrame:
    """``set_key``, ``shingles`` and parities of the sets in ``possible``.

    Shingles take far more room than the compressed texts, so they are made anew wherever they are needed.
    """
    names = ["set_key", "shingles", *_PARITIES]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(plain(batch["text"]), size))
            odd = np.array([parities(s) for s in sets], np.int64).reshape(-1, PARITY_WORDS)
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["set_key"], shingles, *map(pa.array, odd.T.copy())], names)

    schema = ", ".join(["set_key long, shingles array<long>", *(f"{name} long" for name in _PARITIES)])
    return possible.select("set_key", "text").mapInArrow(rows, schema)


def _repeated(shingles: DataFrame) -> DataFrame:
    """The rows whose shingle occurs more than once, with the number ``n`` of its rows."""
    return shingles.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")


def _possible(docs: DataFrame, hashed: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_key`` and compressed ``text`` of the different sets that pass the first look."""
    # Sets that need no shingle elsewhere may still be the only partner of one that does, so they count too.
    small = hashed.select("set_key", F.explode("small").alias("shingle"))
    elsewhere = _repeated(small).groupBy("set_key").agg(F.count_distinct("shingle").alias("found"))
    row = F.xxhash64(F.col("doc_id").cast("long"), "text_key").alias("row")
    first = sets.where("size > 0").groupBy("set_key").agg(F.min(row).alias("row"), F.first("needed").alias("needed"))
    chosen = first.join(elsewhere, "set_key", "left").where("needed <= 0 OR found >= needed").select("set_key", "row")
    texts = compressed(docs.select("doc_id", text_key().alias("text_key"), "text").select(row, "text"))
    # Equal rows are already in one place, as the join has brought them there.
    return texts.join(chosen, "row").dropDuplicates(["row", "set_key"]).select("set_key", "text")


def _grouped(possible: DataFrame, size: int, percent: int) -> DataFrame:
    """Sets that may have a partner: ``group``, ``size``, ``alone`` (shingles found nowhere else) and ``prefix``.

    A prefix has one shingle more than a linked set may lack. Shingles found
    nowhere else come first in the order but join nothing, so they only shorten it.
    """
    shingles = _shingled(possible, size).select("set_key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    known = (
        _repeated(shingles)
        .groupBy("set_key", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("known"))
        .withColumn("alone", F.col("size") - F.size("known"))
        .withColumn("length", F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - F.col("alone"))
        .where("length > 0")
    )
    prefix = F.expr("transform(slice(known, 1, length), x -> x.shingle)")
    # Smaller numbers go to groups with fewer shingles of their own: the most typical ones.
    typical = F.shiftleft(F.floor(F.col("alone") * 1000 / F.col("size")).cast("long"), 53)
    group = typical.bitwiseOR(F.xxhash64("size", "prefix").bitwiseAND(F.lit((1 << 53) - 1)))
    return known.select("set_key", "size", "alone", prefix.alias("prefix")).withColumn("group", group)


def _meeting_places(percent: int) -> list[Column]:
    """Where sets meet: a prefix shingle and a range of sizes. Ranges overlap, so sizes that can link share one."""
    band = F.floor(F.log("size") / (1.001 * math.log(100 / percent))).cast("int")
    return [F.explode("prefix").alias("shingle"), F.array(band, band + 1).alias("bands")]


def _can_link(percent: int) -> Column:
    """Whether sizes and lonely shingles of two sets leave room for a link.

    Linked sets differ in at most (1 - t) / (1 + t) of their joint size, and all
    lonely shingles are such differences.
    """
    joint, differ = F.col("size") + F.col("other_size"), F.col("alone") + F.col("other_alone")
    ratio = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    return ratio & (differ * (100 + percent) <= joint * (100 - percent))


def _parities_allow(percent: int) -> Column:
    """Whether the parities of two sets leave room for a link; see ``_can_link``."""
    differ = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in _PARITIES)
    return differ * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def _verified(pairs: DataFrame, possible: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""

    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        different = column.dictionary_encode()
        sets = list(_sets(plain(different.dictionary), size))
        return (sets[i] for i in different.indices.to_pylist())

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(sets_of(batch["left"]), sets_of(batch["right"]), strict=True):
                both = np.sort(np.concatenate((one, two)))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    right = pairs.join(possible.select(F.col("set_key").alias("b"), F.col("text").alias("right")), "b")
    both = right.join(possible.select(F.col("set_key").alias("a"), F.col("text").alias("left")), "a")
    return both.select("a", "b", "left", "right").mapInArrow(rows, "a long, b long")


def similar_sets(possible: DataFrame, size: int, percent: int) -> DataFrame:
    """``key`` and ``label`` of every set that links with another; equal labels mean one component."""
    sets = stored(_grouped(possible, size, percent), "prefixes")
    groups = sets.groupBy("group").agg(*[F.min(c).alias(c) for c in ("set_key", "size", "alone")], F.first("prefix").alias("prefix"))
    places = groups.select("group", "size", "alone", *_meeting_places(percent)).withColumn("band", F.explode("bands")).drop("bands")
    typical = places.groupBy("shingle", "band").agg(F.min("group").alias("typical"), F.max("group").alias("last")).where("typical < last")
    meetings = places.join(typical, ["shingle", "band"]).where("group <> typical").select("typical", "group").distinct()
    leaders = groups.select(F.col("group").alias("typical"), F.col("set_key").alias("a"), F.col("size").alias("other_size"), F.col("alone").alias("other_alone"))
    own = groups.select("group", F.col("group").alias("typical"))
    expanded = meetings.select("group", "typical").union(own).join(leaders, "typical").join(sets, "group")
    first = expanded.where(_can_link(percent) & (F.col("a") != F.col("set_key"))).select("a", F.col("set_key").alias("b"))
    links = stored(_verified(first.distinct(), possible, size, percent), "links")
    labels = components(links)

    members = sets.join(labels, F.col("set_key") == F.col("key"), "left").withColumn("label", F.coalesce("label", "set_key"))
    apart = members.select("set_key", "size", "alone", "label", *_meeting_places(percent)).withColumn("band", F.explode("bands")).drop("bands")
    apart = stored(apart, "meetings")
    mixed = apart.groupBy("shingle", "band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_places = apart.join(mixed.select("shingle", "band"), ["shingle", "band"]).join(_shingled(possible, size).select("set_key", *_PARITIES), "set_key")
    open_places = stored(open_places, "meetings")
    known = ["set_key", "size", "alone", "label", *_PARITIES]
    others = open_places.select("shingle", "band", *[F.col(c).alias(f"other_{c}") for c in known])
    close = _can_link(percent) & _parities_allow(percent)
    rest = open_places.join(others, ["shingle", "band"]).where((F.col("label") < F.col("other_label")) & close)
    rest = rest.select(F.col("set_key").alias("a"), F.col("other_set_key").alias("b")).distinct()
    # Often few pairs are left. Once stored, Spark knows that and need not move all texts for them.
    more = stored(_verified(stored(rest, "pairs"), possible, size, percent), "links")
    return labels if more.isEmpty() else components(links.union(more))


def _labelled(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``size`` and ``label`` of every row; equal labels mean one component, null a text without words."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    schema = "doc_id long, text_key long, set_key long, size long, needed int, small array<long>"
    # The small hashes are cheap to make again and large to keep, so they are not stored.
    hashed = rows.mapInArrow(_set_rows(size, percent, max(SMALL_HASHES, 1.25 * (1 - percent / 100))), schema)
    sets = stored(hashed.drop("small"), "sets")
    labels = similar_sets(stored(_possible(docs, hashed, sets), "possible"), size, percent)
    marked = sets.select("doc_id", "text_key", "size", "set_key").join(labels, F.col("set_key") == F.col("key"), "left")
    return marked.select("doc_id", "text_key", "size", F.coalesce("label", "set_key").alias("label"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` of every row.

    A set holds the distinct ``size``-word shingles of a text with A-Z folded;
    a shorter text is one shingle. Texts link when 100 * intersection >=
    ``percent`` * union. ``component_id`` is the smallest ``doc_id`` reachable;
    a text without words reaches only itself.
    """
    marked = _labelled(docs, size, percent)
    smallest = marked.where("label IS NOT NULL").groupBy(F.col("label").alias("of")).agg(F.min("doc_id").alias("smallest"))
    joined = marked.join(smallest, F.col("label") == F.col("of"), "left")
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return joined.select("doc_id", "text_key", F.col("size").alias("n_shingles"), component.alias("component_id"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(documents(spark, folder)).drop("text_key")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate component, all columns kept.

    The one with the smallest ``doc_id`` stays, whatever other components share
    that id. Texts without words have no duplicates; all of them stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    keep = _labelled(docs, size, percent).where("label IS NOT NULL").groupBy("label").agg(first)
    keep = keep.select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    rows = packed(docs).withColumn("own_key", text_key("doc.text"))
    kept = rows.join(keep, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")))
    without_words = packed(docs).where(~F.coalesce("doc.text", F.lit("")).rlike(r"[^ \t\n\x0B\f\r]"))
    both = kept.dropDuplicates(["id", "key"]).select("doc").union(without_words)
    return both.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
