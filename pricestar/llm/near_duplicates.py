"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Every document gets the set of its five-word shingles and, as its sketch, the smallest hashes of that set.
   Documents with equal sets count as one from here on.
2. Inverted lists over sketch values give overlaps. Similar documents share many values, so each document is
   listed only under its rarest ones, as many as leave it no way to miss a partner. A passage that
   many documents quote is thus no reason to compare them.
3. Documents that meet in a list form families. Within a family, pairs that the union of their sketches shows to be
   too different are left out, and links of the others are confirmed on the full sets.
4. Connected links are groups; each document gets the smallest id of its group.

No step needs all pairs of a group, a whole group in one task, or anything of corpus size on the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricestar.llm.joins import side
from pricestar.llm.textbatch import Words, ngrams, slices
from pricestar.operators.components import smallest_reachable
from pricestar.session import checkpointed

#: Words in a shingle.
SHINGLE = 5

#: Least share of common shingles, in percent.
PERCENT = 75

#: Hashes in a sketch. Of the 64 smallest of two similar sets together, 48 are common on average; that fewer
#: than LEAST_COMMON are has a chance of about one in a hundred million.
SKETCH = 64
LEAST_COMMON = 27

#: Shingles that one task compares at once.
CELL_SHINGLES = 500_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none if it has no word, one if it has fewer than five."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        yield np.unique(ngrams(hashes[start:end], SHINGLE))


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of every row; set_id is null for an empty set."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sketched, f"doc_id {kind}, n_shingles long, set_id binary, sketch array<long>")


def rare_values(sets: DataFrame) -> DataFrame:
    """(doc_id, value, shared): the sketch values under which a document must be listed to meet all its partners.

    Two sketches with c values in common still share one if each leaves out its c - 1 most frequent values.
    """
    values = sets.select("doc_id", F.explode("sketch").alias("value"))
    frequency = values.groupBy("value").count().where("count > 1")
    common = F.when(F.col("n_shingles") <= SKETCH * PERCENT // 100, F.ceil(F.col("n_shingles") * PERCENT / 100)).otherwise(LEAST_COMMON)
    shared = values.join(frequency, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"))
    ranked = shared.join(sets.select("doc_id", common.alias("common")), "doc_id")
    # Values of no other document are the rarest of all; what remains of the allowance goes to the rarest shared ones.
    listed = ranked.withColumn("listed", F.size("shared") - F.col("common") + 1).where("listed > 0")
    return listed.select("doc_id", F.explode(F.slice("shared", F.lit(1), F.col("listed").cast("int"))).alias("entry"), F.size("shared").alias("shared")).select(
        "doc_id", "entry.value", "shared")


def families(listed: DataFrame) -> DataFrame:
    """(doc_id, family): documents that meet in the lists of sketch values, directly or through others."""
    first = listed.groupBy("value").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = listed.join(first, "value").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    return smallest_reachable(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def alike(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether the sets of full sketches can be similar to another one: of the smallest hashes of both together, enough are in both."""
    union = np.sort(np.concatenate([sketches, np.broadcast_to(sketch, sketches.shape)], axis=1), axis=1)
    again = union[:, 1:] == union[:, :-1]
    # The hashes up to a common one without their repeats.
    rank = np.arange(2, union.shape[1] + 1) - np.cumsum(again, axis=1)
    return (again & (rank <= SKETCH)).sum(axis=1) >= LEAST_COMMON


def similar(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs with enough common shingles do; pairs already joined are skipped."""
    size = np.array([len(s) for s in sets])
    _, element, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.concatenate([[0], np.cumsum(size)])
    group = np.arange(len(sets))
    members = {k: [k] for k in range(len(sets))}
    lists: dict[int, list[int]] = {}
    marked = np.zeros(len(frequency), bool)
    # Numbers of elements are in the order of their hashes; sets with fewer are filled up with numbers of their own.
    places = ends[:-1, None] + np.arange(SKETCH)
    sketch = np.where(np.arange(SKETCH) < size[:, None], element[np.minimum(places, len(element) - 1)], len(frequency) + places)
    links = []
    for k in np.argsort(size, kind="stable").tolist():
        own = element[ends[k] : ends[k + 1]]
        rarest = own[np.lexsort((own, frequency[own]))][: size[k] - math.ceil(size[k] * PERCENT / 100) + 1]
        rarest = rarest[frequency[rarest] > 1].tolist()
        met = np.array(sorted(set().union(*(lists.get(e, ()) for e in rarest))), np.int64)
        for e in rarest:
            lists.setdefault(e, []).append(k)
        met = met[(100 * size[met] >= PERCENT * size[k])]
        met = met[(size[met] < SKETCH) | alike(sketch[met], sketch[k])]
        if not len(met):
            continue
        marked[own] = True
        length = size[met]
        starts = np.cumsum(length) - length
        common = np.add.reduceat(marked[element[np.arange(length.sum()) + np.repeat(ends[met] - starts, length)]].astype(np.int64), starts)
        marked[own] = False
        for other in met[100 * common >= PERCENT * (size[k] + length - common)].tolist():
            if group[other] != group[k]:
                links.append((k, other))
                small, large = sorted((group[other], group[k]), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members.pop(small)
    return links


def confirmed_links(cells: DataFrame) -> DataFrame:
    """(src, dst) of similar documents within each cell of rows (cell, doc_id, shingles)."""

    def linked(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").combine_chunks()
        sets = [s.values.to_numpy().view(np.uint64) for s in table.column("shingles").combine_chunks()]
        links = np.array(similar(sets), np.int64).reshape(-1, 2)
        return pa.table({"src": ids.take(pa.array(links[:, 0])), "dst": ids.take(pa.array(links[:, 1]))})

    kind = cells.schema["doc_id"].dataType.simpleString()
    return cells.groupBy("cell").applyInArrow(linked, f"src {kind}, dst {kind}")


def links(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst) links that connect all similar documents of `sets`, which has one row per distinct set."""
    listed = checkpointed(rare_values(sets))
    members = families(listed).join(listed.groupBy("doc_id").agg(F.first("shared").alias("shared")), "doc_id").join(sets.select("doc_id", "n_shingles"), "doc_id")
    members = checkpointed(members)
    weight = members.groupBy("family").agg(F.sum("n_shingles").alias("weight"), F.max_by("doc_id", F.struct("shared", "doc_id")).alias("typical"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // CELL_SHINGLES
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(1) + F.floor(F.col("weight") / CELL_SHINGLES))
    # Small families share cells; a large one is dealt over several, each of which also gets its most typical document.
    placed = checkpointed(members.join(weight, "family").select("doc_id", "family", "weight", "typical", F.when(
        F.col("weight") < CELL_SHINGLES, F.struct(F.lit(None).cast(members.schema["family"].dataType).alias("family"), F.pmod(F.xxhash64("family"), F.lit(buckets)).alias("part"), F.lit(0).cast("long").alias("guests")),
    ).otherwise(F.struct("family", cell.alias("part"), F.lit(0).cast("long").alias("guests"))).alias("cell")))

    def sets_of(cells: DataFrame) -> DataFrame:
        return _with_shingles(documents.select("doc_id", "text").join(cells, "doc_id"))

    # Full sets are made anew where they are needed: they take more room than the texts.
    texts = sets_of(side(placed.select("doc_id", "cell")))
    split = placed.where(F.col("weight") >= CELL_SHINGLES)
    if split.isEmpty():
        return confirmed_links(texts)
    parts = side(split.select("family", "cell").distinct())
    typical = side(split.where("doc_id = typical").select("doc_id", "family", F.col("cell").alias("own")))
    typical = sets_of(typical).join(parts, "family").where("cell <> own").select("doc_id", "cell", "shingles")
    near = checkpointed(confirmed_links(texts.unionByName(typical)))
    # Documents that aren't linked with the typical one yet meet all others of their family, as guests in every cell.
    group = smallest_reachable(near)
    group = split.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    core = group.where("doc_id = typical").select("family", F.col("component").alias("core"))
    guests = group.join(core, "family").where("component <> core").select("doc_id", "family", F.col("cell").alias("own"))
    guests = guests.join(sets.select("doc_id", "n_shingles"), "doc_id")
    lots = guests.groupBy("family").agg((F.lit(1) + F.floor(F.sum("n_shingles") / CELL_SHINGLES)).alias("lots"))
    guests = side(guests.join(lots, "family").select("doc_id", "family", "own", (1 + F.pmod(F.xxhash64("doc_id"), F.col("lots"))).alias("lot")))
    rooms = side(parts.join(lots, "family").select("family", "cell", F.explode(F.sequence(F.lit(1).cast("long"), "lots")).alias("lot")))
    room = F.struct("cell.family", "cell.part", F.col("lot").alias("guests")).alias("cell")
    hosts = sets_of(side(placed.select("doc_id", "cell").join(rooms.select("cell").distinct(), "cell"))).join(rooms, "cell").select("doc_id", room, "shingles")
    visitors = sets_of(guests).join(rooms, ["family", "lot"]).where("cell <> own").select("doc_id", room, "shingles")
    return near.unionByName(confirmed_links(hosts.unionByName(visitors)))


def _with_shingles(documents: DataFrame) -> DataFrame:
    """Replaces `text` by `shingles`, its full set."""
    others = [f for f in documents.schema if f.name != "text"]

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), sets], [*(f.name for f in others), "shingles"])

    return documents.mapInArrow(replaced, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "shingles array<long>"]))


def groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group of near duplicates and whether it is its first.

    Texts that are null or have no word are groups of their own. Ids must be distinct.
    """
    described = checkpointed(sketches(documents))
    known = described.where("set_id IS NOT NULL")
    sets = checkpointed(known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    joined = smallest_reachable(links(documents, sets.drop("set_id"))).withColumnRenamed("node", "doc_id")
    component = sets.select("set_id", "doc_id").join(joined, "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return described.drop("sketch").join(component, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_first(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, with all its columns."""
    return documents.join(side(groups(documents).where("NOT kept").select("doc_id")), "doc_id", "left_anti")
