"""Finding benchmark passages in a corpus with a positional inverted index.

Every benchmark item is cut into windows of consecutive words. The corpus is indexed by the rarest terms
of these windows only: the index holds each such term's documents and positions. Lists of one window's terms,
shifted by their offset in the window, are intersected; what is left is checked word by word. The same lists
give near occurrences, where a word was inserted, left out or changed. All steps are
DataFrame joins and aggregations; a frequent term is never looked up where the window has a rarer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricestar.llm.joins import side
from pricestar.session import checkpointed

#: Words in a window; an item with fewer words is one window.
WINDOW = 10

#: The window's rarest terms whose lists are intersected before the exact check.
ANCHORS = 2

#: In a near occurrence of a full window, so many of its words can lack, and so many others can lie between them.
SLACK = 1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII digits, letters and non-ASCII characters, with A-Z in lower case; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """(window, terms, items): the distinct word windows of the items and the ids of the items that have them."""
    items = benchmark.select(F.col("item_id"), words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(1)))
    windows = items.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), length).alias("terms"))
    return windows.groupBy("terms").agg(F.collect_set("item_id").alias("items")).withColumn("window", F.monotonically_increasing_id())


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, position) of every occurrence of the given terms."""
    placed = documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return placed.join(terms, "term")


def _different(number: Column) -> Column:
    """How many different small numbers a group has; a repeated row of a document adds none."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int"))))


def occurrences(documents: DataFrame, windows: DataFrame, near: bool = False) -> DataFrame:
    """(doc_id, start, window, length): every place where all of a window's words follow each other.

    With `near`, also the places where up to SLACK words of a full window lack or up to SLACK others lie between them.
    Shorter windows have too few words for that.
    """
    slack = F.when(F.col("length") == WINDOW, SLACK).otherwise(0) if near else F.lit(0)
    placed = windows.select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    vocabulary = side(placed.select("term").distinct())
    frequency = side(postings(documents, vocabulary).groupBy("term").count())
    # A window can't occur if the corpus lacks more of its terms than the slack allows.
    ranked = placed.join(frequency, "term", "left" if near else "inner").groupBy("window", "length").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"))).alias("ranked"))
    ranked = ranked.where(F.size(F.filter("ranked", lambda term: term["count"] > 0)) >= F.col("length") - slack)
    anchors = side(ranked.select(
        "window", "length", F.least("length", F.lit(ANCHORS)).alias("wanted"), F.explode(F.slice("ranked", F.lit(1), ANCHORS + slack)).alias("anchor"),
    ).select("window", "length", "wanted", "anchor.term", "anchor.offset"))
    index = checkpointed(postings(documents, side(anchors.select("term").distinct())))
    start = F.col("position") - F.col("offset")
    shifted = index.join(anchors, "term").select(
        "doc_id", (F.explode(F.sequence(start - slack, start)) if near else start).alias("start"), "window", "length", "wanted", "offset")
    candidates = checkpointed(shifted.where(F.col("start") >= -slack).groupBy("doc_id", "start", "window", "wanted").agg(
        _different(F.col("offset")).alias("n")).where("n >= wanted").select("doc_id", "start", "window"))

    place = F.col("start") + F.col("offset")
    expected = candidates.join(side(placed), "window").select(
        "doc_id", "start", "window", "length", "offset", (F.explode(F.sequence(place, place + slack)) if near else place).alias("position"), "term")
    texts = documents.join(side(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    found = postings(texts, vocabulary).join(expected, ["doc_id", "position", "term"])
    # One word of the text can't stand for two of the window.
    common = F.least(_different(F.col("offset")), _different(F.col("position") - F.col("start")))
    return found.groupBy("doc_id", "start", "window", "length").agg(common.alias("n")).where(F.col("n") >= F.col("length") - slack).drop("n")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many of them lie in a benchmark window, and the items whose windows occur.

    Texts that are null or have no word have no hit; repeated items and windows count once per item id.
    """
    documents = documents.select("doc_id", "text")
    windows = checkpointed(benchmark_windows(benchmark))
    found = checkpointed(occurrences(documents, windows))
    hits = found.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("position")).distinct()
    hits = hits.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = found.select("doc_id", "window").distinct().join(side(windows.select("window", F.explode("items").alias("item"))), "window")
    items = items.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    counts = documents.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(side(hits.join(items, "doc_id"), 2 + F.size("items")), "doc_id", "left")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, hit words and benchmark items, the items also as a digest of their sorted ids."""
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def near_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, start, length, items): where benchmark windows occur exactly or nearly, and the ids of their items."""
    windows = checkpointed(benchmark_windows(benchmark))
    return occurrences(documents.select("doc_id", "text"), windows, near=True).join(side(windows.select("window", "items")), "window").drop("window")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, not even nearly, with all their columns."""
    # Without ids for all documents, their texts tell them apart.
    key = F.col("doc_id") if documents.where("doc_id IS NULL").isEmpty() else F.md5(F.coalesce("text", F.lit("")))
    found = "_".join(["found", *documents.columns])  # no column has this name
    keys = side(near_passages(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(found)).distinct())
    return documents.join(keys, key == F.col(f"`{found}`"), "left_anti")
