"""Near-duplicate texts by an exact Jaccard join over word shingles.

Two texts can only reach the wanted similarity if they share one of their rarest
shingles, and only if their sizes are close.  Texts that share such a shingle form
a tile whose hub is the text that shares most with the others; inside a tile,
hashed bitmaps bound the overlap from above, and only texts of pairs that pass are
moved, to be settled by intersecting sorted shingle arrays.  Most copies link to a hub at once.  Pairs
between groups that are still apart are listed afterwards, in tiles by size, and
only where the places of the shared shingle leave room for the wanted overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.operators.indexing import lookup_join
from cohortlab.session import checkpoint

_U = np.uint64
_BASE, _INVERSE, _STEP = _U(0x9E3779B97F4A7C1B), _U(pow(0x9E3779B97F4A7C1B, -1, 1 << 64)), _U(0xD6E8FEB86659FD93)
#: A random value for each byte of a word; capital letters count as small ones, separators as none.
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SOLID = np.ones(256, dtype=bool)
_SOLID[[32, 9, 10, 11, 12, 13]] = False
_BYTES[~_SOLID] = 0
#: Bytes of text hashed at once, which bounds a task's memory; hashing takes some 50 bytes for each of them.
BYTES_AT_ONCE = 1_000_000
#: Shingles that a task counts together.
COUNTED_AT_ONCE = 4_000_000
#: Shingles that many texts share, of which this many at most are ranked by frequency.
COMMON = 1 << 18


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _STEP
    return x ^ (x >> _U(29))


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles; a shorter text is one shingle, a blank one has none."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    letters = np.frombuffer(b"\n".join([b"", *data, b""]), dtype=np.uint8)
    solid = _SOLID[letters]
    begin = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    end = np.flatnonzero(solid[:-1] & ~solid[1:])
    total = np.cumsum(_BYTES[letters] * np.multiply.accumulate(np.full(len(letters), _BASE)))
    back = np.multiply.accumulate(np.full(len(letters), _INVERSE))
    hashed = _mix((total[end] - total[begin - 1]) * back[begin])
    stops = np.cumsum([len(d) + 1 for d in data])
    last = np.searchsorted(begin, stops)
    runs = hashed[: max(0, len(hashed) - words + 1)].copy()
    for k in range(1, words):
        runs = runs * _BASE + hashed[k : len(runs) + k]
    runs = _mix(runs)
    out = []
    for first, stop in zip(np.concatenate([[0], last[:-1]]), last):
        if stop - first >= words:
            out.append(np.unique(runs[first : stop - words + 1]))
        else:
            short = np.array([stop - first], dtype=np.uint64)[: stop - first]
            for k in range(first, stop):
                short = _mix(short * _BASE + hashed[k : k + 1])
            out.append(short)
    return out


def _slices(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """A batch in parts of bounded text length, each with its shingle sets."""
    for _, part in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // BYTES_AT_ONCE):
        yield part, shingle_sets([t if isinstance(t, str) else None for t in part["text"]])


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each bucket of hashes, set if it holds an odd number of them; at least as many bits as shingles."""
    width = 1 << int(max(len(shingles), 64) - 1).bit_length()
    counts = np.bincount((shingles & _U(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def overlap_bound(n: int, bitmap: bytes, m: int, other: bytes) -> int:
    """Upper bound of the common elements of two sets, from their sizes and bitmaps.

    The halves of a wider bitmap, combined by exclusive or, are the bitmap of half the width.
    """
    a, b = sorted((np.frombuffer(bitmap, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)))
    return (n + m - int(np.bitwise_count(a ^ b).sum())) // 2


def _needed(n: int, m: int, percent: int) -> int:
    """Common elements that two sets of these sizes need for a Jaccard similarity of ``percent`` of 100."""
    return -(-percent * (n + m) // (100 + percent))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` of 100."""
    small, large = sorted((a, b), key=len)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return int((large[at] == small).sum()) >= _needed(len(a), len(b), percent)


def often(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur more than twice, and how often; the array is sorted in place, which saves copies of it."""
    shingles.sort()
    found, n = np.unique(shingles[2:][shingles[2:] == shingles[:-2]], return_counts=True)
    return found, n + 2


def _survey(docs: DataFrame) -> DataFrame:
    """Fingerprint and bitmap of each text's shingle set, and counts of shingles that recur between texts of a task."""

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part, sets in _slices(batch):
                yield pd.DataFrame({"id": part["id"].to_numpy(), "n": [len(s) for s in sets],
                                    "f": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                    "g": [int(_mix(s ^ _STEP).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                    "bitmap": [parity_bitmap(s) for s in sets]})
                held += sets
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield recurring(held)
                    held = []
        if held:
            yield recurring(held)

    def recurring(sets: list[np.ndarray]) -> pd.DataFrame:
        shingles, n = often(np.concatenate(sets))
        return pd.DataFrame({"id": None, "n": n, "f": shingles.view(np.int64), "g": 0, "bitmap": None})

    return docs.mapInPandas(survey, "id long, n long, f long, g long, bitmap binary")


def _rare_shingles(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """``key, id, n, place``: so many of each text's rarest shingles that similar texts share at least one.

    ``n`` is the size of the text's set and ``place`` the number of its shingles that are rarer.

    Any common order of all shingles gives exact results; ranking ``common`` ones
    last, the most frequent at the very end, keeps tiles small.
    """
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, place = shared.value
        for batch in batches:
            for part, sets in _slices(batch):
                flat, chosen = np.concatenate(sets) >> _U(1), []
                if len(known):
                    whole = np.concatenate(sets)
                    at = np.minimum(np.searchsorted(known, whole), len(known) - 1)
                    flat = np.where(known[at] == whole, _U(1 << 63) + place[at].astype(np.uint64), flat)
                sizes = np.array([len(s) for s in sets])
                take = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                for end, n, k in zip(np.cumsum(sizes), sizes, take):
                    own = flat[end - n : end]
                    chosen.append(np.sort(np.partition(own, k - 1)[:k]) if k else own)
                keys = _mix(np.concatenate(chosen)) >> _U(16)
                yield pd.DataFrame({"key": keys.view(np.int64), "id": np.repeat(part["id"].to_numpy(), take),
                                    "n": np.repeat(sizes, take),
                                    "place": np.arange(take.sum()) - np.repeat(np.cumsum(take) - take, take)})

    return docs.mapInPandas(choose, "key long, id long, n long, place long")


def _pairs_apart(met: DataFrame, percent: int) -> DataFrame:
    """``id, hub``: pairs of texts from different groups that can be similar, from ``key, id, n, place, rank, group``.

    The first shingle that two similar texts share leaves at least the wanted
    overlap behind its place in both.  So it stands early in the smaller text, and
    its place in the larger one limits the smaller one's size.  Tiles of a key and a
    narrow size band hold just these partners; two texts of the key's main group,
    which is the group of its most central text, never meet.
    """
    key = Window.partitionBy("key")
    step = float(np.log(100 / min(percent, 99))) / 6
    band = lambda size: F.floor(F.log(size) / F.lit(step))
    rows = met.select("*", F.min("group").over(key).alias("low"), F.max("group").over(key).alias("high"),
                      F.max(F.struct("rank", "group")).over(key)["group"].alias("main")).where("low < high")
    left = (F.col("n") - F.col("place")) * (100 + percent)
    early = left >= 2 * percent * F.col("n")
    in_main = F.col("group") == F.col("main")
    # What the key's possible smaller partners have in common rules out most texts as the larger one.
    among = lambda value: F.when(early, value)
    rows = rows.select("*", F.min(among(F.col("n"))).over(key).alias("shortest"), F.max(among(F.col("n"))).over(key).alias("longest"),
                       F.min(among(F.col("group"))).over(key).alias("first"), F.max(among(F.col("group"))).over(key).alias("last"))
    smaller = rows.where(early).select(
        "key", band("n").alias("band"), in_main.alias("in_main"), "id", "n", "group", left.alias("left"))
    rows = rows.where((F.col("first") != F.col("group")) | (F.col("last") != F.col("group")))
    least = F.greatest(F.ceil(F.col("n") * percent / 100), "shortest")
    most = F.least("n", F.floor((left - F.col("n") * percent) / percent), "longest")
    larger = rows.select("*", least.alias("least"), most.alias("most")).where("least <= most").select(
        "key", F.explode(F.sequence(band("least"), band("most"))).alias("band"), F.col("id").alias("hub"), F.col("n").alias("m"),
        F.col("group").alias("g"), "most", F.when(in_main, F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True))).alias("meets"))
    larger = larger.select("*", F.explode("meets").alias("in_main")).drop("meets")
    size = F.struct("n", "id") < F.struct(F.col("m").alias("n"), F.col("hub").alias("id"))
    fits = (F.col("n") <= F.col("most")) & (F.col("n") * 100 >= F.col("m") * percent) & (
        F.col("left") >= percent * (F.col("n") + F.col("m")))
    return smaller.join(larger, ["key", "band", "in_main"]).where(
        (F.col("group") != F.col("g")) & size & fits).select("id", "hub").distinct()


def _within_bound(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(id, hub, tile)`` whose bitmaps leave room for the wanted overlap."""
    hubs = pairs.select(F.col("hub").alias("id"), "hub", "tile").distinct()
    bitmaps = lookup_join(sets, hubs, "id").select("hub", "tile", F.col("n").alias("m"), F.col("bitmap").alias("other"))
    met = lookup_join(sets, pairs, "id").select("id", "hub", "tile", "n", "bitmap").join(bitmaps, ["hub", "tile"])

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[overlap_bound(n, own, m, other) >= _needed(n, m, percent) for n, own, m, other in zip(
                batch["n"], batch["bitmap"], batch["m"], batch["other"])], ["id", "hub", "tile"]]

    return met.mapInPandas(bound, "id long, hub long, tile int").distinct()


def _settle(pairs: DataFrame, docs: DataFrame, sets: DataFrame, percent: int, tile: int = 500) -> DataFrame:
    """Those of the pairs ``(id, hub)`` that are similar; texts are compared where their hub is, ``tile`` at a time.

    Only texts of pairs that pass the bound of their bitmaps are moved.
    """
    tiles = pairs.groupBy("hub").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    part = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tiled = checkpoint(pairs.join(tiles, "hub").select("id", "hub", part.alias("tile")))
    spokes = checkpoint(_within_bound(tiled, sets, percent))
    hubs = spokes.select(F.col("hub").alias("id"), "hub", "tile", F.lit(0).alias("spoke")).distinct()
    # Unless they are very many, the texts that take part are picked out before any text is moved.
    placed = lookup_join(docs, checkpoint(spokes.withColumn("spoke", F.lit(1)).union(hubs)), "id").select(
        "hub", "tile", "spoke", "id", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, own = None, np.array([], dtype=np.uint64)
        for batch in batches:
            for part, sets in _slices(batch):
                found = []
                for at, spoke, name, shingles in zip(zip(part["hub"], part["tile"]), part["spoke"], part["id"], sets):
                    if not spoke:
                        hub, own = at, shingles
                    elif at == hub and similar(shingles, own, percent):
                        found.append((name, at[0]))
                yield pd.DataFrame(found, columns=["id", "hub"], dtype="int64")

    return placed.repartition("hub", "tile").sortWithinPartitions("hub", "tile", "spoke").mapInPandas(
        compare, "id long, hub long")


def link_texts(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``; other columns are ignored.

    Texts are linked when their sets of 5-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` of 100; ``component_id`` is the
    smallest id reachable by links.  A text with fewer words is a single
    shingle; null and blank texts link with nothing.  Rows with the same id count
    as one text in the components.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    survey = checkpoint(_survey(docs))
    sets = survey.where("id is not null")
    common = survey.where("id is null").groupBy("f").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "f").limit(COMMON)
    ranked = np.array([row.f for row in common.collect()][::-1], dtype=np.int64).view(np.uint64)

    equal = sets.where("n > 0").groupBy("n", "f", "g").agg(F.min("id").alias("first"))
    copies = checkpoint(sets.where("n > 0").join(equal, ["n", "f", "g"]).select("id", "first", "n"))
    # Of the texts that share a rare shingle, only those with a neighbour of similar size can have a partner.
    key, by_size = Window.partitionBy("key"), Window.partitionBy("key").orderBy("n", "id")
    near_size = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (
        F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    met = _rare_shingles(docs, ranked, percent).select(
        "*", near_size.alias("near"), F.count("*").over(key).alias("holders")).where("near").drop("near")
    # A text is central if many others hold its rare shingles; changed copies have more shingles of their own.
    rank = (F.sum("holders").over(Window.partitionBy("id")) / F.col("n")).alias("rank")
    band = F.floor(F.log("n") / F.lit(float(np.log(100 / min(percent, 99))))).alias("band")
    met = met.join(copies.where("id = first").select("id"), "id").select("key", "id", "n", "place", rank, band)
    central = F.max(F.struct("rank", "id")).over(Window.partitionBy("key", "band"))["id"]
    met = checkpoint(met.select("key", "id", "n", "place", "rank", central.alias("hub")))

    # First each text against the hub that it shares most with, then all pairs that are still apart.
    best = met.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("shared")).groupBy("id").agg(
        F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("hub"))
    near = checkpoint(_settle(best, docs, sets, percent))
    group = connected_components(near, "id", "hub")
    apart = met.join(group, "id", "left").select("key", "id", "n", "place", "rank", F.coalesce("component_id", "id").alias("group"))
    pairs = checkpoint(_pairs_apart(apart, percent))
    links = near.union(_settle(pairs, docs, sets, percent)).union(copies.where("id <> first").select("id", "first"))
    component = connected_components(links, "id", "hub")
    return sets.join(component, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
