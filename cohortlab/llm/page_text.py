"""Main text of web pages, told from boilerplate by what a host repeats.

Pages are cut into blocks of text.  For each host the token streams of its
pages are concatenated and their suffixes sorted; runs of tokens that occur on
several pages cover the menus, notices and footers that the host puts
everywhere.  A block that is mostly covered goes, unique runs stay.  Elements for
navigation, footers and the like always go.  Names of classes are weaker evidence:
what they mark goes beside an article, elsewhere only if it repeats.  An article
loses a block that nearly all pages of the host repeat, but not what some pages
quote, and it stays whole if most of it repeats, as then the pages are copies.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import output_dir

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text, and names of classes, ids and roles that often hold none.
APART = frozenset("head nav footer aside form button select dialog menu".split())
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|"""
                   r"""complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|navigation|"""
                   r"""newsletter|notices?|popup|promo\w*|related|search|share|sidebar|social|sponsor\w*|subscribe|"""
                   r"""widget)(?![a-z])""", re.I)
ARTICLE, DECLARED, OPEN = "a", "d", "o"
#: Marked by a name only, outside and inside of an article.
NAMED, INSIDE = "n", "i"
#: Share of the host's pages, and number of pages at least, that must repeat a block of an article for it to go.
ARTICLE_SHARE, ARTICLE_PAGES = 0.8, 5


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with where it stands."""
    page = page or ""
    stack: list[tuple[str, str]] = []
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    place, at = OPEN, 0

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((text, place))
        parts.clear()

    while tag := TAG.search(page, at):
        parts.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if not closing and name == "svg" and tag[3].endswith("/"):
            continue
        if not closing and name in RAW:
            end = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in INLINE:
            parts.append(" " if name == "br" else "")
            if name in VOID or not closing and not NAMES.search(tag[3]):
                continue
        else:
            end_block()
        if closing:
            if any(name == opened for opened, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == name:
                stack.pop()
            outer = stack[-1][1] if stack else OPEN
            within = outer in (ARTICLE, INSIDE)
            if outer == DECLARED or name in APART or name == "header" and not within:
                inner = DECLARED
            elif name in ("article", "main"):
                inner = NAMED if outer == NAMED else ARTICLE
            elif name not in ("html", "body") and NAMES.search(tag[3]):
                inner = INSIDE if within else NAMED
            else:
                inner = outer
            stack.append((name, inner))
        place = stack[-1][1] if stack else OPEN
    parts.append(page[at:])
    end_block()
    return blocks


def run_pages(tokens: np.ndarray, page: np.ndarray, run: int) -> np.ndarray:
    """On how many pages the ``run`` tokens from each place on occur.

    ``tokens`` are the concatenated streams, each ended by a token of its own.
    Suffixes are sorted by prefix doubling up to ``run`` tokens, a power of two.
    """
    rank, step = tokens.astype(np.int64), 1
    while step < run:
        following = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), dtype=np.int64)])[: len(rank)]
        rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1].astype(np.int64)
        step *= 2
    suffixes = np.lexsort((page, rank))
    new_rank = np.diff(rank[suffixes], prepend=-1) != 0
    begin = np.flatnonzero(new_rank)
    pages = np.add.reduceat((new_rank | (np.diff(page[suffixes], prepend=-1) != 0)).astype(np.int64), begin)
    out = np.empty(len(tokens), dtype=np.int64)
    out[suffixes] = np.repeat(pages, np.diff(begin, append=len(suffixes)))
    return out


def covered_before(starts: np.ndarray, run: int) -> np.ndarray:
    """How many tokens before each place lie in a run that begins where ``starts`` is true."""
    edges = np.zeros(len(starts) + run + 1, dtype=np.int64)
    edges[: len(starts)] += starts
    edges[run : run + len(starts)] -= starts
    return np.concatenate([[0], np.cumsum(np.cumsum(edges)[: len(starts)] > 0)])


def run_keys(hashes: np.ndarray, run: int) -> np.ndarray:
    """A hash of the ``run`` words from each place on, as far as there are so many, from the hashes of the words."""
    n = max(0, len(hashes) - run + 1)
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(run):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return keys.view(np.int64)


def open_runs(text: str, places: str, run: int) -> np.ndarray:
    """The distinct runs of a page that touch a block whose repetition on a second page decides."""
    words = [b.split() for b in text.split("\n")] if text else []
    decides = np.repeat([place in (OPEN, NAMED, INSIDE) for place in places], [len(b) for b in words])
    if not decides.any():
        return np.zeros(0, dtype=np.int64)
    words = np.array([w for b in words for w in b], dtype=object)
    before = np.concatenate([[0], np.cumsum(decides)])
    # Only words within reach of such a block are hashed.
    at = np.arange(len(words))
    near = before[np.minimum(at + run, len(words))] > before[np.maximum(at - run + 1, 0)]
    found = []
    for begin, end in np.flatnonzero(np.diff(near, prepend=False, append=False)).reshape(-1, 2):
        keys = run_keys(pd.util.hash_array(words[begin:end]), run)
        touches = before[begin + run : begin + run + len(keys)] > before[begin : begin + len(keys)]
        found.append(keys[touches])
    return np.unique(np.concatenate(found))


def main_texts(pages: pd.DataFrame, run: int, covered: float, elsewhere: np.ndarray | None = None) -> list[str]:
    """Main text of each page of one host; ``pages`` has ``texts`` (blocks by line) and ``places``.

    ``elsewhere`` has the keys of runs that further pages of the host repeat.
    """
    blocks = [t.split("\n") if t else [] for t in pages["texts"]]
    words = [[b.split() for b in page] for page in blocks]
    stream = [w for i, page in enumerate(words) for w in [*(w for b in page for w in b), ("end", i)]]
    ends = np.cumsum([sum(map(len, page)) + 1 for page in words])
    page = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    codes: dict = {}
    tokens = np.array([codes.setdefault(w, len(codes)) for w in stream])
    found_on = run_pages(tokens, page, run)
    repeats = found_on >= 2
    if elsewhere is not None and len(elsewhere):
        hashes = pd.util.hash_array(np.array([w if isinstance(w, str) else "" for w in codes], dtype=object))
        keys = run_keys(hashes[tokens], run)[: max(0, len(tokens) - run)]
        repeats[: len(keys)] |= np.isin(keys, elsewhere) & (page[: len(keys)] == page[run:])
    twice = covered_before(repeats, run)
    often = covered_before(found_on >= max(ARTICLE_PAGES, ARTICLE_SHARE * len(words)), run)
    # Blocks marked by a name are often too short for a run, so they also repeat as a whole.
    marked = Counter(b for texts, places in zip(blocks, pages["places"])
                     for b in {t for t, place in zip(texts, places) if place in (NAMED, INSIDE)})
    out = []
    for texts, page_words, places, at in zip(blocks, words, pages["places"], np.concatenate([[0], ends[:-1]])):
        bounds = at + np.cumsum([0, *map(len, page_words)])
        article = [k for k, place in enumerate(places) if place == ARTICLE]
        repeated = sum(often[bounds[k + 1]] - often[bounds[k]] for k in article)
        copy = repeated >= covered * sum(len(page_words[k]) for k in article)
        kept = []
        for k, (text, place) in enumerate(zip(texts, places)):
            total = often if place == ARTICLE else twice
            unique = total[bounds[k + 1]] - total[bounds[k]] < covered * len(page_words[k])
            if place == ARTICLE and (copy or unique) or place == OPEN and unique or (
                    place == INSIDE or place == NAMED and not article) and unique and marked[text] < 2:
                kept.append(text)
        out.append("\n".join(kept))
    return out


def extract_main_text(pages: DataFrame, run: int = 8, covered: float = 0.5, shard_pages: int = 400,
                      page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``; other columns are ignored.

    A null or empty page has an empty text.  Pages without a host count as one
    host.  A host with more than ``shard_pages`` pages is dealt by page id into
    shards of about that size; runs that repeat across its shards are counted over
    the whole host and sent to the shards that hold them.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), host.alias("host"),
                        F.col(page).alias("html"))
    # Written out, this small table has a known size: Spark then sends it to the pages instead of moving them by host.
    spark, folder = pages.sparkSession, output_dir(pages.sparkSession, "host-shards")
    rows.groupBy("host").agg(F.ceil(F.count("*") / shard_pages).alias("shards")).where("shards > 1").write.parquet(folder)
    sizes = spark.read.parquet(folder)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [page_blocks(h if isinstance(h, str) else None) for h in batch["html"]]
            yield batch.drop(columns="html").assign(texts=["\n".join(t for t, _ in b) for b in blocks],
                                                    places=["".join(p for _, p in b) for b in blocks])

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [page_blocks(h if isinstance(h, str) else None) for h in batch["html"]]
            found = [open_runs("\n".join(t for t, _ in b), "".join(p for _, p in b), run) for b in blocks]
            sizes = [len(f) for f in found]
            yield pd.DataFrame({"host": np.repeat(batch["host"].to_numpy(), sizes), "shard": np.repeat(batch["shard"].to_numpy(), sizes),
                                "key": np.concatenate([np.zeros(0, dtype=np.int64), *found])})

    def extract(shard: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        return shard[["page_id", "url"]].assign(text=main_texts(shard, run, covered, repeated["key"].to_numpy()))

    shard = F.pmod(F.xxhash64("page_id"), F.coalesce("shards", F.lit(1))).alias("shard")
    rows = rows.join(F.broadcast(sizes), "host", "left").select("*", shard)
    # Pages of large hosts are cut into blocks twice: that costs less than keeping their texts on disk in between.
    repeated = rows.where("shards > 1").select("host", "shard", "html").mapInPandas(
        runs, "host string, shard long, key long").groupBy("host", "key").agg(F.collect_set("shard").alias("shards")).where(
        F.size("shards") > 1).select("host", F.explode("shards").alias("shard"), "key")
    blocks = rows.drop("shards").mapInPandas(
        cut, "page_id long, url string, host string, shard long, texts string, places string")
    return blocks.groupBy("host", "shard").cogroup(repeated.groupBy("host", "shard")).applyInPandas(
        extract, "page_id long, url string, text string")
