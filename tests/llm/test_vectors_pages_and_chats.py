"""Vectors against brute force, pages against known articles, archives and transcripts as round trips; inputs are made up."""

import base64
import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm.components import connected_components
from cohortlab.llm.page_text import extract_main_text
from cohortlab.llm.transcripts import parse_transcripts, train_roles
from cohortlab.llm.vector_links import link_vectors
from cohortlab.llm.warc_packages import read_packages, write_packages, zip_members


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (91, 91), (None, 3)], "a long, b long")
    got = dict(connected_components(edges, "a", "b").collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 32))
    vectors = [(c + rng.normal(size=32) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors + odd))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[len(vectors) + i].n_links == 0 for i in range(6)) and got[len(vectors) + 7].n_links == 1
    assert all(got[i].kept == (got[i].component_id == i) for i in got) and len(got) == len(rows)


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
<div class="ad">Buy now</div>{body}<div class="comments"><p>first!</p></div><footer>&copy; all of us</footer></body>"""


def test_article_is_kept_and_repeated_blocks_go(spark):
    notice = "<div>We use small files on your device to remember what you like best today.</div>"
    pages = [(i, "http://host.example/x", PAGE.format(body=f"<article><h1>Title {i}</h1><p><b>Tom &amp;\n Ann {i}.<br><p>Bye</article>"))
             for i in range(3)]
    pages += [(10 + i, "http://host.example/y", PAGE.format(body=f"{notice}<div>Only page {i} says this {'x' * i}</div>")) for i in range(3)]
    pages += [(20, None, None), (21, "not a url", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\nTom & Ann {i}.\nBye" for i in range(3))
    assert all(got[10 + i] == f"Only page {i} says this {'x' * i}".strip() for i in range(3))
    assert got[20] == got[21] == ""


def test_repetition_decides_inside_articles_and_for_class_names(spark):
    notice = "<p>Sign up today to get all of our best stories by post every week.</p>"
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(6)]
    pages = [(i, "http://a.example/", f"<main class='has-sidebar'><p>{own[i]}</p>{notice}</main>") for i in range(6)]
    pages += [(10 + i, "http://b.example/", f"<article class='comments-open'><p>{own[0]}</p></article>") for i in range(4)]
    pages += [(20 + i, "http://c.example/", f"<div class='search'><p>{own[i]}</p></div><div class='ad'>Buy now</div>") for i in range(2)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: own[i] for i in range(6)} | {10 + i: own[0] for i in range(4)} | {20 + i: own[i] for i in range(2)}


def test_repeats_are_found_across_the_shards_of_a_host(spark):
    notice = "<div>We use small files on your device to remember what you like best today.</div>"
    pages = [(i, "http://a.example/", f"{notice if i % 20 == 0 else ''}<div>{' '.join(f'w{i}x{k}' for k in range(20))}</div>") for i in range(60)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), shard_pages=2).collect()
    assert {r.page_id: r.text for r in got} == {i: " ".join(f"w{i}x{k}" for k in range(20)) for i in range(60)}


def test_archive_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/ b", "same"), (5, None, "same"), (3, "http://c", "other é"), (4, "http://d", None), (6, "http://e", "")]
    packages = write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/p", package_bytes=300)
    got = {r.record_id: r for r in read_packages(packages).collect()}
    assert got["urn:page:1"].refers_to == "urn:page:5" and got["urn:page:4"].refers_to == "urn:page:6"
    assert bytes(got["urn:page:5"].payload) == b"same" and bytes(got["urn:page:3"].payload).decode() == "other é"
    assert got["urn:page:1"].url == "http://a/%20b" and got["urn:page:1"].payload_bytes == 4 and len(got) == 5


@pytest.mark.parametrize("wide", [False, True])
def test_zip_members_with_and_without_zip64(wide, monkeypatch):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"a comment"
        package.writestr("one", b"first member data")
        package.writestr("two", b"second")
    data = out.getvalue()
    found = zip_members(pa.BufferReader(data), len(data))
    assert {n: data[at : at + size] for n, (at, size) in found.items()} == {"one": b"first member data", "two": b"second"}


def test_roles_and_texts_are_recovered(spark):
    def conversation(i, user, bot):
        turns = [("user", [f"{user}what is {i}?"]), ("assistant", [f"{bot}it is a number", "and a nice one"]), ("user", [f"{user}thanks"])]
        return i, [(role, n == 0, text) for role, lines in turns for n, text in enumerate(lines)]

    rows = [conversation(i, *[("User: ", "Assistant: "), ("Q> ", "A> ")][i % 2]) for i in range(40)]
    model = train_roles(spark.createDataFrame(rows, "conv_id long, lines array<struct<role: string, first: boolean, text: string>>"))
    texts = [(i, "\n".join(line[2] for line in lines)) for i, lines in rows] + [(99, None), (98, " ")]
    got = {r.conv_id: r for r in parse_transcripts(spark.createDataFrame(texts, "conv_id long, transcript string"), model).collect()}
    for i in range(40):
        assert [tuple(t) for t in got[i].turns] == [("user", f"what is {i}?"), ("assistant", "it is a number\nand a nice one"), ("user", "thanks")]
    assert got[0].rendered.startswith("<|user|>\nwhat is 0?\n<|assistant|>\n") and got[99].turns == got[98].turns == []


def test_text_after_a_closed_drawing_stays():
    from cohortlab.llm.page_text import page_blocks
    page = "<article><p>a b</p><svg viewBox='0 0 1 1'/><p>c <svg/>d</p><svg><text>x</text></svg></article>"
    assert [text for text, _ in page_blocks(page)] == ["a b", "c d"]


def test_archive_reads_are_spread_and_digests_are_those_of_the_payloads(spark, scratch_dir):
    # Pages made up for the test: copies, an empty page and a missing one.
    pages = [(i, f"http://h/{i}", page) for i, page in enumerate(["<p>é</p>" * 40, "x", "x", "", None, "y" * 3000, "x", "z"])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    packages = write_packages(table, f"{scratch_dir}/p", package_bytes=300)
    records = read_packages(packages)
    assert packages.count() > 3 and records.rdd.getNumPartitions() == packages.count()
    last = {page or "": i for i, _, page in pages}
    want = set()
    for i, _, page in pages:
        data, stored = (page or "").encode(), last[page or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((f"urn:page:{i}", "response" if stored == i else "revisit", None if stored == i else f"urn:page:{stored}", digest, len(data)))
    got = records.select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes").collect()
    assert len(got) == len(pages) and {tuple(r) for r in got} == want
    assert read_packages(write_packages(table.limit(0), f"{scratch_dir}/none")).count() == 0
