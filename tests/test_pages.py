"""Page extraction on small hand-written pages, and against a regex reading of the generated pages."""

import datetime as dt
import html as stdhtml
import re

from mixgrid.operators import html
from mixgrid.operators import pages as pg
from mixgrid.plans import pages as page_jobs
from mixgrid.session import latest_path
from mixgrid.sources.tables import read_pages

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)

# The pages below are made up for the test, in the shapes of the captured site pages.
GENRES = """<html><body>
<p><a href="/w/Category:Alpha">Alpha</a><br /><a href="/w/Category:Beta_%26_Co">Beta &amp; Co</a></p>
<p><a href="/w/Category:Gamma">Gamma</a><br><a href="/w/Category:Gamma">Alias</a><a href="/w/Help">x</a></p>
</body></html>"""

LISTING = """<ul><li><a href="/w/Nav">Nav</a></li></ul><h2 id="Mixes">Mixes</h2>
<ul id="catMixesList"><li><a href="/w/One">One</a><a href="/w/No">x</a></li><li>none</li><li><a href="/w/Two">Two &amp; B</a></li></ul>
<ul id="catMixesList"><li><a href="/w/Three">Three</a></li></ul>"""

MIX = """<title>Set One | Site</title><ol>
<li><span data-youtubeid="t0000000001" data-keywordsartist="A" data-keywordstitle="First"></span></li>
<li><span>unidentified</span></li>
<li><span data-youtubeid="t0000000002" data-keywordsartist=" C " data-keywordstitle="Third"></span></li>
<li><span data-youtubeid="t0000000001" data-keywordsartist="B" data-keywordstitle="Second"></span></li></ol>
<span data-youtubeid="outside00001">not in a list</span>"""

ARTISTS = """<ul><li><a href="/w/A">Ann</a> <a href="/w/A#m">mixes</a></li><li>No link</li>
<li><a href="/w/B1">Bob</a></li><li><a href="/w/B2">Bob</a></li></ul>
<span class="x artist">  Ann\t</span><span class="artists">Not</span><div class="artist">Bob &amp; Co</div>
<span class="artist">   </span>"""


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "url STRING, fetched_at TIMESTAMP, status INT, html STRING")


def test_parser_positions_and_text():
    els = html.parse_page("<div><p>a<b>b</b></p><br><p>c</div>")
    tags = [(e["tag"], e["pos"], e["end_pos"], e["path"]) for e in els]
    assert tags == [("div", 0, 4, []), ("p", 1, 2, [0]), ("b", 2, 2, [0, 1]), ("br", 3, 3, [0]), ("p", 4, 4, [0])]
    assert els[1]["text"] == "ab"


def test_taxonomy_levels_and_repeats(spark):
    url = pg.GENRE_INDEX_URL
    pages = pages_df(spark, [(url, T0, 200, "<p><a href='/w/Category:Old'>Old</a></p>"), (url, T1, 200, GENRES),
                             (url, dt.datetime(2025, 1, 1), 404, "gone")])
    occ = pg.taxonomy_occurrences(pages)
    got = {r.name: (r.pos, r.level, r.link) for r in pg.taxonomy(occ).collect()}
    assert got == {
        "Alpha": (0, "genre", "https://mixes.example.org/w/Category:Alpha"),
        "Beta_%26_Co": (1, "subgenre", "https://mixes.example.org/w/Category:Beta_%26_Co"),
        "Gamma": (2, "subgenre", "https://mixes.example.org/w/Category:Gamma"),
    }
    first = {r.name: r.level for r in pg.taxonomy(occ, keep="first").collect()}
    assert first["Gamma"] == "genre"
    parents = {r.pos: (r.name, r.parent) for r in pg.subgenre_parents(occ).collect()}
    assert parents == {0: ("Alpha", None), 1: ("Beta_%26_Co", "Alpha"), 2: ("Gamma", None), 3: ("Gamma", "Gamma")}


def test_listing_first_list_after_heading(spark):
    url = "https://mixes.example.org/w/Category:Drum_%26_Bass?from=x"
    rows = pg.listings(pages_df(spark, [(url, T0, 200, LISTING)])).orderBy("pos").collect()
    assert [(r.pos, r.mix_key, r.link, r.title) for r in rows] == [
        (1, "mix_1", "https://mixes.example.org/w/One", "One"),
        (2, "mix_2", "https://mixes.example.org/w/Two", "Two & B"),
    ]
    assert rows[0].genre == "Drum_%26_Bass" and rows[0].qualified_id == "drum_%26_bass_mix_1"


def test_tracklist_first_position_last_values(spark):
    url = "https://mixes.example.org/w/Set_One"
    entries = pg.tracklist_entries(pages_df(spark, [(url, T0, 200, MIX)]))
    got = sorted((r.pos, r.track_id, r.artist, r.title, r.mix_title) for r in entries.collect())
    assert got == [(0, "t0000000001", "B", "Second", "Set One"), (1, "t0000000002", " C ", "Third", "Set One")]
    tm = pg.tracklist_map(entries).collect()[0]
    assert tm.tracks["t0000000001"].artist == "B"


def test_list_links_and_artists(spark):
    url = "https://mixes.example.org/w/Artists?page=1"
    pages = pages_df(spark, [(url, T0, 200, ARTISTS), ("https://x/none", T0, None, None)])
    links = sorted((r.pos, r.text, r.link) for r in pg.list_links(pages).collect())
    assert links == [(0, "Ann", "/w/A"), (1, "Bob", "/w/B2")]
    names = {r.name: r.pages for r in pg.artists(pages).collect()}
    assert names == {"Ann": 1, "Bob & Co": 1}
    q = {r.name: r.query_url for r in pg.artist_queries(pg.artists(pages)).collect()}
    assert q["Bob & Co"] == "https://mixes.example.org/index.php?search=Bob+&+Co"


def test_capture_choice_and_quarantine(spark):
    u = "https://x/a"
    pages = pages_df(spark, [(u, T0, 200, "old"), (u, T1, 200, "new"), (u, T1, 200, "new"),
                             (u, dt.datetime(2025, 1, 1), None, None), ("https://x/b", T0, 404, "nf")])
    chosen = {r.url: r.html for r in pg.chosen_captures(pages).collect()}
    assert chosen == {u: "new"}
    report = {r.url: (r.captures, r.failed, r.ok) for r in pg.capture_report(pages).collect()}
    assert report == {u: (4, 1, True), "https://x/b": (1, 1, False)}
    assert pg.failed_captures(pages).count() == 2


def _regex_tracklists(chosen):
    out = {}
    for url, doc in chosen.items():
        m = re.search(r"<ol>(.*)</ol>", doc, re.S) or re.search(r"<ol>(.*)$", doc, re.S)
        if not m:
            continue
        merged = {}
        spans = [dict((k, stdhtml.unescape(v)) for k, v in re.findall(r'([\w-]+)="([^"]*)"', s))
                 for s in re.findall(r"<span([^>]*)>", m.group(1))]
        for i, a in enumerate(x for x in spans if "data-youtubeid" in x):
            tid = a["data-youtubeid"]
            first = merged[tid][0] if tid in merged else i
            merged[tid] = (first, a.get("data-keywordsartist"), a.get("data-keywordstitle"))
        out.update({(url, tid): v for tid, v in merged.items()})
    return out


def _regex_listings(chosen):
    out = {}
    for url, doc in chosen.items():
        h2 = re.search(r'<h2 id="Mixes">', doc)
        if not h2:
            continue
        ul = re.search(r'<ul id="catMixesList">(.*?)(</ul>|$)', doc[h2.end():], re.S)
        if not ul:
            continue
        pos = 0
        for item in re.findall(r"<li>(.*?)(?=<li>|$)", ul.group(1), re.S):
            a = re.search(r'<a href="([^"]*)"[^>]*>(.*?)</a>', item, re.S)
            if a:
                pos += 1
                out[(url, pos)] = ("https://mixes.example.org" + stdhtml.unescape(a.group(1)), stdhtml.unescape(a.group(2)))
    return out


def test_extraction_matches_a_regex_reading(spark, sf_mid):
    pages = read_pages(spark, sf_mid)
    chosen = {r.url: r.html for r in pg.chosen_captures(pages).collect()}
    got = {(r.url, r.track_id): (r.pos, r.artist, r.title) for r in pg.tracklist_entries(pages).collect()}
    assert got == _regex_tracklists(chosen) and got
    listed = {(r.url, r.pos): (r.link, r.title) for r in pg.listings(pages).collect()}
    assert listed == _regex_listings(chosen) and listed


def test_one_parse_serves_every_extraction(spark, sf_mid):
    pages = read_pages(spark, sf_mid)
    els = pg.parsed_captures(pages, pg.CHAIN_TAGS)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(pg.taxonomy_occurrences(pages, elements=els)) == rows(pg.taxonomy_occurrences(pages))
    assert rows(pg.listings(pages, elements=els)) == rows(pg.listings(pages))
    assert rows(pg.tracklist_entries(pages, elements=els)) == rows(pg.tracklist_entries(pages))


def test_named_genres_with_repeated_unknown_and_reordered_names(spark, tmp_path):
    site = "https://mixes.example.org"
    other = LISTING.replace("/w/Two", "/w/Four")
    rows = [(site + "/w/Genres", GENRES), (site + "/w/Category:Alpha", LISTING), (site + "/w/Category:Alpha?from=N", LISTING),
            (site + "/w/Category:Beta_%26_Co", other), (site + "/w/Category:Gamma", LISTING), (site + "/w/Category:Delta", LISTING),
            (site + "/w/One", MIX), (site + "/w/Four", MIX.replace("Set One", "Set Four"))]
    pages_df(spark, [(url, T0, 200, page) for url, page in rows] + [(site + "/w/Two", T0, 404, MIX)]).write.parquet(
        str(tmp_path / "captured_pages.parquet"))
    entries = {("t0000000001", 0), ("t0000000002", 1)}
    expected = {(genre, site + link, title, pos, track) for genre, link, title in
                [("Alpha", "/w/One", "Set One"), ("Beta_%26_Co", "/w/One", "Set One"), ("Beta_%26_Co", "/w/Four", "Set Four")]
                for track, pos in entries}
    # "Delta" has a listing but no place in the genre index; "alpha" and "Beta & Co" aren't spelt as there.
    for names in (["Alpha", "Beta_%26_Co", "Delta", "Alpha", "alpha", "Beta & Co"], ["Beta & Co", "Delta", "Beta_%26_Co", "alpha", "Alpha"]):
        found = page_jobs.crawl_named_genres(spark, str(tmp_path), names).collect()
        assert len(found) == len(expected) and {tuple(r)[:5] for r in found} == expected
        unknown = spark.read.parquet(latest_path(spark, "unknown_genres")).collect()
        assert sorted(r.genre for r in unknown) == ["Beta & Co", "Delta", "alpha"]
        missing = spark.read.parquet(latest_path(spark, "uncaptured_mixes")).select("genre", "link").collect()
        assert [tuple(r) for r in missing] == [("Alpha", site + "/w/Two")]


def test_crawl_plan_reaches_its_goal(spark):
    listed = [("A", f"a{i}") for i in range(9)] * 2 + [("B", "a1"), ("B", "b1"), ("B", None), (None, "x"), ("C", "c1")]
    rows = spark.createDataFrame(listed, "genre string, link string")
    captures = [("a0", T0, 200, "x"), ("a0", T1, 200, "x"), ("a1", T0, 404, "x"), ("c1", T0, 200, "x"), ("b1", T0, 200, None)]
    plan = pg.balanced_crawl(rows, pages_df(spark, captures), goal=4).collect()
    chosen = {g: {r.link for r in plan if r.genre == g} for g in "ABC"}
    assert len(plan) == 5 and len(chosen["A"]) == 3 and chosen["A"] < {f"a{i}" for i in range(1, 9)}
    assert chosen["B"] == {"a1", "b1"} and not chosen["C"]
    assert {(r.genre, r.captured, r.to_fetch) for r in plan} == {("A", 1, 3), ("B", 0, 2)}
    later = pages_df(spark, captures + [(r.link, T1, 200, "x") for r in plan])
    assert pg.balanced_crawl(rows, later, goal=4).count() == 0


def test_newer_pages_replace_catalog_records(spark):
    schema = ("url string, src_pos long, captured_at timestamp, mix_id string, mix_title string, "
              "tags array<struct<key: string>>, tracklist array<struct<id: string, title: string>>")
    record = [("old", 1, T0, "m1", "Old", [("Category:G",)], [("a", "t")]), ("new", 2, T1, "m2", "New", None, None),
              ("new", 3, T0, "m0", "Older", [("Category:G",)], None), ("same", 4, T1, "m4", "Same", [], []), (None, 5, T1, "m5", "x", None, None)]
    entries = [("old", T1, "Page", 4, "b", "B", "two"), ("old", T1, "Page", 0, "c", None, "one"), ("new", T0, "Page", 0, "b", "B", "two"),
               ("same", T1, "Page", 0, "b", "B", "two"), ("only", T0, None, 0, "b", "B", "two")]
    listed = [("Moss_Dub", "new"), ("Drum_%26_Wire", "new"), ("Other", "old"), ("Moss_Dub", "only")]
    rows = pg.refreshed_catalog(
        spark.createDataFrame(record, schema),
        spark.createDataFrame(entries, "url string, fetched_at timestamp, mix_title string, pos int, track_id string, artist string, title string"),
        spark.createDataFrame(listed, "genre string, link string")).collect()
    assert {r.url: (r.source, r.updated_at, r.mix_id, r.mix_title, r.genre, r.tracklist) for r in rows} == {
        "old": ("page", T1, "m1", "Page", "G", [("c", None), ("b", "B - two")]),
        "new": ("catalog", T1, "m2", "New", "Drum & Wire", None),
        "same": ("catalog", T1, "m4", "Same", None, []),
        "only": ("page", T0, None, None, "Moss Dub", [("b", "B - two")])}
