"""Reports drawn from other jobs' rows, against plain counts over those rows."""

import statistics
from collections import Counter, defaultdict

import pytest

from mixgrid.plans import audio, pages
from mixgrid.plans.catalog import stems
from mixgrid.sources.tables import read_catalog


@pytest.fixture(scope="module")
def entries(spark, sf_mid):
    return pages.crawl_tracklists(spark, sf_mid).collect()


def test_taxonomy_and_listing_counts(spark, sf_mid):
    levels = Counter(r.level for r in pages.crawl_taxonomy(spark, sf_mid).collect())
    assert tuple(pages.taxonomy_summary(spark, sf_mid).first()) == (levels["genre"], levels["subgenre"], levels.total())
    per_genre = defaultdict(list)
    for r in pages.crawl_listings(spark, sf_mid).collect():
        per_genre[r.genre].append(r)
    got = {r.genre: (r.pages, r.listed, r.distinct_links) for r in pages.listing_counts(spark, sf_mid).collect()}
    assert got == {g: (len({r.url for r in rows}), len(rows), len({r.link for r in rows} - {None})) for g, rows in per_genre.items()}


def test_manifest_lists_what_the_library_lacks(spark, sf_mid, entries):
    have = {r.track_id for r in stems(spark, sf_mid).collect()}
    wanted = defaultdict(set)
    for r in entries:
        if len(r.track_id) == 11 and r.track_id not in have:
            wanted[r.track_id].add(r.url)
    got = pages.fetch_manifest(spark, sf_mid).collect()
    assert {r.track_id: r.pages for r in got} == {t: len(urls) for t, urls in wanted.items()} and len(got) == len(wanted) > 0
    assert all(r.source_url.endswith(r.track_id) and r.target_path.endswith(f"/{r.track_id}.mp3") for r in got)


def test_catalog_and_pages_compared(spark, sf_mid, entries):
    on_page, latest = defaultdict(set), {}
    for r in entries:
        on_page[r.url].add(r.track_id)
    for r in read_catalog(spark, sf_mid).where("url is not null").collect():
        latest[r.url] = max(latest.get(r.url, r), r, key=lambda x: (x.captured_at, x.src_pos))
    expected = {}
    for url in on_page.keys() & latest.keys():
        c, p = {t.id for t in latest[url].tracklist or [] if t.id is not None}, on_page[url]
        expected[url] = (len(c), len(p), len(c & p), len(c - p), len(p - c))
    assert {r[0]: tuple(r)[1:] for r in pages.tracklist_consistency(spark, sf_mid).collect()} == expected


def test_stretched_tracks_have_the_length_of_their_new_tempo(spark, sf_mid):
    rows = [r for r in audio.align_playlist_tempo(spark, sf_mid).collect() if r.error is None and r.duration_in]
    assert len(rows) > 10
    assert all(abs(r.duration_out * r.stretch_ratio / r.duration_in - 1) < 0.02 for r in rows)
