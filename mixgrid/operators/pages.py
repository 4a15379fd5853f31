"""Page-extraction jobs over captured pages: taxonomy, listings, tracklists, artists and links.

Only one capture per url is used: the latest usable one (status 200 with a body). Pages are
parsed once into element rows (``mixgrid.operators.html``); every selection below is a join,
filter or window keyed by url, so a window partition is never larger than one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.functions.columns import CATEGORY_PREFIX, decode_category, genre_of, library_target, search_url, site_link, video_url
from mixgrid.operators.html import page_elements
from mixgrid.session import cut_lineage

GENRE_INDEX_URL = "https://mixes.example.org/w/Genres"
ARTIST_INDEX_MARK = "/w/Artists"
VIDEO_ID_LENGTH = 11


def usable(pages: DataFrame) -> Column:
    """A capture is usable when its status is 200 and it has a body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def capture_report(pages: DataFrame) -> DataFrame:
    """Per url: captures, failed captures, whether one is usable and the latest usable time."""
    ok = F.coalesce(usable(pages), F.lit(False))
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(~ok, F.lit(1))).alias("failed"),
        F.max(ok).alias("ok"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("fetched_at"),
    )


def failed_captures(pages: DataFrame) -> DataFrame:
    """Captures that cannot be used, kept aside with their status."""
    return pages.where(~F.coalesce(usable(pages), F.lit(False))).select("url", "fetched_at", "status")


def chosen_captures(pages: DataFrame) -> DataFrame:
    """The latest usable capture of every url (equal (url, fetched_at) rows are copies).

    ``max_by`` combines map-side, so a url captured very often is reduced before its shuffle.
    """
    return (pages.where(usable(pages))
            .groupBy("url")
            .agg(F.max_by(F.struct("fetched_at", "html"), "fetched_at").alias("_c"))
            .select("url", "_c.fetched_at", "_c.html"))


def _href() -> Column:
    return F.col("attrs").getItem("href")


def _entry_index(order: str = "pos") -> Column:
    return F.row_number().over(Window.partitionBy("url").orderBy(order)) - 1


def taxonomy_occurrences(pages: DataFrame, index_url: str = GENRE_INDEX_URL,
                         elements: DataFrame | None = None) -> DataFrame:
    """Every category link on the genre index, in document order, with its level.

    A link is a subgenre when an earlier sibling element within its parent is a ``<br>``.
    ``elements`` may pass pages that were already parsed (with at least ``a`` and ``br``).
    """
    if elements is None:
        els = page_elements(chosen_captures(pages.where(F.col("url") == index_url)), tags=["a", "br"])
    else:
        els = elements.where((F.col("url") == index_url) & F.col("tag").isin("a", "br"))
    earlier = Window.partitionBy("url", "parent_pos").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    marked = els.withColumn("_after_br", F.coalesce(F.bool_or(F.col("tag") == "br").over(earlier), F.lit(False)))
    links = marked.where((F.col("tag") == "a") & _href().startswith(CATEGORY_PREFIX))
    return links.select(
        "url", "parent_pos", "pos",
        F.substring(_href(), len(CATEGORY_PREFIX) + 1, 1 << 30).alias("name"),
        F.when(F.col("_after_br"), F.lit("subgenre")).otherwise(F.lit("genre")).alias("level"),
        site_link(_href()).alias("link"),
    ).withColumn("entry", _entry_index().cast("int"))


def taxonomy(occurrences: DataFrame, keep: str = "last") -> DataFrame:
    """One row per category name: first position; level and link of its last (or first) occurrence."""
    pick = F.max_by if keep == "last" else F.min_by
    return occurrences.groupBy("name").agg(
        F.min("entry").alias("pos"),
        pick("level", "entry").alias("level"),
        pick("link", "entry").alias("link"),
    )


def subgenre_parents(occurrences: DataFrame) -> DataFrame:
    """Each occurrence with the nearest earlier genre under the same parent (subgenres only)."""
    earlier = Window.partitionBy("url", "parent_pos").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    heads = F.last(F.when(F.col("level") == "genre", F.col("name")), ignorenulls=True).over(earlier)
    return occurrences.select(
        F.col("entry").alias("pos"), "name",
        F.when(F.col("level") == "subgenre", heads).alias("parent"))


def _first_anchor_per_item(items: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each item ``(url, item_pos)``, its first ``<a>`` descendant.

    Anchors are joined to items through their ancestor positions: an equi join on
    (url, ancestor position), never a range join between the two sets.
    """
    up = anchors.select("url", F.col("pos").alias("a_pos"), "text", "attrs",
                        F.explode("path").alias("item_pos"))
    inside = up.join(items, ["url", "item_pos"])
    return inside.groupBy("url", "item_pos").agg(
        F.min_by(F.struct(F.col("a_pos"), F.col("text"), _href().alias("href")), "a_pos").alias("_a")) \
        .select("url", "item_pos", "_a.a_pos", "_a.text", "_a.href")


def listings(pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Numbered mix links of every genre listing page.

    The list is the first ``<ul id="catMixesList">`` after the first ``<h2 id="Mixes">``; each of
    its ``<li>`` children contributes its first anchor. ``elements`` may pass pages that were
    already parsed (with at least ``h2``, ``ul``, ``li`` and ``a``).
    """
    if elements is None:
        els = cut_lineage(page_elements(chosen_captures(pages), tags=["h2", "ul", "li", "a"]))
    else:
        els = elements.where(F.col("tag").isin("h2", "ul", "li", "a"))
    h2 = (els.where((F.col("tag") == "h2") & (F.col("attrs").getItem("id") == "Mixes"))
          .groupBy("url").agg(F.min("pos").alias("h2_pos")))
    lists = (els.where((F.col("tag") == "ul") & (F.col("attrs").getItem("id") == "catMixesList"))
             .join(h2, "url").where(F.col("pos") > F.col("h2_pos"))
             .groupBy("url").agg(F.min("pos").alias("ul_pos")))
    items = (els.where(F.col("tag") == "li").join(lists, "url")
             .where(F.col("parent_pos") == F.col("ul_pos"))
             .select("url", F.col("pos").alias("item_pos")))
    firsts = _first_anchor_per_item(items, els.where(F.col("tag") == "a"))
    numbered = firsts.withColumn("pos", (F.row_number().over(Window.partitionBy("url").orderBy("item_pos"))).cast("int"))
    genre = F.regexp_extract("url", r"/w/Category:([^?]*)", 1)
    mix_key = F.concat(F.lit("mix_"), F.col("pos").cast("string"))
    return numbered.select(
        "url", "pos", mix_key.alias("mix_key"),
        F.when(genre != "", genre).alias("genre"),
        F.concat(F.lower(F.when(genre != "", genre)), F.lit("_"), mix_key).alias("qualified_id"),
        site_link(F.col("href")).alias("link"),
        F.col("text").alias("title"),
    )


def tracklist_entries(pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Identified tracklist entries of the latest usable capture of every mix page (``elements``
    may pass those captures already parsed, with at least ``title`` and ``span``)."""
    if elements is not None:
        return entries_of_elements(elements.where(F.col("tag").isin("title", "span")))
    return tracklist_entries_of(chosen_captures(pages))


def tracklist_entries_of(captures: DataFrame) -> DataFrame:
    """Identified tracklist entries of the given captures ``(url, fetched_at, html)``."""
    return entries_of_elements(cut_lineage(page_elements(captures, tags=["title", "span"])))


def entries_of_elements(els: DataFrame) -> DataFrame:
    """Tracklist entries from parsed ``title`` and ``span`` elements, with the page's mix title.

    Entries are ``<span data-youtubeid>`` elements inside an ``<li>`` inside an ``<ol>``; a
    repeated id keeps its first position and the artist and title of its last occurrence.
    """
    titles = (els.where(F.col("tag") == "title").groupBy("url")
              .agg(F.min_by("text", "pos").alias("_title")))
    tags = F.col("path_tags")
    ol_at = F.array_position(tags, "ol")
    in_list = (ol_at > 0) & F.array_contains(F.slice(tags, F.greatest(ol_at + 1, F.lit(1)).cast("int"),
                                                      F.size(tags)), "li")
    spans = els.where((F.col("tag") == "span") & in_list & F.map_contains_key("attrs", "data-youtubeid"))
    spans = spans.select("url", "pos", F.col("attrs").getItem("data-youtubeid").alias("track_id"),
                         F.col("attrs").getItem("data-keywordsartist").alias("artist"),
                         F.col("attrs").getItem("data-keywordstitle").alias("title"),
                         "fetched_at")
    spans = spans.withColumn("entry", _entry_index().cast("int"))
    merged = spans.groupBy("url", "track_id").agg(
        F.min("entry").alias("pos"),
        F.max_by("artist", "entry").alias("artist"),
        F.max_by("title", "entry").alias("title"),
        F.max("fetched_at").alias("fetched_at"),
    )
    mix_title = F.substring_index(F.col("_title"), " | ", 1)
    return merged.join(titles, "url", "left").select(
        "url", "fetched_at", mix_title.alias("mix_title"), "pos", "track_id", "artist", "title")


def tracklist_map(entries: DataFrame) -> DataFrame:
    """One row per page with entries: mix title and a map id -> (artist, title)."""
    value = F.struct("artist", "title")
    return entries.groupBy("url").agg(
        F.first("mix_title").alias("mix_title"),
        F.map_from_entries(F.collect_list(F.struct("track_id", value))).alias("tracks"))


def fetch_manifest(entries: DataFrame, stems: DataFrame) -> DataFrame:
    """Well-formed video ids not in the library, with source URL, target path and listing pages."""
    wanted = entries.where(F.char_length("track_id") == VIDEO_ID_LENGTH).select("url", "track_id")
    missing = wanted.join(stems.select("track_id"), "track_id", "left_anti")
    return missing.groupBy("track_id").agg(F.count_distinct("url").alias("pages")).select(
        "track_id", video_url("track_id").alias("source_url"), library_target("track_id").alias("target_path"), "pages")


CHAIN_TAGS = ["a", "br", "h2", "ul", "li", "title", "span"]


def parsed_captures(pages: DataFrame, tags: list[str]) -> DataFrame:
    """The chosen captures parsed once into the given tags, materialised for several readers."""
    return cut_lineage(page_elements(chosen_captures(pages), tags=tags))


def link_chain(taxonomy_rows: DataFrame, listing_rows: DataFrame, pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Top-level genres -> their listed mix links, with whether each page is captured and its entries."""
    genres = taxonomy_rows.where(F.col("level") == "genre").select(F.col("name").alias("genre"))
    links = listing_rows.select("genre", "link").join(genres, "genre").distinct()
    captured = chosen_captures(pages).select(F.col("url").alias("link"), F.lit(True).alias("_cap"))
    counts = entries.groupBy(F.col("url").alias("link")).agg(F.count(F.lit(1)).alias("_n"))
    return (links.join(captured, "link", "left").join(counts, "link", "left")
            .select("genre", "link", F.coalesce("_cap", F.lit(False)).alias("captured"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("entries")))


def list_links(pages: DataFrame, url_mark: str = ARTIST_INDEX_MARK) -> DataFrame:
    """First anchor of each ``<li>``: its text -> its href, first position and last link per text."""
    chosen = chosen_captures(pages.where(F.col("url").contains(url_mark)))
    els = cut_lineage(page_elements(chosen, tags=["li", "a"]))
    items = els.where(F.col("tag") == "li").select("url", F.col("pos").alias("item_pos"))
    firsts = _first_anchor_per_item(items, els.where(F.col("tag") == "a"))
    kept = firsts.withColumn("entry", (F.row_number().over(Window.partitionBy("url").orderBy("item_pos")) - 1))
    return kept.groupBy("url", "text").agg(
        F.min("entry").cast("int").alias("pos"), F.max_by("href", "entry").alias("link"))


def artists(pages: DataFrame, css_class: str = "artist") -> DataFrame:
    """Distinct stripped texts of elements whose class list contains ``css_class``, with page counts."""
    els = page_elements(chosen_captures(pages), with_attr="class")
    classes = F.split(F.coalesce(F.col("attrs").getItem("class"), F.lit("")), r"[ \t\n\r\f]+")
    marked = els.where(F.array_contains(classes, css_class))
    name = F.regexp_replace("text", r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+$", "")
    return (marked.select(name.alias("name"), "url").where(F.col("name") != "")
            .groupBy("name").agg(F.count_distinct("url").alias("pages")))


def artist_queries(artist_rows: DataFrame) -> DataFrame:
    """One search URL per artist name; only spaces are escaped, as ``+``."""
    return artist_rows.select("name", search_url("name").alias("query_url"))


def tracklist_consistency(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Catalog tracklist (latest record of each url) against the tracklist captured from its page."""
    latest = (catalog.where(F.col("url").isNotNull())
              .groupBy("url").agg(F.max_by("src_pos", F.struct("captured_at", "src_pos")).alias("src_pos")))
    cat_ids = (catalog.join(latest, ["url", "src_pos"])
               .select("url", F.explode(F.col("tracklist").getField("id")).alias("track_id"))
               .where(F.col("track_id").isNotNull()).distinct()
               .withColumn("_c", F.lit(True)))
    page_ids = entries.select("url", "track_id").distinct().withColumn("_p", F.lit(True))
    both_sides = latest.select("url").join(entries.select("url").distinct(), "url")
    flags = cat_ids.join(page_ids, ["url", "track_id"], "full_outer").join(both_sides, "url")
    c, p = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    counts = flags.groupBy("url").agg(
        F.count(F.when(c, F.lit(1))).alias("catalog_ids"),
        F.count(F.when(p, F.lit(1))).alias("page_ids"),
        F.count(F.when(c & p, F.lit(1))).alias("both"),
        F.count(F.when(c & ~p, F.lit(1))).alias("only_catalog"),
        F.count(F.when(p & ~c, F.lit(1))).alias("only_page"),
    )
    zero = F.lit(0).cast("long")
    return both_sides.join(counts, "url", "left").select(
        "url", *[F.coalesce(n, zero).alias(n) for n in ["catalog_ids", "page_ids", "both", "only_catalog", "only_page"]])


def taxonomy_catalog_match(taxonomy_rows: DataFrame, catalog_genres: DataFrame) -> DataFrame:
    """Decoded taxonomy names matched to catalog genres (full outer, exact text), mixes per genre."""
    names = (taxonomy_rows.select(decode_category("name").alias("genre"), "level", "pos")
             .groupBy("genre").agg(F.min_by("level", "pos").alias("level")))
    counts = catalog_genres.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("mixes"))
    return (names.join(counts, "genre", "full_outer")
            .select("genre", "level", F.coalesce("mixes", F.lit(0)).cast("long").alias("mixes")))


def named_genres(names: DataFrame, taxonomy_rows: DataFrame, listing_rows: DataFrame, pages: DataFrame,
                 entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tracklist entries of the mixes listed in the genres called ``names``; names the taxonomy lacks; pages to capture.

    Names match exactly and undecoded, at either level, and count once. A mix listed in several of the genres
    stands under each of them. ``listing_rows``, ``entries`` and ``taxonomy_rows`` should be materialised.
    """
    wanted = names.select(F.col("name").alias("genre")).distinct()
    known = taxonomy_rows.select(F.col("name").alias("genre"))
    links = listing_rows.where("link IS NOT NULL").join(wanted.join(known, "genre", "left_semi"), "genre").select("genre", "link").distinct()
    found = links.join(entries.withColumnRenamed("url", "link"), "link").select(
        "genre", "link", "mix_title", "pos", "track_id", "artist", "title")
    captured = pages.where(usable(pages)).select(F.col("url").alias("link"))
    return found, wanted.join(known, "genre", "left_anti"), links.join(captured, "link", "left_anti")


def balanced_crawl(listing_rows: DataFrame, pages: DataFrame, goal: int) -> DataFrame:
    """``(genre, link, captured, to_fetch)``: listed mix pages to capture next, so that each genre comes to ``goal`` captured mixes.

    Which pages are chosen depends on a hash of their links, so the same input gives the same choice. A mix
    listed in two genres counts in both. At most ``goal`` links of a genre pass the first, partial ranking.
    """
    captured = pages.where(usable(pages)).select(F.col("url").alias("link"), F.lit(True).alias("captured")).distinct()
    links = (listing_rows.where("genre IS NOT NULL AND link IS NOT NULL").select("genre", "link").distinct()
             .join(captured, "link", "left"))
    counts = links.groupBy("genre").agg(F.count("captured").alias("captured"), F.count(F.lit(1)).alias("listed"))
    needs = counts.select("genre", "captured", F.greatest(F.lit(0).cast("long"), F.least(
        goal - F.col("captured"), F.col("listed") - F.col("captured"))).alias("to_fetch"))
    order = Window.partitionBy("genre").orderBy(F.xxhash64("link"), "link")
    first = links.where("captured IS NULL").drop("captured").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= goal)
    return first.join(needs, "genre").where("nth <= to_fetch").select("genre", "link", "captured", "to_fetch")


def refreshed_catalog(raw: DataFrame, entries: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """One row per mix page url: its latest catalog record or the tracklist captured from the page, whichever is newer.

    A record without a genre takes the first (decoded) one that lists its page.
    """
    record = F.struct("mix_id", "mix_title", genre_of("tags").alias("genre"), "tracklist", "captured_at")
    records = raw.where("url IS NOT NULL").groupBy("url").agg(F.max_by(record, F.struct("captured_at", "src_pos")).alias("r"))
    track = F.struct("pos", F.struct(F.col("track_id").alias("id"), F.concat("artist", F.lit(" - "), "title").alias("title")).alias("track"))
    captured = entries.groupBy("url").agg(F.struct(
        F.max("fetched_at").alias("fetched_at"), F.max("mix_title").alias("mix_title"),
        F.array_sort(F.collect_list(track)).getField("track").alias("tracklist")).alias("p"))
    listed = listing_rows.groupBy(F.col("link").alias("url")).agg(F.min(decode_category("genre")).alias("listed_genre"))
    both = records.join(captured, "url", "full_outer").join(listed, "url", "left")
    newer = F.col("p").isNotNull() & (F.col("r").isNull() | (F.col("p.fetched_at") > F.col("r.captured_at")))

    def either(page: str, catalog: str) -> Column:
        return F.when(newer, F.col(page)).otherwise(F.col(catalog))

    return both.select("url", F.when(newer, "page").otherwise("catalog").alias("source"),
                       either("p.fetched_at", "r.captured_at").alias("updated_at"), "r.mix_id",
                       either("p.mix_title", "r.mix_title").alias("mix_title"), F.coalesce("r.genre", "listed_genre").alias("genre"),
                       either("p.tracklist", "r.tracklist").alias("tracklist"))
