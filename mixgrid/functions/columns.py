"""Column helpers: every one is a built-in Spark expression, so it stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public site addresses that links and search URLs are built from.
SITE_BASE = "https://mixes.example.org"
CATEGORY_PREFIX = "/w/Category:"
SEARCH_URL = "https://mixes.example.org/index.php?search="
VIDEO_URL = "https://video.example.com/watch?v="
LIBRARY_ROOT = "/srv/djlib/"
FEATURE_ROOT = "/features"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_of(tags="tags") -> Column:
    """Key of the last tag with every ``Category:`` removed; null for a null or empty list."""
    last = F.try_element_at(_c(tags), F.lit(-1))
    return F.replace(last.getField("key"), F.lit("Category:"), F.lit(""))


def year_of(title="mix_title") -> Column:
    """The first four characters of the title when they are four ASCII digits, else null."""
    head = F.substring(_c(title), 1, 4)
    return F.when(head.rlike(r"\A[0-9]{4}\z"), head.cast("int"))


def starts_with_year(title="mix_title") -> Column:
    """Whether the title starts with four ASCII digits (false for null titles)."""
    return F.coalesce(F.substring(_c(title), 1, 4).rlike(r"\A[0-9]{4}\z"), F.lit(False))


def track_ids_of(tracklist="tracklist") -> Column:
    """Ids of a tracklist in order, nulls and repeats kept; null for a null list.

    A field extraction over the array (not a lambda), so the scan prunes the titles away.
    """
    return _c(tracklist).getField("id")


def file_name_of(path="path") -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_c(path), "/", -1)


def stem_of_name(name) -> Column:
    """Name cut before its last dot, unless that dot is the first character (then the whole name)."""
    return F.regexp_replace(_c(name), r"(?s)^(.+)\.[^.]*$", "$1")


def stem_of(path="path") -> Column:
    """Library stem of a path: its file name cut before the last dot (a leading dot is kept)."""
    return stem_of_name(file_name_of(path))


def cut_last_dot(name) -> Column:
    """Name cut before its last dot (the whole name when it has none)."""
    return F.regexp_replace(_c(name), r"(?s)\.[^.]*$", "")


def ext_of_name(name) -> Column:
    """Text after the last dot; null when the name has none."""
    n = _c(name)
    return F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", -1))


def first_dot_id(name) -> Column:
    """Name up to its first dot: the legacy reading rule for feature file names."""
    return F.substring_index(_c(name), ".", 1)


def strip_suffix(name, width: int = 8) -> Column:
    """Drops a fixed-width suffix counted in characters; short names give the empty string."""
    n = _c(name)
    return F.when(F.char_length(n) > width, F.left(n, F.char_length(n) - F.lit(width))).otherwise(F.lit(""))


def site_link(href) -> Column:
    """Absolute link of a site-relative ``href``."""
    return F.concat(F.lit(SITE_BASE), _c(href))


def video_url(track_id) -> Column:
    """Watch URL of a video id."""
    return F.concat(F.lit(VIDEO_URL), _c(track_id))


def library_target(track_id) -> Column:
    """Library path a fetched track is stored under."""
    return F.concat(F.lit(LIBRARY_ROOT), _c(track_id), F.lit(".mp3"))


def train_folder(mix_id, feature_type: str = "mel") -> Column:
    """``/features/<type>/train/<mix_id>/``; null when the mix id is null."""
    return F.concat(F.lit(f"{FEATURE_ROOT}/{feature_type}/train/"), _c(mix_id), F.lit("/"))


def test_folder(feature_type: str = "mel") -> Column:
    """Feature folder of library tracks that belong to no mix."""
    return F.lit(f"{FEATURE_ROOT}/{feature_type}/test/")


def search_url(name) -> Column:
    """Search URL of an artist: only spaces are escaped, as ``+``."""
    return F.concat(F.lit(SEARCH_URL), F.translate(_c(name), " ", "+"))



def decode_category(name) -> Column:
    """Category link name as a catalog genre: percent escapes read as UTF-8, ``_`` as a space."""
    return F.translate(F.coalesce(F.try_url_decode(F.regexp_replace(_c(name), r"\+", "%2B")), _c(name)), "_", " ")
