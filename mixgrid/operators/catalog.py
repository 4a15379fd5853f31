"""Catalog cleaning and matching of tracklists to the audio library.

Library matching is a semi join of exploded tracklist entries against the distinct library stems,
shuffled on ``track_id`` where the stems are too many to broadcast. A hot track (one id can hold a large
share of all entries) is then split by AQE's skew-join handling. Spark only does so if both sides are
shuffled for the join itself, so the stem table is materialised first instead of being aggregated
in the same plan. It holds one row per key, so splitting never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.functions.columns import genre_of, stem_of, track_ids_of, train_folder, year_of
from mixgrid.operators.ordering import fill_forward, global_position
from mixgrid.session import cut_lineage


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Raw catalog records -> clean mixes: genre, carried-forward year and plain id lists.

    The year is filled over the whole table in file order before any filter is applied.
    """
    base = raw.select(
        "src_pos", "mix_id",
        genre_of("tags").alias("genre"),
        year_of("mix_title").alias("_title_year"),
        "tracks_identified", "tracks_total",
        track_ids_of("tracklist").alias("tracklist"),
    )
    filled = fill_forward(base, "src_pos", "_title_year", "year")
    return filled.select("src_pos", "mix_id", "genre", "year", "tracks_identified", "tracks_total", "tracklist")


def library_stems(library: DataFrame) -> DataFrame:
    """One row per library stem: ``track_id``, number of files and the smallest path. Materialised, see above."""
    return cut_lineage(library.select(stem_of("path").alias("track_id"), "path")
                       .groupBy("track_id")
                       .agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("input_path")))


def tracklist_entries(df: DataFrame, ids_col: str = "tracklist", keep: list[str] | None = None) -> DataFrame:
    """One row per non-null id of an id list, with its 0-based list position ``track_pos``."""
    cols = ["src_pos"] + (keep or [])
    return (df.select(*cols, F.posexplode(ids_col).alias("track_pos", "track_id"))
            .where(F.col("track_id").isNotNull()))


def on_disk(entries: DataFrame, stems: DataFrame) -> DataFrame:
    """Entries whose id equals a library stem (semi join; two files of one stem count once)."""
    return entries.join(stems.select("track_id"), "track_id", "left_semi")


def available_files(clean: DataFrame, stems: DataFrame) -> DataFrame:
    """Per ``src_pos`` with at least one match: the matching ids in list order, repeats kept."""
    matched = on_disk(tracklist_entries(clean), stems)
    return (matched.groupBy("src_pos")
            .agg(F.sort_array(F.collect_list(F.struct("track_pos", "track_id"))).alias("_matched"))
            .select("src_pos", F.col("_matched.track_id").alias("available_files")))


def mixes_with_files(clean: DataFrame, stems: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Clean mixes with their tracks on disk; inclusive optional bounds; renumbered by file order."""
    out = (clean.join(available_files(clean, stems), "src_pos")
           .withColumn("files_count", F.size("available_files")))
    if lo is not None:
        out = out.where(F.col("files_count") >= lo)
    if hi is not None:
        out = out.where(F.col("files_count") <= hi)
    out = global_position(cut_lineage(out), "src_pos", "mix_pos")
    return out.select("src_pos", "mix_pos", "mix_id", "genre", "year", "tracks_identified", "tracks_total",
                      "tracklist", "available_files", "files_count")


def available_occurrences(records: DataFrame, stems: DataFrame, keep: list[str] | None = None,
                          stem_cols: list[str] | None = None) -> DataFrame:
    """One row per tracklist id found on disk: ``track_pos`` is its 0-based place among the
    record's matches (its index in ``available_files``); ``keep`` columns ride along, and
    ``stem_cols`` of the matching stem are attached by the same join.

    Stems are unique per id, so the inner join both filters and attaches. The numbering window is
    partitioned by ``src_pos``, so a partition is one record's list.
    """
    entries = tracklist_entries(records, keep=keep)
    if stem_cols:
        matched = entries.join(stems.select("track_id", *stem_cols), "track_id")
    else:
        matched = on_disk(entries, stems)
    w = Window.partitionBy("src_pos").orderBy("track_pos")
    return matched.withColumn("track_pos", (F.row_number().over(w) - 1).cast("int"))


def tracks_table(clean: DataFrame, stems: DataFrame, feature_type: str = "mel") -> DataFrame:
    """One row per available occurrence, with the audio path and the feature folder of its mix."""
    occ = available_occurrences(clean, stems, keep=["genre", "mix_id"], stem_cols=["input_path"])
    return occ.select("src_pos", "track_pos", "track_id", "genre", "mix_id",
                      "input_path", train_folder("mix_id", feature_type).alias("output_path"))


def files_per_mix(raw: DataFrame, stems: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``files_count`` per record with at least one track on disk, without building the lists.

    Extra raw-record columns in ``keep`` (expressions allowed via ``select`` beforehand) ride along.
    """
    entries = (raw.select("src_pos", *(keep or []), F.explode(track_ids_of("tracklist")).alias("track_id"))
               .where(F.col("track_id").isNotNull()))
    return (on_disk(entries, stems)
            .groupBy("src_pos", *(keep or []))
            .agg(F.count(F.lit(1)).cast("int").alias("files_count")))


def genre_file_report(raw: DataFrame, library: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Mixes and available file occurrences per genre, over mixes whose files_count is in bounds.

    Genre rides along the exploded entries, so the per-mix count needs no join back to the
    catalog; both aggregates combine map-side before their shuffle.
    """
    tagged = raw.select("src_pos", genre_of("tags").alias("genre"), "tracklist").where(F.col("genre").isNotNull())
    per_mix = files_per_mix(tagged, library_stems(library), keep=["genre"])
    if lo is not None:
        per_mix = per_mix.where(F.col("files_count") >= lo)
    if hi is not None:
        per_mix = per_mix.where(F.col("files_count") <= hi)
    return per_mix.groupBy("genre").agg(
        F.count(F.lit(1)).alias("mix_count"),
        F.sum("files_count").cast("long").alias("files_count"),
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Records with genre and id list but without the year fill (for jobs that do not need it)."""
    return raw.select("src_pos", "mix_id", genre_of("tags").alias("genre"), track_ids_of("tracklist").alias("tracklist"))


def latest_capture(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null ``mix_id``: the record with the latest ``captured_at``, ties to the
    larger ``src_pos``. ``max_by`` combines map-side, so a mix with very many recaptures does not
    gather its records in one task.
    """
    order = F.struct("captured_at", "src_pos")
    payload = F.struct(*[F.col(c) for c in columns])
    return (records.where(F.col("mix_id").isNotNull())
            .groupBy("mix_id")
            .agg(F.max_by(payload, order).alias("_latest"))
            .select("mix_id", "_latest.*"))
