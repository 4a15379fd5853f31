"""Catalog reports: counts, distributions, profiles and top/bottom lists.

Aggregates are partial + final hash aggregates, so a hot genre or track is combined map-side
before it is shuffled. Distinct counts use Spark's expand rewrite, which first shuffles on the
(group, value) pair and so spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.functions.columns import file_name_of, first_dot_id, genre_of, stem_of_name, strip_suffix, track_ids_of
from mixgrid.operators.catalog import tracklist_entries
from mixgrid.session import cut_lineage


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null value of ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def summary_of_files(per_mix: DataFrame) -> DataFrame:
    """One row: mixes, sum / min / max of files_count and distinct non-null genres."""
    return per_mix.agg(
        F.count(F.lit(1)).alias("mixes"),
        F.sum("files_count").cast("long").alias("files_total"),
        F.min("files_count").cast("int").alias("files_min"),
        F.max("files_count").cast("int").alias("files_max"),
        F.count_distinct("genre").alias("genres"),
    )


def extremes(report: DataFrame, metric: str, name: str, k: int) -> DataFrame:
    """Top ``k`` and bottom ``k`` rows of ``report`` by ``metric`` desc, ``name`` asc.

    Both sides are listed in that same descending order; each uses a distributed top-k
    (``TakeOrderedAndProject``), and the numbering windows see at most ``k`` rows.
    """
    report = cut_lineage(report)
    top = report.orderBy(F.col(metric).desc(), F.col(name).asc()).limit(k)
    bottom = report.orderBy(F.col(metric).asc(), F.col(name).desc()).limit(k)
    order = Window.orderBy(F.col(metric).desc(), F.col(name).asc())
    return (top.withColumn("side", F.lit("top")).withColumn("position", F.row_number().over(order))
            .unionByName(bottom.withColumn("side", F.lit("bottom")).withColumn("position", F.row_number().over(order))))


def genre_extremes(report: DataFrame, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` genres by mix count with an upper-cased report line."""
    ext = extremes(report, "mix_count", "genre", k)
    return ext.select(
        "side", F.col("position").cast("int").alias("position"), "genre", "mix_count",
        F.concat(F.upper("genre"), F.lit(": "), F.col("mix_count").cast("string")).alias("genre_line"),
    )


def head_tail(raw: DataFrame, k: int = 5) -> DataFrame:
    """First and last ``k`` records in file order, both numbered ascending by position.

    The two cut-off positions come from a top-k over the position column alone; the records are
    then read with a position filter that Parquet statistics push down to skip row groups.
    """
    cols = ["src_pos", "mix_id", "mix_title"]
    pos = raw.select("src_pos")
    first = [r[0] for r in pos.orderBy("src_pos").limit(k).collect()]
    last = [r[0] for r in pos.orderBy(F.col("src_pos").desc()).limit(k).collect()]
    if not first:
        return raw.sparkSession.createDataFrame([], "side STRING, position INT, src_pos BIGINT, mix_id STRING, "
                                                    "mix_title STRING")
    edge = raw.where((F.col("src_pos") <= max(first)) | (F.col("src_pos") >= min(last))).select(*cols)
    head = edge.where(F.col("src_pos") <= max(first))
    tail = edge.where(F.col("src_pos") >= min(last))
    order = Window.orderBy("src_pos")
    return (head.withColumn("side", F.lit("head")).withColumn("position", F.row_number().over(order))
            .unionByName(tail.withColumn("side", F.lit("tail")).withColumn("position", F.row_number().over(order)))
            .select("side", F.col("position").cast("int").alias("position"), *cols))


def track_totals(raw: DataFrame) -> DataFrame:
    """Entries, identified / unidentified entries, distinct ids and entries of repeated ids.

    One grouping by id (null ids form one group) and one global aggregate, no join.
    """
    per_id = (raw.select(F.explode(track_ids_of("tracklist")).alias("track_id"))
              .groupBy("track_id").agg(F.count(F.lit(1)).alias("n")))
    known = F.col("track_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("entries"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("long").alias("identified"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("long").alias("unidentified"),
        F.count(F.when(known, F.lit(1))).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(known & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("long").alias("repeated_entries"),
    )


def repeated(occurrences: DataFrame, key: str = "track_id", name: str = "occurrences", at_least: int = 2) -> DataFrame:
    """Every row whose ``key`` occurs at least ``at_least`` times, with that count.

    Counts come from a partial aggregate joined back on the key, not from a window over the key,
    so a hot key is never sorted in one task.
    """
    counts = occurrences.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= at_least)
    return occurrences.join(counts, key)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max of each column's non-null values.

    Columns are unpivoted to (column_name, value); ``percentile`` is exact with linear
    interpolation and keeps one counter per distinct value, small for counts and years.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", 0.25).alias("q25"),
        F.percentile("value", 0.5).alias("q50"),
        F.percentile("value", 0.75).alias("q75"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return (names.join(F.broadcast(stats), "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max"))


def null_profile(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Non-null and null counts of every column, from one pass over the table."""
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns])
    long = counts.unpivot(["_rows"], columns, "column_name", "non_null")
    return long.select("column_name", "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"))


def filter_identified_ratio(raw: DataFrame, threshold_num: int = 1, threshold_den: int = 2) -> DataFrame:
    """Records with identified / total strictly above num / den, tested in exact integer arithmetic."""
    a = F.col("tracks_identified").cast("long")
    b = F.col("tracks_total").cast("long")
    above = F.when(b > 0, a * threshold_den > b * threshold_num).when(b < 0, a * threshold_den < b * threshold_num)
    return (raw.where(above)
            .select("src_pos", "mix_id", "tracks_identified", "tracks_total",
                    (F.col("tracks_identified").cast("double") / F.col("tracks_total").cast("double")).alias("ratio")))


def exclude_genres(records: DataFrame, excluded: list[str]) -> DataFrame:
    """Records whose genre is not in ``excluded`` (exact match); null genres are kept."""
    return records.where(F.coalesce(~F.col("genre").isin(excluded), F.lit(True)))


def select_genres(records: DataFrame, genres: list[str]) -> DataFrame:
    """Records of the listed genres with the list position; one scan, joined to the short list."""
    listed = records.sparkSession.createDataFrame(list(enumerate(genres)), "list_pos INT, genre STRING")
    return records.join(F.broadcast(listed), "genre").select("list_pos", "src_pos", "mix_id", "genre")


def wanted_ids(raw: DataFrame) -> DataFrame:
    """Distinct non-null tracklist ids of the catalog."""
    return (raw.select(F.explode(track_ids_of("tracklist")).alias("track_id"))
            .where(F.col("track_id").isNotNull()).distinct())


def tracks_present(raw: DataFrame, stems: DataFrame) -> DataFrame:
    """Distinct wanted ids equal to a library stem, with that stem's file count."""
    return wanted_ids(raw).join(stems.select("track_id", "files"), "track_id")


def tracks_missing(raw: DataFrame, stems: DataFrame) -> DataFrame:
    """Distinct wanted ids equal to no library stem, with the records listing them."""
    entries = tracklist_entries(raw.select("src_pos", track_ids_of("tracklist").alias("tracklist")))
    missing = entries.join(stems.select("track_id"), "track_id", "left_anti")
    return missing.groupBy("track_id").agg(F.count_distinct("src_pos").alias("mixes"))


def track_dictionary(raw: DataFrame) -> DataFrame:
    """Title of each id's first occurrence (smallest src_pos, then list position) and the number
    of distinct spellings."""
    entries = (raw.select("src_pos", F.posexplode("tracklist").alias("pos", "t"))
               .select("src_pos", "pos", F.col("t.id").alias("track_id"), F.col("t.title").alias("title"))
               .where(F.col("track_id").isNotNull()))
    return entries.groupBy("track_id").agg(
        F.min_by("title", F.struct("src_pos", "pos")).alias("title"),
        F.count_distinct("title").alias("titles"),
    )


def file_ids(library: DataFrame) -> DataFrame:
    """First-dot and last-dot readings of every library file name."""
    name = file_name_of("path")
    return (library.select("path", name.alias("file_name"))
            .select("path", "file_name", first_dot_id("file_name").alias("first_dot_id"),
                    stem_of_name("file_name").alias("last_dot_id"))
            .withColumn("differs", F.col("first_dot_id") != F.col("last_dot_id")))


def strip_suffix_ids(library: DataFrame, raw: DataFrame, width: int = 8) -> DataFrame:
    """Ids read by dropping a fixed suffix from file names, flagged when some tracklist wants them."""
    ids = (library.select(strip_suffix(file_name_of("path"), width).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("files")))
    wanted = wanted_ids(raw).select(F.col("track_id").alias("id"), F.lit(True).alias("_wanted"))
    return (ids.join(wanted, "id", "left")
            .select("id", "files", F.coalesce("_wanted", F.lit(False)).alias("wanted")))


def label_examples(occurrences: DataFrame) -> DataFrame:
    """Genre of each track's first available occurrence, and the mixes it appears in."""
    first = F.min(F.struct("src_pos", "track_pos", "genre"))
    return occurrences.groupBy("track_id").agg(first.alias("_first"), F.count_distinct("mix_id").alias("mixes")) \
        .select("track_id", F.col("_first.src_pos").alias("first_src_pos"),
                F.col("_first.track_pos").alias("first_track_pos"), F.col("_first.genre").alias("genre_label"), "mixes")


def coverage_by_genre(raw: DataFrame, stems: DataFrame) -> DataFrame:
    """Identified entries per genre and how many of them (and of their distinct ids) are on disk."""
    entries = (raw.select(genre_of("tags").alias("genre"), F.explode(track_ids_of("tracklist")).alias("track_id"))
               .where(F.col("genre").isNotNull() & F.col("track_id").isNotNull()))
    flagged = entries.join(stems.select("track_id", F.lit(True).alias("_on")), "track_id", "left")
    on = F.col("_on").isNotNull()
    out = flagged.groupBy("genre").agg(
        F.count(F.lit(1)).alias("identified"),
        F.count(F.when(on, F.lit(1))).alias("on_disk"),
        F.count_distinct("track_id").alias("distinct_ids"),
        F.count_distinct(F.when(on, F.col("track_id"))).alias("distinct_on_disk"),
    )
    return out.withColumn("coverage", F.try_divide(F.col("on_disk").cast("double"), F.col("identified").cast("double")))


def approx_tracks_per_genre(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and HyperLogLog++ distinct ids per genre, in a single pass without a join.

    ``posexplode_outer`` keeps records with empty lists; the first element (or the lone null row)
    counts the record.
    """
    rows = (raw.select(genre_of("tags").alias("genre"),
                       F.posexplode_outer(track_ids_of("tracklist")).alias("pos", "track_id"))
            .where(F.col("genre").isNotNull()))
    return rows.groupBy("genre").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("mixes"),
        F.approx_count_distinct("track_id", rsd).alias("approx_tracks"),
    )


def balanced_sample(records: DataFrame, per_group: int = 100, group: str = "genre", salt: str = "") -> DataFrame:
    """Up to ``per_group`` records of each group, picked by a salted hash of src_pos (repeatable).

    ``row_number() <= k`` over a hash order is planned as a window group limit, which keeps only
    ``k`` rows per group in every map partition before the shuffle, so a hot group never gathers
    all of its rows in one task. Group sizes come from a partial aggregate joined back.
    """
    h = F.xxhash64(F.lit(salt), F.col("src_pos"))
    w = Window.partitionBy(group).orderBy(h, F.col("src_pos"))
    keyed = records.where(F.col(group).isNotNull())
    picked = keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_group)
    sizes = keyed.groupBy(group).agg(F.count(F.lit(1)).alias("genre_mixes"))
    return picked.join(sizes, group).select("src_pos", group, "genre_mixes")
