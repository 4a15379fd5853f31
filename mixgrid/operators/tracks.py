"""One record per track from all tables that know it, and which tracks to play after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.functions.columns import genre_of, stem_of, stem_of_name, track_ids_of
from mixgrid.operators.catalog import latest_capture
from mixgrid.operators.coplay import transitions
from mixgrid.operators.playlists import BAND_HIGH, BAND_LOW, usable_tempos
from mixgrid.session import cut_lineage


def track_database(raw: DataFrame, library: DataFrame, tempos: DataFrame) -> DataFrame:
    """Every track that the latest captures of the mixes play: title, mixes, genres, plays, library files and tempo.

    Catalog entries, titles, files and tempos meet in one aggregate by track. Each task first reduces its own
    rows to one per track, so a track that a large share of all mixes play arrives as a few rows, not as
    all its plays. The title is that of the track's first occurrence in the whole catalog.
    """
    mixes = latest_capture(raw.select("mix_id", "captured_at", "src_pos", genre_of("tags").alias("genre"),
                                      track_ids_of("tracklist").alias("ids")), ["genre", "ids"])
    plays = mixes.select("mix_id", "genre", F.explode("ids").alias("track_id"))
    titles = (raw.select("src_pos", F.posexplode("tracklist").alias("pos", "entry"))
              .select(F.col("entry.id").alias("track_id"), "entry.title", F.struct("src_pos", "pos").alias("seen_at")))
    files = library.select(stem_of("path").alias("track_id"), "path")
    tagged = usable_tempos(tempos).select(stem_of_name("file").alias("track_id"), "file", "bpm")
    facts = plays
    for source in (titles, files, tagged):
        facts = facts.unionByName(source, allowMissingColumns=True)
    return facts.where("track_id IS NOT NULL").groupBy("track_id").agg(
        F.min_by("title", "seen_at").alias("title"),
        F.array_sort(F.collect_set("mix_id")).alias("mix_ids"), F.array_sort(F.collect_set("genre")).alias("genres"),
        F.count("mix_id").alias("plays"), F.count("path").alias("files"), F.min_by("bpm", "file").alias("bpm"),
    ).where("plays > 0")


def playable_tracks(database: DataFrame) -> DataFrame:
    """``(track_id, bpm)`` of the tracks with a library file and a tempo."""
    return database.where("files >= 1 AND bpm IS NOT NULL").select("track_id", "bpm")


def next_tracks(raw: DataFrame, database: DataFrame, k: int = 5) -> DataFrame:
    """For each playable track, the ``k`` playable ones in its tempo band that mixes most often play right after it.

    ``database`` is a stored ``track_database``; a track is playable when it has a file and a tempo. Ties go to
    the smaller id. Recaptured mixes count once. Transitions are counted before they meet the tempos, and the
    ranking keeps ``k`` rows per track in every task before its shuffle.
    """
    playable = playable_tracks(database)
    pairs = transitions(latest_capture(raw, ["tracklist"])).where("from_track <> to_track")
    tempo, next_tempo = F.col("bpm"), F.col("next_bpm")
    candidates = (pairs.join(playable.withColumnRenamed("track_id", "from_track"), "from_track")
                  .join(playable.select(F.col("track_id").alias("to_track"), F.col("bpm").alias("next_bpm")), "to_track")
                  .where((next_tempo >= BAND_LOW * tempo) & (next_tempo <= BAND_HIGH * tempo)))
    order = Window.partitionBy("from_track").orderBy(F.desc("transitions"), "to_track")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("from_track").alias("track_id"), "rank", F.col("to_track").alias("next_track"), "transitions", "next_bpm"))


def backtest(raw: DataFrame, database: DataFrame, cutoff: dt.datetime, k: int = 5) -> DataFrame:
    """How often later mixes really played one of the ``k`` recommended tracks next, per genre.

    Recommendations are ``next_tracks`` of the mixes whose latest capture is before ``cutoff``; the others are the
    test. ``popular_hits`` is what naming the ``k`` most played next tracks of the past everywhere would have hit.
    """
    mixes = latest_capture(raw.withColumn("genre", genre_of("tags")), ["captured_at", "src_pos", "genre", "tracklist"])
    past, later = mixes.where(F.col("captured_at") < F.lit(cutoff)), mixes.where(F.col("captured_at") >= F.lit(cutoff))
    playable = playable_tracks(database).select("track_id")

    def playable_pairs(pairs: DataFrame) -> DataFrame:
        for end in ("from_track", "to_track"):
            pairs = pairs.join(playable.withColumnRenamed("track_id", end), end, "left_semi")
        return pairs.where("from_track <> to_track")

    advised = next_tracks(past, database, k).select(
        F.col("track_id").alias("from_track"), F.col("next_track").alias("to_track"), F.lit(True).alias("advised"))
    popular = (playable_pairs(transitions(past)).groupBy("to_track").agg(F.sum("transitions").alias("n"))
               .orderBy(F.desc("n"), "to_track").limit(k).select("to_track", F.lit(True).alias("popular")))
    played = playable_pairs(transitions(later, by=("genre",))).join(advised, ["from_track", "to_track"], "left").join(popular, "to_track", "left")

    def plays(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("transitions"))), F.lit(0).cast("long"))

    counts = played.groupBy("genre").agg(F.sum("transitions").alias("pairs"), plays("advised").alias("hits"), plays("popular").alias("popular_hits"))
    return counts.select("genre", "pairs", "hits", (F.col("hits") / F.col("pairs")).alias("hit_rate"), "popular_hits")


def inferred_genres(raw: DataFrame, not_genres: tuple[str, ...]) -> DataFrame:
    """The genre that its tracks suggest for every mix that has none, or only a tag of ``not_genres``.

    A track votes for the genre of most mixes that list it. Votes are counted per track first, so a track in
    very many mixes is one row when it meets the mixes in need.
    """
    mixes = latest_capture(raw.select("mix_id", "captured_at", "src_pos", genre_of("tags").alias("genre"),
                                      F.array_distinct(track_ids_of("tracklist")).alias("ids")), ["genre", "ids"])
    usable = F.col("genre").isNotNull() & ~F.col("genre").isin(*not_genres)
    plays = mixes.select("mix_id", "genre", F.explode("ids").alias("track_id")).where("track_id IS NOT NULL")

    def most_frequent(counts: DataFrame, key: str) -> DataFrame:
        best = counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), "vote")).alias("best"), F.sum("n").alias("voters"))
        return best.select(key, "best.vote", (-F.col("best.n")).alias("votes"), "voters")

    by_track = plays.where(usable).groupBy("track_id", F.col("genre").alias("vote")).agg(F.count(F.lit(1)).alias("n"))
    votes = cut_lineage(most_frequent(by_track, "track_id").select("track_id", "vote"))
    needy = ~F.coalesce(usable, F.lit(False))
    by_mix = plays.where(needy).join(votes, "track_id").groupBy("mix_id", "vote").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    return mixes.where(needy).join(most_frequent(by_mix, "mix_id"), "mix_id", "left").select(
        "mix_id", F.col("genre").alias("tag_genre"), F.col("vote").alias("inferred_genre"),
        F.coalesce("votes", none).alias("votes"), F.coalesce("voters", none).alias("voters"))
