"""Co-occurrence jobs: tracks played together, mixes sharing tracks, track-to-track transitions.

Sets are per record (one catalog row), so pairs inside a record are bounded by that row. Pairs
*across* records are never formed by grouping on a track: a hot track can sit in a large share
of all records. ``similar_mixes`` splits tracks by document frequency:

* a cold track (in at most ``hot_threshold`` records) pairs its records directly;
* for hot tracks, every record contributes each non-empty subset of its hot tracks, and only the
  ``k + 1`` records with the smallest ``src_pos`` are kept per subset (a window group limit,
  applied map-side). A record ``b`` left out of the subset it shares with ``a`` has at least ``k``
  other records sharing at least as much with ``a`` and a smaller position, so it cannot be in
  ``a``'s top ``k``: the answer stays exact;
* records with more than ``max_hot`` hot tracks (where subsets would explode) are paired through
  the hot posting lists directly, in both directions.

All candidates then get their exact overlap from the two records' id sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.functions.columns import track_ids_of
from mixgrid.session import cut_lineage


def record_id_sets(raw: DataFrame) -> DataFrame:
    """``src_pos`` and the sorted distinct non-null tracklist ids of each record (non-empty only)."""
    ids = F.array_sort(F.array_distinct(F.filter(track_ids_of("tracklist"), lambda x: x.isNotNull())))
    return raw.select("src_pos", ids.alias("ids")).where(F.size("ids") > 0)


def _pairs(sets: DataFrame) -> DataFrame:
    """All (a, b) with a before b in each row's sorted ``ids``.

    Pairs are produced per first element (the element, then its tail), so an intermediate row holds
    at most one record's list, never the record's whole quadratic set of pairs.
    """
    firsts = sets.select(F.posexplode("ids").alias("i", "a"), "ids")
    tails = firsts.select("a", F.slice("ids", F.col("i") + 2, F.size("ids")).alias("_tail"))
    return tails.select("a", F.explode("_tail").alias("b"))


def co_played(raw: DataFrame, min_mixes: int = 2) -> DataFrame:
    """Pairs of tracks that share at least ``min_mixes`` records.

    Tracks in fewer than ``min_mixes`` records cannot be in such a pair, so they are dropped
    before the pairs of each record are formed.
    """
    entries = record_id_sets(raw).select("src_pos", F.explode("ids").alias("track_id"))
    frequent = entries.groupBy("track_id").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") >= min_mixes)
    kept = entries.join(frequent.select("track_id"), "track_id")
    sets = kept.groupBy("src_pos").agg(F.array_sort(F.collect_list("track_id")).alias("ids"))
    pairs = _pairs(sets)
    return (pairs.groupBy(F.col("a").alias("track_a"), F.col("b").alias("track_b"))
            .agg(F.count(F.lit(1)).alias("mixes")).where(F.col("mixes") >= min_mixes))


def transitions(raw: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts of adjacent identified pairs (a null id breaks the chain; self-transitions count), apart for each value of ``by``."""
    ids = track_ids_of("tracklist")
    n = F.size(ids)
    steps = F.when(n >= 2, F.transform(F.sequence(F.lit(1), n - 1),
                                       lambda i: F.struct(F.element_at(ids, i).alias("f"),
                                                          F.element_at(ids, i + 1).alias("t"))))
    pairs = raw.select(*by, F.explode(steps).alias("s")).where(F.col("s.f").isNotNull() & F.col("s.t").isNotNull())
    return pairs.groupBy(*by, F.col("s.f").alias("from_track"), F.col("s.t").alias("to_track")) \
        .agg(F.count(F.lit(1)).alias("transitions"))


def _subsets(arr: Column) -> Column:
    """Every non-empty subset of a short array, by bit masks."""
    n = F.size(arr)
    return F.transform(F.sequence(F.lit(1), (F.pow(F.lit(2), n) - 1).cast("int")),
                       lambda m: F.filter(arr, lambda x, i: F.floor(m / F.pow(F.lit(2), i)) % 2 == 1))


def similar_mixes(raw: DataFrame, k: int = 5, hot_threshold: int = 256, max_hot: int = 10) -> DataFrame:
    """For every record, the ``k`` other records sharing the most distinct tracks (ties: smaller
    ``src_pos``); records sharing nothing give no rows. Exact; see the module notes.

    The id sets and the flagged entries feed several branches, so each is materialised once.
    """
    sets = cut_lineage(record_id_sets(raw))
    entries = sets.select("src_pos", F.explode("ids").alias("track_id"))
    df = entries.groupBy("track_id").agg(F.count(F.lit(1)).alias("_df"))
    flagged = cut_lineage(entries.join(df, "track_id").withColumn("_hot", F.col("_df") > hot_threshold))
    cold = flagged.where(~F.col("_hot")).select("track_id", "src_pos")
    hot = flagged.where(F.col("_hot")).select("track_id", "src_pos")
    hot_sets = hot.groupBy("src_pos").agg(F.array_sort(F.collect_list("track_id")).alias("_h"))

    # Pairs sharing a cold track: the cold overlap is counted while the pairs are formed, and the
    # hot overlap is added from the two records' (short) hot-track lists.
    cold_overlap = (cold.join(cold.select("track_id", F.col("src_pos").alias("b")), "track_id")
                    .where(F.col("src_pos") < F.col("b"))
                    .groupBy(F.col("src_pos").alias("a"), "b").agg(F.count(F.lit(1)).alias("_cold")))
    ha = hot_sets.select(F.col("src_pos").alias("a"), F.col("_h").alias("_ha"))
    hb = hot_sets.select(F.col("src_pos").alias("b"), F.col("_h").alias("_hb"))
    hot_overlap = F.coalesce(F.size(F.array_intersect("_ha", "_hb")), F.lit(0))
    via_cold = (cold_overlap.join(ha, "a", "left").join(hb, "b", "left")
                .select("a", "b", (F.col("_cold") + hot_overlap).cast("long").alias("shared")))

    # Pairs sharing only hot tracks: subset leaders (exact by the dominance argument), plus direct
    # pairs for records with too many hot tracks to enumerate subsets.
    small = hot_sets.where(F.size("_h") <= max_hot).select("src_pos", F.explode(_subsets(F.col("_h"))).alias("_t"))
    first = Window.partitionBy("_t").orderBy("src_pos")
    leaders = small.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k + 1) \
        .select("_t", F.col("src_pos").alias("b"))
    via_subsets = (small.join(leaders, "_t").where(F.col("src_pos") != F.col("b"))
                   .select(F.col("src_pos").alias("a"), "b"))
    crowded = hot_sets.where(F.size("_h") > max_hot).select("src_pos")
    direct = (hot.join(crowded, "src_pos").join(hot.select("track_id", F.col("src_pos").alias("b")), "track_id")
              .where(F.col("src_pos") != F.col("b")).select(F.col("src_pos").alias("a"), "b"))
    hot_pairs = via_subsets.unionByName(direct).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    left = sets.select(F.col("src_pos").alias("a"), F.col("ids").alias("_ia"))
    right = sets.select(F.col("src_pos").alias("b"), F.col("ids").alias("_ib"))
    via_hot = (hot_pairs.distinct().join(left, "a").join(right, "b")
               .select("a", "b", F.size(F.array_intersect("_ia", "_ib")).cast("long").alias("shared")))

    # Up to here each pair stands once, the smaller position first; only the ranking needs both directions.
    once = via_cold.unionByName(via_hot).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    scored = once.select(ways.alias("_way"), "shared").select("_way.*", "shared")
    order = Window.partitionBy("a").orderBy(F.col("shared").desc(), F.col("b").asc())
    return (scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select(F.col("a").alias("src_pos"), "rank", F.col("b").alias("other_src_pos"), "shared"))


def unwrap_pairs(df: DataFrame) -> DataFrame:
    """Replaces every two-field struct cell (and arrays of them) by its second field."""
    from pyspark.sql.types import ArrayType, StructType

    cols = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, StructType) and len(t.fields) == 2:
            cols.append(F.col(f.name).getField(t.fields[1].name).alias(f.name))
        elif isinstance(t, ArrayType) and isinstance(t.elementType, StructType) and len(t.elementType.fields) == 2:
            cols.append(F.col(f.name).getField(t.elementType.fields[1].name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
