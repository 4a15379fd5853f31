"""Tempo bands and playlists on hand-built tempo tables, plus the laws on the real tables."""

import datetime as dt
import os

import pytest
from mixgrid.operators.tracks import next_tracks

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def tempos_df(spark, rows):
    return spark.createDataFrame(rows, "file STRING, bpm DOUBLE, tagged_at TIMESTAMP")


def seeds_df(spark, rows):
    return spark.createDataFrame(rows, "request_id BIGINT, seed_file STRING, salt STRING, requested_at TIMESTAMP")


def test_next_tracks_at_band_edges_and_ties(spark):
    # Made-up mixes: after "a", tracks at both ends of its tempo band, just outside it, and tied ones.
    tempo = {"a": 100.0, "low": 0.9 * 100.0, "high": 1.0825 * 100.0, "slow": 89.99, "fast": 108.26, "t1": 100.0, "t2": 100.0, "B": 101.0, "é": 99.0}
    mixes = [["a", "low"], ["a", "high", None, "a", "high"], ["a", "slow"], ["a", "fast"], ["a", "t2"], ["a", "t1"], ["a", "a"], ["a", "B"], ["a", "é"],
             ["a", None, "nofile"], ["a", "nofile"]]
    rows = [(f"m{i}", i, dt.datetime(2025, 1, 1), [(t, None) for t in ids]) for i, ids in enumerate(mixes)]
    rows.append(("m1", 99, dt.datetime(2024, 1, 1), [("a", None), ("é", None)]))  # an older capture of a mix doesn't count
    raw = spark.createDataFrame(rows, "mix_id string, src_pos long, captured_at timestamp, tracklist array<struct<id: string, title: string>>")
    database = spark.createDataFrame([(t, 1, b) for t, b in tempo.items()] + [("nofile", 0, 100.0)], "track_id string, files long, bpm double")
    got = [tuple(r)[1:4] for r in next_tracks(raw, database).where("track_id = 'a'").orderBy("rank").collect()]
    assert got == [(1, "high", 2), (2, "B", 1), (3, "low", 1), (4, "t1", 1), (5, "t2", 1)]
