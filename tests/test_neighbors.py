"""Approximate neighbours against an exact NumPy search."""

import numpy as np
import pyarrow as pa
import pytest
from mixgrid.plans import audio


def exact_top(vectors: dict, k: int) -> dict:
    keys = sorted(vectors)
    m = np.array([vectors[x] for x in keys])
    d = np.sqrt(((m[:, None, :] - m[None, :, :]) ** 2).sum(axis=2))
    out = {}
    for i, key in enumerate(keys):
        order = sorted((d[i, j], keys[j]) for j in range(len(keys)) if j != i)
        out[key] = order[:k]
    return out


def check(rows, vectors, k=5, min_recall=0.8):
    truth = exact_top(vectors, k)
    got = {}
    for r in rows:
        got.setdefault(r[0], []).append((r.rank, r[2], r.distance))
    hits = total = 0
    for key, best in truth.items():
        mine = sorted(got.get(key, []))
        assert [x[0] for x in mine] == list(range(1, len(mine) + 1))
        for _, other, dist in mine:
            assert np.isclose(dist, np.linalg.norm(np.array(vectors[key]) - np.array(vectors[other])))
        assert all(mine[i][2] <= mine[i + 1][2] for i in range(len(mine) - 1))
        hits += len({o for _, o in best} & {o for _, o, _ in mine})
        total += len(best)
    assert hits / total >= min_recall, hits / total


def test_similar_tracks_on_library_audio(spark, sf_mid):
    rows = audio.similar_tracks(spark, sf_mid).collect()
    from mixgrid.operators import audio as au
    from mixgrid.sources.tables import read_audio
    profiles = au.mean_profiles(au.mel_decibels(au.frames(read_audio(spark, sf_mid)))).collect()
    check(rows, {r.path: list(r.profile) for r in profiles})
