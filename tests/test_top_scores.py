"""The best unplayed tracks, compared with scoring every track for every listener."""

from __future__ import annotations

import numpy as np

from cadence.operators import top_scores


def test_best_unplayed_without_searching_all_blocks(spark, monkeypatch):
    # Made-up factors: few tracks are long. Listener 0 played the whole first block, listener 1 has no taste.
    rng = np.random.default_rng(3)
    tracks = rng.random((900, 4), np.float32) * (1 / np.arange(1, 901, dtype=np.float32))[:, None]
    listeners = rng.random((40, 4), np.float32)
    listeners[1] = 0
    by_length = np.argsort(-np.linalg.norm(tracks, axis=1))
    played = {u: set(rng.choice(900, 30).tolist()) for u in range(40)}
    played[0] |= set(by_length[:100].tolist())

    searched, search = [], top_scores.best_in_blocks
    monkeypatch.setattr(top_scores, "best_in_blocks", lambda asked, *rest: searched.append(asked) or search(asked, *rest))
    found = top_scores.best_unplayed(
        spark.createDataFrame([(u, x.tolist()) for u, x in enumerate(listeners)], "u int, features array<float>"),
        spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(tracks)], "i int, features array<float>"),
        spark.createDataFrame([(u, i) for u, seen in played.items() for i in seen], "u int, i int"),
        10, tracks_per_block=100, listeners_per_part=15,
    ).collect()
    scores = listeners @ tracks.T
    for u, seen in played.items():
        mine = [r for r in found if r.u == u]
        assert len({r.i for r in mine}) == len(mine) and not {r.i for r in mine} & seen
        best = sorted((float(scores[u, i]) for i in range(900) if i not in seen), reverse=True)[:10]
        assert np.allclose(sorted((r.score for r in mine), reverse=True)[:10], best, rtol=1e-5)
    assert sum(asked.count() for asked in searched) < 40 * 9 / 2
