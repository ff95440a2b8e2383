"""Links across the borders of cells. The vectors are made up for the tests."""

import numpy as np
import pytest

from ledgerlight.llm import embedding_dedup


@pytest.mark.parametrize("depth,least", [(float("inf"), 1.0), (3.0, 0.98)])
def test_links_across_borders(spark, monkeypatch, depth, least):
    monkeypatch.setattr(embedding_dedup, "CELL", 40)
    monkeypatch.setattr(embedding_dedup, "SLICE", 60)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(900, 24))
    points = np.concatenate([centres, *(centres + rng.normal(size=(900, 24)) * s for s in (0.1, 0.14))]).astype(np.float32)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98) & ~np.eye(len(unit), dtype=bool)
    rows = [(k, [float(x) for x in p], 7) for k, p in enumerate(points)]
    got = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), depth=depth).collect()
    links = np.zeros(len(points), dtype=int)
    for r in got:
        links[r.vec_id] = r.n_links
    assert (links <= true.sum(axis=1)).all() and true.sum() > 1500
    assert links.sum() % 2 == 0 and links.sum() >= least * true.sum()
