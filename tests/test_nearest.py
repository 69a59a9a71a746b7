"""Each title's best neighbours equal the ranked list of all its pairs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from affinity import jobs


def same_as_ranked_pairs(neighbors, pairs, k):
    partners = defaultdict(list)
    for a, b, score in pairs:
        partners[a].append((-round(score, 9), b))
        partners[b].append((-round(score, 9), a))
    got = defaultdict(list)
    for r in sorted(neighbors, key=lambda r: (r["tmdb_id"], r["rank"])):
        assert r["rank"] == len(got[r.tmdb_id]) + 1
        got[r.tmdb_id].append((-round(r.similarity_score, 9), r.neighbor_id))
    assert got.keys() == partners.keys()
    for title, best in got.items():
        want = sorted(partners[title])[:k]
        assert [t for _, t in best] == [t for _, t in want]
        assert [s for s, _ in best] == pytest.approx([s for s, _ in want], abs=2e-9)


def test_all_fields_neighbors(spark, odd_dir):
    pairs = map(tuple, jobs.metadata_similarity(spark, odd_dir).collect())
    same_as_ranked_pairs(jobs.metadata_neighbors(spark, odd_dir).collect(), pairs, 20)
