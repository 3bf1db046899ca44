"""Shared lines and centroid clusters against brute force."""

import collections
import hashlib
import math
import random

from postflow.llm import centroids, linededup

WHITE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def test_lines_of_many_documents_are_dropped(spark):
    # Lines made up for the test;   is no white space here, and É stays as it is.
    texts = [f"own {i}\n\n  Menu\t\r\nÉtage\nmenu\n" for i in range(4)] + ["MENU", "étage\nÉtage  ", None, "", "\n", "menu\nlast"]
    texts += [texts[0]] * 2 + ["\n".join(f"line {i % 7}" for i in range(50_000))]
    keyed = [[(line.strip(WHITE).translate(LOWER), line) for line in (t or "").split("\n")] for t in texts]
    held = collections.Counter(k for lines in keyed for k in {k for k, _ in lines})
    rows = spark.createDataFrame([(None if i == 3 else min(i, 9), t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, lines string")
    for bound in (2, 5):
        expected = []
        for text, lines in zip(texts, keyed):
            kept = [line for key, line in lines if not key or held[key] < bound]
            expected.append((text, len(lines), len(lines) - len(kept), "\n".join(kept)))
        found = [(r.document.text, r.n_lines, r.n_dropped, r.kept) for r in linededup.without_shared_lines(rows, bound).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert linededup.without_shared_lines(rows.limit(0)).count() == 0


def _clusters(vectors, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        homes = assigned()
        groups = [[v for (_, v), (_, home) in zip(kept, homes) if home == j] for j in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return [(i, home, distance) for (i, _), (distance, home) in zip(kept, assigned())], centres


def test_clusters_equal_brute_force(spark):
    chance = random.Random(5)
    vectors = [(i, [chance.gauss(i % 4, 0.4) for _ in range(3)]) for i in range(300)]
    vectors += [(300, None), (301, [1.0, 2.0]), (302, [1.0, None, 2.0]), (303, [math.nan, 0.0, 0.0]), (304, [math.inf, 0.0, 0.0])]
    vectors += [(None, [0.5, 0.5, 0.5]), (5, vectors[5][1]), (306, [1e5, -1e5, 0.0])]
    rows = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, cluster int")
    found = centroids.cluster(rows, clusters=6, rounds=3, dimensions=3).collect()
    expected, centres = _clusters(vectors, 6, 3)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=repr) == sorted(expected, key=repr)
    for row in found:
        assert row.cluster_inertia == sum(d for _, home, d in expected if home == row.cluster)
        assert row.inertia == sum(d for _, _, d in expected)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [3.0e38, 1.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in centroids.cluster(rows, dimensions=2).collect()} == {(1, 0), (2, 0)}
    assert centroids.cluster(rows.limit(0), dimensions=2).count() == 0
    assert centroids.cluster(rows, dimensions=5).count() == 0
