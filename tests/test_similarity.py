"""Near-duplicate titles and repost clusters against brute force on built posts."""

import itertools
import random
import unicodedata

import regex
from pyspark.sql import functions as F

from postflow.operators.components import connected_components
from postflow.operators.similarity import meeting_sets, near_duplicate_pairs, repost_clusters, similar_sets

TITLES = {
    "a1": "alpha beta gamma delta epsilon zeta",
    "a2": "Alpha beta gamma delta epsilon zeta",
    "a3": "alpha beta gamma delta epsilon eta",
    "a4": "alpha beta gamma delta epsilon zeta eta",
    "b1": "one two three four five",
    "b2": "one two three four six",
    "c1": "Café  au lait",
    "c2": "café au lait",
    "c3": "CAFÉ au lait\u200b",
    "d1": "short title",
    "d2": "lonely words that match nothing else here",
    "e1": "x y z w v u t s",
    "e2": "x y z w v u t s r",
    "e3": "x y z w v u t s r q",
}


def terms(title):
    return set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFKC", title).lower()))


def brute_pairs():
    out = {}
    for (a, ta), (b, tb) in itertools.combinations(sorted(TITLES.items()), 2):
        sa, sb = terms(ta), terms(tb)
        if len(sa) >= 5 and len(sb) >= 5:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                out[(a, b)] = j
    return out


def posts(spark):
    return spark.createDataFrame(list(TITLES.items()), "id string, title string").withColumn("subreddit", F.lit("s"))


def test_near_duplicates_equal_brute_force(spark):
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(posts(spark)).collect()}
    want = brute_pairs()
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_repost_clusters_are_components(spark):
    got = {r.id: (r.cluster_id, r.cluster_size) for r in repost_clusters(posts(spark)).collect()}
    # Union-find over the brute-force links plus equal title keys.
    parent = {k: k for k in TITLES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def key(t):
        t = unicodedata.normalize("NFKC", t).lower().replace("\u200b", "")
        return " ".join(regex.split("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", t)).strip(" ")

    links = list(brute_pairs())
    links += [(a, b) for a, b in itertools.combinations(TITLES, 2) if key(TITLES[a]) == key(TITLES[b])]
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in TITLES:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for k in g}
    assert got == want
    assert got["c1"] == ("c1", 3)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("z1", "z2")], "src string, dst string")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(61))
    assert labels["z1"] == labels["z2"] == "z1"


def test_whole_feed_clusters_and_pairs_equal_brute_force(spark, data_root):
    import os
    from collections import defaultdict

    from postflow.plans import reports

    folder = f"{data_root}/sf0.1"
    if not os.path.isdir(folder):
        import pytest

        pytest.skip("no sf0.1 tables")
    posts = reports.latest_snapshot_per_post(spark, folder).select("id", "title").collect()
    titles = {r.id: r.title for r in posts}
    sets = {i: frozenset(terms(t)) for i, t in titles.items()}
    parent = {i: i for i in titles}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def key(t):
        t = unicodedata.normalize("NFKC", t).lower().replace("\u200b", "")
        return " ".join(regex.split("[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", t)).strip(" ")

    by_key = defaultdict(list)
    for i, t in titles.items():
        by_key[key(t)].append(i)
    for group in by_key.values():
        for x in group[1:]:
            union(group[0], x)
    index = defaultdict(list)
    for i, s in sets.items():
        if len(s) >= 5:
            for term in s:
                index[term].append(i)
    pairs = {}
    for i, s in sets.items():
        if len(s) < 5:
            continue
        seen = set()
        for term in s:
            # Very common terms are skipped as probes; every qualifying pair here
            # also shares a rarer term, which keeps this check fast.
            if len(index[term]) < 3000:
                seen.update(index[term])
        for j in seen:
            if j > i and len(s & sets[j]) / len(s | sets[j]) >= 0.8:
                pairs[(i, j)] = len(s & sets[j]) / len(s | sets[j])
                union(i, j)
    groups = defaultdict(list)
    for i in titles:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in reports.repost_clusters(spark, folder).collect()}
    assert got == want and len(want) > 0
    got_pairs = {(r.id_a, r.id_b): r.jaccard for r in reports.near_duplicate_titles(spark, folder).collect()}
    assert set(got_pairs) == set(pairs)


def test_a_long_path_is_one_component(spark):
    names = [f"{i:03d}" for i in range(200)]
    order = [names[0], *reversed(names[1:])]
    path = spark.createDataFrame(list(zip(order, order[1:])), "src string, dst string")
    assert {(r.node, r.label) for r in connected_components(path).collect()} == {(n, "000") for n in names}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_sets_that_share_a_few_terms_are_not_compared(spark):
    rows = [(f"k{i:03d}", sorted(["harbor", "lights", *(f"t{i}x{j}" for j in range(6 + i % 9))])) for i in range(200)]
    rows += [("z1", ["a", "b", "c", "d", "e"]), ("z2", ["a", "b", "c", "d", "e", "f"])]
    met = meeting_sets(spark.createDataFrame(rows, "set_key string, terms array<string>"))
    assert [tuple(r) for r in met.collect()] == [("z1", "z2")]


def test_similar_sets_of_all_sizes_equal_brute_force(spark):
    draw = random.Random(3)
    sets = set()
    for size in [5, 6, 8, 9, 11, 14, 20, 27, 40, 60] * 4:
        terms = frozenset(f"w{draw.randrange(90)}" for _ in range(size))
        for changes in range(9):
            words = draw.sample(sorted(terms), len(terms) - min(changes, len(terms) // 4))
            sets.add(frozenset(words + [f"n{draw.randrange(9)}" for _ in range(draw.randrange(changes + 1))]))
    rows = [(f"k{i:04d}", sorted(terms)) for i, terms in enumerate(sorted(sets, key=sorted))]
    want = {}
    for (a, x), (b, y) in itertools.combinations(rows, 2):
        shared = len(set(x) & set(y))
        if 5 * shared >= 4 * (len(x) + len(y) - shared):
            want[a, b] = shared / (len(x) + len(y) - shared)
    got = similar_sets(spark.createDataFrame(rows, "set_key string, terms array<string>")).collect()
    assert len(got) == len(want) > 100 and {(r.key_a, r.key_b): r.jaccard for r in got} == want
