"""Operators that compare texts or vectors with each other, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import near_duplicates, repeats, vector_duplicates
from candlewick.llm.components import components
from candlewick.llm.tables import join_facts
from tests.conftest import spark


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 70), (80, 90), (70, 80), (100, 101)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7))
    want = smallest_reachable({x for link in links for x in link}, links)
    assert {r.id: r.component_id for r in found.collect()} == want
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, copies with some words changed, a shared passage, and odd rows."""
    r = random.Random(4)
    draw = lambda n: [f"w{r.randint(0, 4000)}" for _ in range(n)]
    passage, out = draw(60), [None, "", " \n", "one", "One", "one two", "é" * 150, "ab" * 400, "ab" * 400]
    for _ in range(12):
        base = draw(r.randint(60, 200))
        out += [" ".join(base), " ".join(base).upper()]
        for changes in (1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[r.randrange(len(copy))] = f"n{r.random()}"
            out.append("  ".join(copy))
    return out + [" ".join(draw(50) + passage + draw(50)) for _ in range(30)]


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, texts, size, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    root = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, sketch string")
    found = near_duplicates.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("many", [20_000, 2])
def test_repeats_equal_a_count_of_all_windows(spark, texts, many, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", many)
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    found = {r.doc_id: r for r in repeats.removal_report(docs).collect()}
    cut = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for p in range(len(d) - 199):
            if count[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(d), int(gone.sum()), runs)
        left = bytes(x for x, g in zip(d, gone) if not g).decode("utf-8", "ignore")
        assert cut[i] == (left if texts[i] is not None else None)


def test_regions_with_equal_short_digests_stay(spark):
    # Made up: one anchor, and front numbers that give both texts the same 32-bit rolling digest.
    rest = "ykbvc bnalbcl dfqypkz odk divepqj soqmnum jgeuch wshzdk dmbrt uvijmub ymr tip vhkramed fht kwclow whkjwy " \
           "cdra ehdnpid yrtlwyr kkcqbbf cpco cjawpdg pmcmz mccigv nfyj oanzwsgj jfon fvzwuvtf mtzu"
    docs = spark.createDataFrame([(1, "10352064" + rest), (2, "10214686" + rest)], "doc_id bigint, text string")
    assert [r.n_removed for r in repeats.removal_report(docs).collect()] == [0, 0]
    both = docs.unionByName(docs.selectExpr("doc_id + 2 AS doc_id", "text").where("doc_id = 3"))
    assert {r.doc_id: r.n_removed for r in repeats.removal_report(both).collect()} == {1: 200, 2: 0, 3: 200}


def test_vector_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 9)
    r = np.random.default_rng(6)
    rows = []
    for label in (1, 2, None):
        for _ in range(6):
            base = r.normal(size=24)
            rows += [(list(map(float, (base + r.normal(size=24) * noise).astype(np.float32))), label)
                     for noise in (0, 0, 0.1, 0.25, 0.3, 0.35, 0.4)]
    rows += [(None, 1), ([], 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1), ([float("inf")] * 24, 1),
             ([None] + [1.0] * 23, 1), ([1.0] * 5, 1), ([1.0] * 5, 1), (rows[0][0], 2)]
    good = {i: np.array(v) for i, (v, label) in enumerate(rows)
            if label and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(i, j) for j in good for i in good if i < j and rows[i][1] == rows[j][1] and len(good[i]) == len(good[j])
             and good[i] @ good[j] / np.linalg.norm(good[i]) / np.linalg.norm(good[j]) >= 0.93]
    root, degree = smallest_reachable(range(len(rows)), links), Counter(x for link in links for x in link)
    table = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)],
                                  "vec_id bigint, embedding array<float>, label int")
    found = vector_duplicates.vector_duplicates(table).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == {i: (degree[i], root[i]) for i in range(len(rows))}
    assert vector_duplicates.vector_duplicates(table.where("false")).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most", [2, 1000])
def test_facts_reach_rows_of_frequent_and_rare_keys(spark, how, most):
    keys = [7] * 60 + [8] * 25 + list(range(100, 110)) + [None] * 5
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    facts = rows.where("key IS NOT NULL AND key != 105").groupBy("key").agg(F.count("*").alias("n"))
    got = join_facts(rows, facts, ["key"], how, most)
    want = rows.join(facts, ["key"], how)
    assert sorted(map(str, got.select("id", "key", "n").collect())) == sorted(map(str, want.select("id", "key", "n").collect()))
