"""Ranked search, periodic runs and chat formatting against plain Python versions on made-up rows."""

import hashlib
import json
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from candlewick.llm import chat_format as chat
from candlewick.llm import lexical_search, periodic_runs
from tests.conftest import spark


def plain_ranking(items, docs, k):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    n_docs, total = len(held), sum(sum(c.values()) for c in held.values())
    out = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m, score = 50 + 50 * sum(counts.values()) * n_docs // total, 0
            for t in set(terms(text)):
                df, tf = sum(t in c for c in held.values()), counts[t]
                if tf:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += w * (10**9 * tf // (1000 * tf + 20 * m))
            if score:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])]
    return out


def test_ranked_search_equals_scoring_every_document(spark):
    r = random.Random(3)
    words = [f"W{i}" for i in range(90)] + ["Éa", "éa", "x-y", "ça", "THE"]
    text = lambda n: " ".join(r.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(r.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(600 + i, docs[7][1]) for i in range(90)] + [(700, None), (701, ""), (702, "-- !"), (703, "w3 " * 5000)]
    items = [(0, text(80)), (1, "w3 W3"), (2, None), (3, "nowhere"), (4, docs[7][1]), (5, text(6))]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("other")).repartition(5)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        for k, chars in ((50, 4_000_000), (3, 100)):
            found = lexical_search.rank_documents(asked, table, k, chars)
            assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(items, docs, k))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert lexical_search.rank_documents(asked, table.limit(0)).count() == 0
    assert lexical_search.rank_documents(asked.limit(0), table).count() == 0


def plain_runs(words, least=24, times=3):
    """Every stretch that agrees with itself one period later, for each period that no shorter one explains."""
    found, n = [], len(words)
    for p in range(1, n // times + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            size = j + p - i
            if size >= max(least, times * p) and not any(
                    all(words[x] == words[x + q] for x in range(i, i + size - q)) for q in range(1, p)):
                found.append((i, size, p))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looped_texts():
    """Made-up word lists, most of them with a stretch that repeats itself."""
    r = random.Random(8)
    out = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 12 + ["a"], [f"w{i}" for i in range(3000)]]
    for _ in range(250):
        words = [r.choice("abcd"[:r.randint(1, 4)]) for _ in range(r.randint(0, 120))]
        if words:
            at, p = r.randrange(len(words)), r.randint(1, 30)
            words[at:] = [words[at:][i % min(p, len(words) - at)] for i in range(len(words) - at)]
        out.append(words + [r.choice("xyz")] * r.choice([0, 0, 30]))
    return out


def test_runs_equal_comparing_all_periods():
    for words in looped_texts():
        assert [tuple(run) for run in periodic_runs.text_runs(words).tolist()] == plain_runs(words)
        numbers = ["abcdxyz".find(w) + 1 for w in words] if len(words) < 1000 else []
        assert [tuple(run) for run in periodic_runs.find_runs(numbers, 4, 2).tolist()] == plain_runs(numbers, 4, 2)


def test_run_report_and_collapsed_texts(spark):
    texts = [" ".join(words) for words in looped_texts()] + [None, " \t\n", "a b " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    report = {r.doc_id: r for r in periodic_runs.report_runs(docs).collect()}
    clashing = docs.withColumn("runs", F.lit(1)).withColumn("found", F.lit(2)).withColumn("row", F.lit(3))
    kept = {r.doc_id: r for r in periodic_runs.collapse_runs(clashing).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for start, size, p in runs for i in range(start + p, start + size)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert tuple(report[doc])[1:] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None, sha(listed),
                                          sha(left)), text
        assert kept[doc].text == (left if runs else text) and [tuple(r) for r in kept[doc].runs] == runs
        assert (kept[doc].found, kept[doc].row) == (2, 3)
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    # Made-up records: the same exchange in several layouts, and one that has no mapping.
    records = [{"prompt": "Why?", "completion": "So."}, {"completion": "So.", "prompt": "Why?"},
               {"messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "So."}]},
               {"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "So."}]},
               {"instruction": "Why?", "input": None, "output": "So."},
               {"instruction": "Why?", "input": "Here.", "output": 5}, {"title": "Why?", "n": 2.5}]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "conv_id bigint, json string")
    parsed = rows.select("conv_id", F.parse_json("json").alias("record"))
    found = {}
    for r in chat.canonical_turns(parsed).orderBy("conv_id", "turn").collect():
        found.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert [found[i] for i in range(5)] == [[(0, "user", "Why?"), (1, "assistant", "So.")]] * 5
    assert found[5] == [(0, "user", "Why?\n\nHere."), (1, "assistant", "5")] and 6 not in found
    assert [r.n_records for r in chat.unknown_layouts(parsed).collect()] == [1]


def test_formatted_conversations_read_back_whole(spark):
    # Made-up turns, many of them imitating the markup.
    r = random.Random(5)
    marks = [*chat.CONTROL, "<\\s>", "<\\\\s>", "\\", "<", "[", "\n", "a", "é😀", "assistant"]
    said = lambda: "".join(r.choices(marks, k=r.randint(0, 9)))
    rows = [(c, t, r.choice(["user", "assistant", "system", said(), None]), r.choice([said(), said(), None]))
            for c in range(60) for t in range(r.randint(1, 9))] + [(99, None, "user", "x"), (99, 0, "assistant", "y" * 3000)]
    rows += rows[:3]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    canonical = chat.canonical_turns(chat.turn_records(turns))
    for part_chars in (1_000_000, 40):
        formatted = chat.format_conversations(canonical, part_chars)
        texts = {}
        for row in formatted.orderBy("conv_id", "part").collect():
            texts[row.conv_id] = texts.get(row.conv_id, "") + row.text
        digests = {row.conv_id: row for row in chat.digest_conversations(formatted).collect()}
        for conv in {row[0] for row in rows}:
            order = lambda row: (row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
            want = [(role or "", text or "") for _, _, role, text in sorted((x for x in rows if x[0] == conv), key=order)]
            assert chat.read_turns(texts[conv]) == want
            spoken = "".join(text for role, text in want if role == "assistant")
            sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
            assert tuple(digests[conv])[1:] == (len(want), sha("".join(f"{a}\n{b}\n" for a, b in want)), len(spoken),
                                                sha(spoken), len(texts[conv]))
            assert texts[conv].count(chat.START) == len(want)
    assert chat.digest_conversations(chat.format_conversations(canonical.limit(0))).count() == 0
