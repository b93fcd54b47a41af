"""All stages of the corpus pipeline on made-up documents with nulls, long texts and clashing column names."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm.tables import SCHEMAS, stored
from tests.conftest import spark


def made_up_documents():
    r = random.Random(12)
    words = {lang: [f"{lang}{r.choice('aeiou')}{i}" for i in range(900)] for lang in ("en", "fr")}
    rows = []
    for i in range(60):
        lang = r.choice(["en", "fr"])
        text = " ".join(r.choices(words[lang], k=20_000 if i == 3 else r.randint(60, 200)))
        rows.append([i, text, lang if i % 5 else None, f"s{i % 2}", len(text)])
    rows[10][1] = rows[11][1]
    passage = " ".join(r.choices(words["en"], k=60))
    for i in (20, 21):
        rows[i][1] += " " + passage
    return [tuple(row) for row in rows] + [(60, None, "en", None, None), (61, "", None, None, 0), (62, "%% ## " * 90, "en", "s1", 540)]


def test_stages_keep_rows_and_columns(spark):
    clashing = {name: F.concat(F.lit(name), "doc_id") for name in
                ("score", "_predicted", "_stretches", "kept", "document", "rest", "row", "lang_pred", "n_words")}
    docs = spark.createDataFrame(made_up_documents(), SCHEMAS["documents"]).withColumns(clashing)
    for start in (docs, docs.limit(0)):
        kept = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stored(stage(spark, kept, ""), name)
            assert kept.columns == docs.columns
            assert all(row[c] == f"{c}{row['doc_id']}" for row in kept.collect() for c in clashing)
        ids = {r["doc_id"] for r in kept.collect()}
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
        assert {r["doc_id"] for r in packed} == ids
        assert ids == (set(range(60)) - {11} if start is docs else set())
