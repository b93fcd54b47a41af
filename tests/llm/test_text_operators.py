"""Operators on single texts: statistics, tokens, packing, languages, quality and page text."""

import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from candlewick.llm import byte_pairs, html_text, language_id, packing, piece_counts, quality_model, quality_rules
from tests.conftest import spark

DOCS = "doc_id bigint, text string, lang string, source string"
#: Made up for the tests: empty, blank, repeated, accented and unusually spaced texts.
TEXTS = [None, "", "  \n\t ", "a", "one two", "the cat the cat the cat sat\nthe cat\n\nthe cat", "é à ü " * 40,
         "#$%& x|y <b>", "tab\tand\x0bvertical\x0cfeed\r\n", "12²½ don't we'll\x1cz  two  spaces ",
         "<|endoftext|> 好的 的的", "word " * 3000, "x" * 5000]


def folder_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 3 else None, None, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS + ", n_words string")


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_plain_count(docs):
    found = quality_rules.judge_documents(docs, ["doc_id"]).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in found} == {i: plain_statistics(t) for i, t in enumerate(TEXTS)}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)


def test_rules_reject_symbol_junk_and_keep_columns(spark):
    r = random.Random(3)
    clean = [(i, " ".join(r.choice("abcdefgh") * r.randint(2, 9) + str(r.random())[2:5] for _ in range(80)), "en", "s",
              i) for i in range(60)]
    junk = [(100 + i, re.sub(" ", "*** ", clean[i][1]), "en", "s", i) for i in range(10)]
    table = spark.createDataFrame(clean + junk, DOCS + ", kept int")
    kept = quality_rules.keep_good_documents(table)
    assert kept.columns == table.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(60))
    assert quality_rules.keep_good_documents(table.where("false")).count() == 0


@pytest.mark.parametrize("n_junk", [150, 190])
def test_sources_of_mostly_junk_are_rejected(spark, n_junk):
    # Made up: one source is mostly junk and holds more documents than all others of its language.
    r = random.Random(4)
    clean = [" ".join(r.choice("abcdefgh") * r.randint(2, 9) + str(r.random())[2:5] for _ in range(80))
             for _ in range(100)]
    rows = [(i, text, "en", ("a", "b", "bad")[i % 3]) for i, text in enumerate(clean)]
    rows += [(1000 + i, clean[i % 100].replace(" ", "*** "), "en", "bad") for i in range(n_junk)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, DOCS))
    assert sorted(row.doc_id for row in kept.collect()) == list(range(100))


def test_corpus_without_languages_stays(spark):
    rows = [(1, "some words", None, None), (2, "12 34 !", None, None), (3, None, None, None), (4, "好的", None, None)]
    for lang in (None, "und"):
        table = spark.createDataFrame([(i, text, lang, s) for i, text, _, s in rows], DOCS)
        assert [(r.doc_id, r.lang) for r in corpus_pipeline.language(spark, table, "").orderBy("doc_id").collect()] == [
            (1, lang), (4, lang)]


def test_prefix_encoding_equals_tiktoken_and_decodes(docs):
    ranks = byte_pairs.read_ranks(folder_file("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.encode_texts(docs, folder_file("byte_bpe_multi_50k.tiktoken")).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert (row.decoded.decode(), row.n_tokens) == (text, len(row.ids) // 4)


def test_prefix_table_appends_and_edits_exactly():
    encoder = byte_pairs.PrefixEncoder(byte_pairs.read_ranks(folder_file("byte_bpe_multi_50k.tiktoken")))
    r = random.Random(1)
    for _ in range(60):
        data, table = bytes(r.choices(b"the ation", k=r.randint(0, 900))), [0]
        encoder.extend(data, table)
        start = r.randint(0, len(data))
        stop = r.randint(start, min(len(data), start + 9))
        edited, changed = encoder.replace(data, table, start, stop, bytes(r.choices(b"the a", k=r.randint(0, 5))))
        again = [0]
        encoder.extend(edited, again, len(edited) // 2)
        encoder.extend(edited, again)
        assert changed == again


@pytest.mark.parametrize("rows_at_once", [10_000, 2])
def test_packing_places_every_id_once_without_padding(spark, docs, rows_at_once):
    data = folder_file("byte_bpe_50k.json")
    plain = Tokenizer.from_str(data.decode())
    plain.encode_special_tokens = True
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    rows = packing.pack(docs.coalesce(1), data).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for doc, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == doc)
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces)])[:-1].tolist()
        assert sum(p[1] for p in pieces) == len(ids) == pieces[0][3]
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for a, n, crc, _ in pieces)
    for sequence in {r.sequence_id for r in rows}:
        parts = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        total = sum(n for _, n in parts)
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert total <= 1024 and total & total - 1 == 0
    total = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) == total // 1024 + (total % 1024).bit_count()


def test_packing_balances_cost():
    pieces = packing.balance(np.array([600] * 4 + [100] * 17), 1024, 1 / 100)
    cost = Counter()
    for _, _, length, sequence in pieces:
        cost[sequence] += length + length ** 2 / 100
    full = sorted(cost.values())[-4:]
    assert full[-1] < 1.6 * full[0]


def test_languages_of_held_out_texts(spark):
    r = random.Random(5)
    words = {"en": "the of and that with from this have", "de": "der und nicht mit sich auch eine werden"}
    rows = [(i, " ".join(r.choices(words[lang].split(), k=30)), lang, None)
            for i, lang in enumerate(["en", "de"] * 60)]
    table = spark.createDataFrame(rows, DOCS)
    trees = language_id.fit_languages(table.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None, "en", None), (901, "12 34 !", "en", None), (902, "", None, None)], DOCS)
    found = {x.doc_id: x for x in language_id.predict_languages(table.unionByName(odd), trees).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang, _ in rows[80:])
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language_id.fit_languages(table.where("false")) is None
    assert {x.lang_pred for x in language_id.predict_languages(table, None).collect()} == {"und"}


def test_code_lengths_do_not_depend_on_blocks(monkeypatch):
    grams = np.array([b"the "[0] << 24 | b"the "[1] << 16 | b"the "[2] << 8 | 32, 10 << 24 | 10 << 16 | 10 << 8 | 116])
    trees = language_id.build_trees(["en"], np.zeros(2, np.int64), grams, np.array([50, 40]), least=1)
    texts = [b"the the the", b"", b"other the", b"t"]
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(language_id, "BLOCK", 5)
    assert np.allclose(trees.code_lengths(texts)[[0, 2, 3]], whole[[0, 2, 3]])
    assert np.allclose(whole[3], trees.code_lengths([b"t"]))


def test_piece_counts_equal_greedy_matching(docs):
    data = folder_file("word_bpe_49k.json")
    pieces = set(piece_counts.read_pieces(data))
    longest = max(map(len, pieces))

    def greedy(word):
        at = count = 0
        while at < len(word):
            at = next((end for end in range(min(len(word), at + longest), at, -1) if word[at:end] in pieces), 0)
            if not at:
                return 0
            count += 1
        return count

    for row in piece_counts.count_pieces(docs, data).collect():
        each = [greedy(w.encode() + b" ") for w in (TEXTS[row.doc_id] or "").lower().split()]
        assert (row.n_words, row.n_unknown, row.n_pieces) == (len(each), each.count(0), sum(each) + each.count(0))


def test_quality_model_on_held_out_rows(spark, docs):
    r = random.Random(2)
    rows = [(i, " ".join(("*" if bad else "") + str(r.random())[2:8] for _ in range(r.randint(5, 90))), None, None)
            for i, bad in enumerate([0, 0, 1] * 100)]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 != 2)) for i in range(200)], "doc_id bigint, quality int")
    scored = {x.doc_id: x.score for x in quality_model.score_quality(
        table, quality_model.fit_quality(table, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 != 2) for i in range(200, 300))
    assert quality_model.fit_quality(table, labels.where("false")) is None
    assert {x.score for x in quality_model.score_quality(docs, None).collect()} == {0.5}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) x("</p>")</script></head>
<body class="with-sidebar"><header><a href="/">Home</a></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav>
<div class="cookie notice">We use cookies to make this page better for all of you.</div>
<div class="content"><h1>Short title</h1><p>First &amp; best <b>bold</b>\n words &lt;here&gt; in the story.</p>
<div class="ad">Buy this now and save a lot of money today.</div>
<p>Second part&nbsp;of the story with a few more words</p></div>
<section id="comments"><p>I read this and liked it a lot, thank you.</p></section>
<form><p>Write to us</p></form><footer>&copy; all rights</footer></body></html>"""


def test_page_text_without_what_surrounds_it():
    want = "Short title\n\nFirst & best bold words <here> in the story.\n\n" \
           "Second part of the story with a few more words"
    assert html_text.main_text(PAGE, html_text.DEFAULT_WEIGHTS) == want
    for page in (None, "", "<p", "<nav><a>x</a></nav>", "<!-- open"):
        assert html_text.main_text(page, html_text.DEFAULT_WEIGHTS) == ""


def test_page_text_inside_one_form():
    story = "<p>First part of the story.</p><p>Second part of the story, with more words.</p>"
    want = "First part of the story.\n\nSecond part of the story, with more words."
    search = "<form><p>Look for something</p></form>"
    for title, text in (("", want), ("<h1>A title</h1>", "A title\n\n" + want)):
        page = f"<html><body><form method='post'><fieldset>{title}{story}</fieldset></form>{search}</body></html>"
        assert html_text.main_text(page, html_text.DEFAULT_WEIGHTS) == text


STORY = ["The river rose by a metre in one night, and the people of the valley moved their boats to higher ground.",
         "Nobody was hurt.", "By noon the water had gone down again, and most of the roads along the banks were open."]
STORY_HTML = "".join(f"<p>{part}</p>" for part in STORY)


@pytest.mark.parametrize("before,after,opening", [
    # Pages made up for the test: what surrounds each story has a name that says nothing, or one in another language.
    ("<header><h1>The Daily Page</h1><p>News for all of us since 1901</p></header>", "", "<main>"),
    ('<div class="css-1ab">Buy two pairs of shoes today and pay for one.</div>', "", '<div class="css-9z">'),
    ('<div class="werbung">Jetzt zwei Paar Schuhe kaufen und nur eins bezahlen.</div>',
     '<div class="x7">Copyright 2020 The Daily Page, all rights reserved.</div>', '<div class="css-9z">'),
    ("", '<article class="related"><h2>More to read</h2><p>How the bridge was built in a year.</p></article>',
     "<article>"),
    ("", "", '<div id="search-engine-history">'),
    ('<div class="q1"><a href="/a">Home</a> <a href="/b">Sport and games</a></div>',
     '<ul class="q2"><li><a href="/c">How the bridge was built</a></li><li><a href="/d">Boats for sale</a></li></ul>',
     '<section class="q3">'),
    ("", "<section id='comment-list'>" + "<div><p>" + "I liked this story a lot and read it twice. " * 9 + "</p></div>" * 3
     + "</section>", "<div>"),
])
def test_page_text_whatever_the_names_around_it(before, after, opening, learned_weights):
    closing = "</" + opening[1:].split()[0].rstrip(">") + ">"
    page = f"<html><body>{before}{opening}{STORY_HTML}{closing}{after}</body></html>"
    for weights in (html_text.DEFAULT_WEIGHTS, learned_weights):
        assert html_text.main_text(page, weights) == "\n\n".join(STORY)


def test_one_paragraph_in_an_element_with_a_telling_word():
    page = f'<body><div id="search-engine-history"><p>{STORY[0]}</p></div></body>'
    assert html_text.main_text(page, html_text.DEFAULT_WEIGHTS) == STORY[0]


def test_best_stretch_equals_a_search_of_all_stretches():
    r = random.Random(5)
    for _ in range(300):
        scores = [r.randint(-5, 5) for _ in range(r.randint(0, 9))]
        first, end = html_text.best_stretch(scores)
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)
        assert sum(scores[first:end]) == max(0, best)


@pytest.fixture(scope="module")
def learned_weights(spark):
    return html_text.fit_weights(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")))


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, html string")
    assert html_text.fit_weights(none) == html_text.DEFAULT_WEIGHTS
    assert html_text.extract_text(none, html_text.DEFAULT_WEIGHTS).count() == 0


def test_page_weights_from_labelled_pages(spark):
    labelled = PAGE.replace('<div class="content">', "<article>").replace("words</p></div>", "words</p></article>")
    pages = spark.createDataFrame([(1, labelled), (2, PAGE), (3, None)], "page_id bigint, html string")
    weights = html_text.fit_weights(pages)
    assert weights["word"] > 0 and all(w <= 0 for tag, w in weights.items() if "word" not in tag)
    rows = {r.page_id: r for r in html_text.extract_text(pages, weights).collect()}
    assert rows[1].text.startswith("Short title\n\nFirst") and rows[1].n_chars == len(rows[1].text)
    assert rows[3].text == "" and html_text.fit_weights(pages.where("page_id > 1")) == html_text.DEFAULT_WEIGHTS
