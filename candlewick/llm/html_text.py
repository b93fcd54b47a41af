"""Main text of web pages by the best-scoring stretch of the page.

A page is read as a sequence of text blocks. Words outside links score above
zero, and the tags and class names around a block score below, with weights
fitted on pages that label their own article. The stretch of blocks with the
highest sum is found in one pass. Its edges then move to those of the
``article`` or other element they lie in, so that short first and last lines
stay. Only scripts, styles, forms and hidden elements are left out by rule.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
#: Elements that are part of a sentence; any other tag ends a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text to read; some sites put the first two around the whole page.
NEVER = frozenset("form fieldset button dialog object audio video canvas head".split())
WRAPPERS = frozenset("form fieldset".split())
#: Elements that a text is made of, within the element that holds it.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th figure figcaption "
                  "hr".split())
#: Elements whose tag tells about everything inside them.
LANDMARKS = frozenset("nav footer aside header menu".split())
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Words that say nothing about what an element holds.
PLAIN_NAMES = frozenset("area block bottom box container inner item left list outer page right section site top widget "
                        "wrap wrapper".split())

#: Words of a block beyond this number add nothing to its score.
MOST_WORDS = 25
#: A block whose surroundings score this low or lower is left out even within the best stretch.
BESIDE = -4.0
#: Names of elements that are usually beside an article. Where labelled pages use a name, they decide.
BESIDE_NAMES = (
    "ad ads advert advertisement adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe subscription signup sign-up login share sharing social sidebar "
    "side-bar related recommended recommendations trending popular menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager footer masthead site-header page-header topbar top-bar toolbar search comment comments respond "
    "disqus discussion replies reply complementary contentinfo").split()
#: Scores before any labelled page is seen.
DEFAULT_WEIGHTS = {"word": 0.2, "title word": 0.6, "linked word": -0.2, "block": -1.0,
                   "<div>": -2.0, "<body>": -1.0, "<li>": -0.5, "<td>": -0.5} | {
    f"in <{tag}>": -8.0 for tag in sorted(LANDMARKS)} | {f"in {name}": -8.0 for name in BESIDE_NAMES}


@dataclass
class Block:
    """A piece of text without a block tag inside, with what its score depends on."""

    holder: int  # place of the tag of the element that holds it and its neighbours
    article: int  # place of the tag of the outermost article around it, or -1
    tag: str
    around: dict[str, float]  # tags and names of the elements around it
    parts: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0

    def features(self) -> dict[str, float]:
        kind = "title word" if self.tag == "h1" else "word"
        return {kind: min(self.words, MOST_WORDS), "linked word": min(self.linked, MOST_WORDS), "block": 1,
                f"<{self.tag}>": 1} | self.around


def _names(attributes: str) -> dict[str, float]:
    """The names an element has, and the words in them: the more other words a name holds, the less one tells."""
    found: dict[str, float] = {}
    for match in NAMED.finditer(attributes):
        for name in match[1].strip("\"'").split():
            words = [w for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
                     if w not in PLAIN_NAMES]
            for word in words:
                found[f"in {word}"] = max(found.get(f"in {word}", 0), len(words) ** -2)
            found[f"in {name.lower()}"] = 1
    return found


def _ends(tags: list[tuple]) -> dict[int, int]:
    """For each start tag that has one, the place of its end tag."""
    waiting: dict[str, list[int]] = {}
    ends = {}
    for i, (_, _, name, slash, attributes) in enumerate(tags):
        if slash and waiting.get(name):
            ends[waiting[name].pop()] = i
        elif name and not slash and name not in VOID and not attributes.endswith("/"):
            waiting.setdefault(name, []).append(i)
    return ends


def read_blocks(page: str | None) -> list[Block]:
    """The page's blocks of text, without scripts, styles, forms and hidden elements."""
    page = page or ""
    tags = [(m.start(), m.end(), (m[3] or "").lower(), m[2] or "", m[4] or "") for m in TOKEN.finditer(page)]
    ends = _ends(tags)
    edges = [0, *(t[1] for t in tags)], [*(t[0] for t in tags), len(page)]
    words = list(accumulate(len(page[a:b].split()) for a, b in zip(*edges)))

    def size(i: int) -> int:
        return words[ends.get(i, len(tags))] - words[i]

    starts = {name: [i for i, t in enumerate(tags) if t[2] == name and not t[3]] for name in ("article", "main", "h1")}
    #: The article that the page is about, if it marks one.
    chief = max(starts["article"] or starts["main"], key=size, default=None)

    def holds_article(i: int) -> bool:
        end = ends.get(i, len(tags))
        if chief is not None:
            return i <= chief < end
        return 2 * size(i) > words[-1] and any(i < h < end for h in starts["h1"])

    blocks: list[Block] = []
    path: list[tuple[str, int, dict]] = []
    current: Block | None = None
    links = 0

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text or text.isspace():
                return
            around: dict[str, float] = {}
            for _, _, marks in path:
                around |= marks
            holder = next((at for name, at, _ in reversed(path) if name not in PROSE), -1)
            article = next((at for name, at, _ in path if name == "article"), -1)
            current = Block(holder, article, path[-1][0] if path else "body", around)
            blocks.append(current)
        n = len(text.split())
        current.parts.append(text)
        if links:
            current.linked += n
        else:
            current.words += n

    add(page[:tags[0][0]] if tags else page)
    i = 0
    while i < len(tags):
        _, _, name, slash, attributes = tags[i]
        if name and not slash and i in ends and (
                name in NEVER and not (name in WRAPPERS and (holds_article(i) or 2 * size(i) > words[-1]))
                or attributes and name not in ("html", "body") and HIDDEN.search(attributes)):
            i, current = ends[i], None
        elif name == "a":
            links = 0 if slash else 1
        elif name == "br":
            add(" ")
        elif name and name not in INLINE:
            current = None
            if slash:
                opened = [k for k, (other, _, _) in enumerate(path) if other == name]
                if opened:
                    del path[opened[-1]:]
            elif name not in VOID and not attributes.endswith("/"):
                if path and path[-1][0] == "p":
                    path.pop()
                marks: dict[str, float] = {}
                if name not in ("html", "body") and not holds_article(i):
                    in_article = any(other in ("article", "main") for other, _, _ in path)
                    if name in LANDMARKS and not (name == "header" and in_article):
                        marks[f"in <{name}>"] = 1
                    marks |= _names(attributes)
                path.append((name, i, marks))
        add(page[tags[i][1]:tags[i + 1][0] if i + 1 < len(tags) else len(page)])
        i += 1
    return blocks


def _sum(features: dict[str, float], weights: dict[str, float]) -> float:
    return sum(weights.get(name, 0.0) * n for name, n in features.items())


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run of scores with the highest sum above zero; (0, 0) if there is none."""
    best, chosen, total, first = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, i
        total += score
        if total > best:
            best, chosen = total, (first, i + 1)
    return chosen


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of a page's best-scoring stretch, joined by empty lines; empty if no block scores above zero."""
    blocks = [b for b in read_blocks(page) if _sum(b.around, weights) > BESIDE]
    first, end = best_stretch([_sum(b.features(), weights) for b in blocks])
    if first == end:
        return ""
    in_articles = Counter()
    for b in blocks[first:end]:
        in_articles[b.article] += b.words
    article, n = in_articles.most_common(1)[0]
    if article >= 0 and 2 * n >= in_articles.total():
        blocks = [b for b in blocks if b.article == article]
    else:
        def grows(new: Block, edge: Block) -> bool:
            return new.holder == edge.holder and new.words >= new.linked
        while first and grows(blocks[first - 1], blocks[first]):
            first -= 1
        while end < len(blocks) and grows(blocks[end], blocks[end - 1]):
            end += 1
        blocks = blocks[first:end]
    texts = (" ".join(html.unescape("".join(b.parts)).split()) for b in blocks)
    return "\n\n".join(text for text in texts if text)


def labelled_blocks(page: str | None, most_blocks: int = 50) -> list[tuple[dict[str, float], bool]]:
    """Features of evenly spaced blocks and whether they lie in the page's one ``article``; empty for other pages.

    Each block comes a second time without the tags and names around it, so that the rest is learned for pages whose
    names say nothing.
    """
    if not page or len(re.findall(r"<article\b", page, re.I)) != 1:
        return []
    blocks = read_blocks(page)
    return [(features, b.article >= 0) for b in blocks[::-(-len(blocks) // most_blocks) or 1]
            for features in (b.features(), {k: n for k, n in b.features().items() if k not in b.around})]


def fit_weights(pages: DataFrame, most_rows: int = 2000, most_names: int = 300, rounds: int = 400) -> dict[str, float]:
    """Scores of words, tags and names from the pages that label their own text with one ``article`` element.

    About ``most_rows`` pages are read, picked by a hash of the page, and up to 50 blocks of each. A logistic fit
    starts from the default scores and stays near them where pages tell little; words are held at or above zero and
    the rest at or below it, linked words included. Of all names, the ``most_names`` most frequent are fitted.
    """
    @F.pandas_udf("array<struct<features: map<string, double>, inside: boolean>>")
    def examples(column: pd.Series) -> pd.Series:
        return pd.Series([[{"features": {k: float(v) for k, v in features.items()}, "inside": inside}
                           for features, inside in labelled_blocks(page)] for page in column])

    share = min(1.0, most_rows / max(1, pages.count()))
    picked = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = picked.select(F.explode(examples("html")).alias("x")).select("x.*").collect()
    if len({r.inside for r in rows}) < 2:
        return dict(DEFAULT_WEIGHTS)
    names = [name for name, _ in Counter(name for r in rows for name in r.features).most_common(most_names)]
    place = {name: i for i, name in enumerate(names)}
    # Numbers of words count in tens, so that all features are of similar size.
    unit = np.array([0.1 if name.endswith("word") else 1.0 for name in names])
    x = np.zeros((len(rows), len(names)), dtype=np.float32)
    for i, r in enumerate(rows):
        for name, n in r.features.items():
            if name in place:
                x[i, place[name]] = n * unit[place[name]]
    y = np.array([r.inside for r in rows], dtype=np.float32)
    prior = np.array([DEFAULT_WEIGHTS.get(name, 0.0) for name in names]) / unit
    above = np.isin(names, ["word", "title word"])
    w = prior.copy()
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 0.2 * (x.T @ (likely - y) / len(y) + 0.01 * (w - prior))
        w = np.where(above, np.maximum(w, 0), np.minimum(w, 0))
    return DEFAULT_WEIGHTS | {name: float(v) for name, v in zip(names, w * unit)}


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its number of characters.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null or empty page and
    one without an article give an empty text. Existing columns of these names are replaced.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in column], dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("bigint"))
