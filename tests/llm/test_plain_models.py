"""The language and quality models against plain byte-by-byte and node-by-node versions."""

import math
from collections import Counter

import numpy as np
import pytest

from candlewick.llm import language_id, quality_model

TRAINING = {"en": "the cat and the hat, then that other thing", "xx": "der hut und die katze; dann das ding dort"}


def windows(text):
    data = language_id.PAD + text.encode("utf-8") + language_id.PAD
    return Counter(data[i:i + 4] for i in range(len(data) - 3))


def plain_cost(counts, context, symbol):
    """Code length of one byte: from its longest seen context, with an escape for each shorter one."""
    seen = Counter()
    for window, n in counts.items():
        if window[3 - len(context):3] == context:
            seen[window[3]] += n
    total, kinds = sum(seen.values()), len(seen)
    if seen[symbol]:
        return -math.log2(seen[symbol] / (total + kinds))
    shorter = plain_cost(counts, context[1:], symbol) if context else 8.0
    return shorter + (-math.log2(kinds / (total + kinds)) if total else 0)


def test_code_lengths_equal_a_plain_coder():
    counts = {lang: windows(text) for lang, text in TRAINING.items()}
    rows = [(i, int.from_bytes(w), n) for i, lang in enumerate(TRAINING) for w, n in counts[lang].items()]
    trees = language_id.build_trees(list(TRAINING), *(np.array(c, np.int64) for c in zip(*rows)), least=1)
    texts = ["the hut", "", "z", "çatze and ünd 42", "thththe " * 5]
    found = trees.code_lengths([t.encode("utf-8") for t in texts])
    for text, got in zip(texts, found):
        data = language_id.PAD + text.encode("utf-8")
        want = [sum(plain_cost(counts[lang], data[i - 3:i], data[i]) for i in range(3, len(data))) for lang in TRAINING]
        assert got == pytest.approx(want, rel=1e-5)


def test_tree_scores_equal_a_plain_walk():
    r = np.random.default_rng(2)
    rows = r.normal(size=(400, 5))
    labels = (rows[:, 0] + rows[:, 3] ** 2 > 1).astype(float)
    model = quality_model.fit_trees(rows, labels, trees=12, depth=3)

    def plain(row):
        total = model.start
        for feature, above, value in zip(model.feature, model.above, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > above[node] else 1)
            total += value[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert model.score(rows) == pytest.approx([plain(row) for row in rows])
    assert ((model.score(rows) > 0.5) == (labels > 0)).mean() > 0.9
