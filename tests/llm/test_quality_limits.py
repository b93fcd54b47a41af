"""Limits of the quality rules against the same rule in plain Python, on made-up rates."""

import math
import random

from candlewick.llm import quality_rules as rules
from tests.conftest import spark


def made_up_rates():
    """Groups of one language: plain prose, a source full of signs, one with spread-out rates, and one of junk."""
    r = random.Random(6)
    usual = {"prose": (0.0, 0.0), "signs": (0.3, 0.02), "mixed": (0.1, 0.05), "news": (0.01, 0.01), "junk": (3.0, 0.1)}
    return [("en", source, False, *[abs(r.gauss(middle, spread)) for _ in rules.RATES])
            for source, (middle, spread) in usual.items() for _ in range(150)]


def plain_limits(rows):
    """The rule with exact quantiles: a dictionary of (source, rate number) to the limit."""
    at = lambda values, q: sorted(values)[max(0, math.ceil(q * len(values)) - 1)]
    out = {}
    for k, (_, least) in enumerate(rules.RATES.values()):
        fence = lambda v: max(at(v, .75) + rules.SPREADS * (at(v, .75) - at(v, .25)), at(v, .5) + least)
        groups = {s: [r[3 + k] for r in rows if r[1] == s] for s in {r[1] for r in rows}}
        everything = [r[3 + k] for r in rows]
        common = min(fence(everything), at([fence(v) for v in groups.values()], .5))
        for source, values in groups.items():
            own = len(values) / (len(values) + rules.HALF_OWN)
            out[source, k] = common + own * min(fence(values) - common, max(common - at(everything, .5), 0))
    return out


def test_limits_follow_each_source_but_not_into_junk(spark):
    rows = made_up_rates()
    table = spark.createDataFrame(rows, "lang string, source string, base_failed boolean, " + ", ".join(
        f"{rate} double" for rate in rules.RATES)).repartition(4)
    found = {r["of_source"]: r for r in rules.group_limits(table).collect()}
    want = plain_limits(rows)
    for (source, k), limit in want.items():
        assert math.isclose(found[source][f"max_{list(rules.RATES)[k]}"], limit, rel_tol=0.05), (source, k)
    symbols = {source: r["max_symbols_per_word"] for source, r in found.items()}
    assert len({round(limit, 3) for limit in symbols.values()}) >= 4
    assert symbols["prose"] < symbols["signs"] and symbols["junk"] < 2
