import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tally.llm import source_divergence as d


def plain_divergence(docs, top):
    """The same figures from plain dictionaries and Python's whole numbers."""
    texts, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in docs:
        own = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        counts[lang or ""][source or ""].update(own)
        texts[lang or ""].update(own.keys())
    out = []
    for lang, sources in counts.items():
        kept = [term for term, n in texts[lang].items() if n >= 3]
        total = {source: sum(own[t] for t in kept) for source, own in sources.items()}
        whole = sum(sources.values(), Counter())
        share = lambda own, n: {t: 1 + 10**9 * (own[t] + 1) // (n + len(kept)) for t in kept}
        p, q = {s: share(own, total[s]) for s, own in sources.items()}, share(whole, sum(total.values()))
        for source, own in sources.items():
            found = {other: sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept) for other in sources if other != source}
            terms = {t: (p[source][t] - q[t]) ** 2 // q[t] for t in kept if own[t] and p[source][t] > q[t]}
            for part, values, limit in (("pair", found, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return out


@pytest.mark.parametrize("stripes", [d.STRIPES, 20])
def test_equals_the_plain_figures(spark, monkeypatch, stripes):
    monkeypatch.setattr(d, "STRIPES", stripes)
    rng = random.Random(6)
    text = lambda: rng.choice([" ", "-", "1"]).join(rng.choice("aBcdÉéñ語") + rng.choice("xyzß") * rng.randrange(3) for _ in range(rng.choice([1, 9, 80])))
    docs = [(text(), rng.choice(["en", "de", None]), rng.choice(["hot", "hot", "hot", "a", "b", None, ""])) for _ in range(150)]
    docs += [("ax ax " * 9000, "en", "long"), (None, "en", "silent"), ("", "fr", "one"), ("rare words", "fr", "two"), (None, None, None)] + [("same Same text", "en", "copies")] * 40
    table = spark.createDataFrame([(*row, "x") for row in docs], "text string, lang string, source string, term string").repartition(4)
    assert sorted(map(tuple, d.source_divergence(table, top_terms=7).collect())) == sorted(plain_divergence(docs, 7))


def test_shares_of_large_counts():
    counts, whole = [0, 5, 10**14, 3 * 10**15], 9 * 10**15 - 7
    assert d.shares(np.array(counts), np.array([whole])).tolist() == [1 + 10**9 * (n + 1) // whole for n in counts]


def test_empty_table(spark):
    assert d.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
