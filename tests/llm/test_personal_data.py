import hashlib
import random
import re

from tally.llm import personal_data as p
from tally.llm import queries

# All addresses, numbers and keys here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for n, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), n, m.end()))
    return sorted(out)


def test_fixed_patterns_equal_plain_matching(spark):
    rng = random.Random(12)
    pieces = ["4111111111111111", "4111 1111-1111 1111", "a.b@c.d", "_x@y.z.", "@", "+1 (234) 555-0199", "+", "10.0.0.255", "1.2.3.256", ".", "-", " ", "é🙂", "12", "\n", "79927398713", "0"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(600)] + ["", None, "a" * 50000, "1" * 50000, "a@b" + ".c" * 20000, "+1" + " 2" * 9000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.fixed] for r in p.find_personal_data(docs).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_secrets_are_found_by_what_introduces_them(spark):
    rng = random.Random(13)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f'some words token = "{key()}" and more' for _ in range(30)] + [f"an order number {rng.randrange(10**11, 10**12)}x here" for _ in range(30)]
    odd = 'then TOKEN = "Zz-made_up/9x9x" ends'
    docs = spark.createDataFrame([*enumerate(texts), (100, odd), (100, odd), (101, "part no1234567890123 only"), (None, odd)], "doc_id long, text string")
    found = p.find_personal_data(docs)
    got = {}
    for r in found.select("doc_id", p.describe(found.spans).alias("spans")).collect():
        got.setdefault(r.doc_id, []).append(r.spans)
    start = odd.index("Zz")
    assert got[100] == [f"secret:{start}:{start + 15}"] * 2 and got[101] == [""] and got[None] == [""]
    assert all(got[i] == ["secret:20:60"] for i in range(30)) and all(got[i] == [""] for i in range(30, 60))
    assert "Python" not in found._jdf.queryExecution().toString()
    assert p.find_personal_data(docs.limit(0)).count() == 0


def test_words_before_fixed_patterns_introduce_other_identifiers(spark):
    texts = [f"you can call me at +1 234 555 {1000 + i} today" for i in range(30)] + ["so call me at 555-867-5309 then", "or call me at 078-05-1120 then", "on the day 2024-01-31 then"]
    found = p.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r.spans for r in found.select("doc_id", p.describe(found.spans).alias("spans")).collect()}
    assert got == {i: "phone:19:34" for i in range(30)} | {30: "secret:14:26", 31: "secret:14:25", 32: ""}


def test_spans_are_counted_by_their_own_kind(spark, workdir):
    texts = ["no 4111111111111111, call +1 234 555 0199", "at 10.0.0.1 and 10.0.0.2", "a.b@c.de or d@e.fg or +1 234 555 0199", "none", None]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:6] for r in queries.personal_data_spans(spark, workdir).collect()}
    digest = lambda text: hashlib.sha256(",".join(f"{p.KINDS[kind]}:{start}:{end}" for start, kind, end in plain_spans(text)).encode()).hexdigest()
    counts = [(0, 0, 1, 1), (0, 2, 0, 0), (2, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert got == {i: (*n, digest(text)) for i, (n, text) in enumerate(zip(counts, texts))}
