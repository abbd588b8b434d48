import re

from eventide.llm import personal_data as P

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        turned = digits[::-1]
        total = sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, kind in enumerate(BASE) for m in re.finditer(BASE[kind], text or "") if valid(kind, m[0])]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


# Addresses and numbers made up for the tests.
TEXTS = [
    None, "", "no data here", "mail a.b@c.de now", "x@y", "a@b.com_x@c.org,d@e.f", "@@a@b.c@d.e", "é😀 call +1 (555) 555-0100 or 555-0100",
    "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 99999999999999999999.1.1.1 0000000255.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "card 4111111111111111, 4012888888881881.",
    "+123456789012345678", "+49 30 1234567 +49", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2 3", "a" * 4000 + "@b.co", "0" * 16, "phone 555-555-0100 and (555) 555-0100",
    "write to jo (at) example.com", "+1.2.3.4.5.6.7.8.9", "a@b.c-", "%@-.-",
]


def test_base_spans_equal_the_patterns(spark):
    rows = list(enumerate(TEXTS * 4)) + [(500, "5 " * 9000), (501, "+1" + "(2" * 9000), (502, "a@b" + ".c" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", P.F.lit(1))
    got = {r["doc_id"]: r for r in P.per_document(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert got[i]["base_spans"] == base_spans(text), text
        assert set(got[i]["base_spans"]) <= set(got[i]["spans"])
    assert P.per_document(docs.limit(0)).count() == 0


def test_estimates_find_the_reliable_labelers():
    counts = [((1, 1, 1, 1), 500), ((1, None, 1, 1), 200), ((0, None, 0, 0), 300), ((1, None, 0, 0), 40), ((0, 1, 1, 1), 10)]
    prior, rates = P.reliabilities(counts)
    assert 0.6 < prior < 0.8
    assert all(hit > false for hit, false in (rates[0], rates[2], rates[3]))
    assert P.posterior(prior, rates, (1, 1, 1, 1)) > 0.95 > 0.05 > P.posterior(prior, rates, (0, None, 0, 0))


def test_long_runs_take_linear_time_and_other_names_vote_against(spark):
    rows = [(1, "8" * 300_000 + " [at] x"), (2, "a" * 300_000 + " (at) "), (3, "9." * 4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: len(r["base_spans"]) for r in P.per_document(docs).collect()} == {1: 0, 2: 0, 3: 1_000}
    named = spark.createDataFrame([(1, "phone 555-555-0100"), (2, "invoice 555-555-0100"), (3, "so 555-555-0100")], "doc_id long, text string")
    votes = {r["doc_id"]: r["v_name"] for r in P.candidates(named).where("kind = 'phone'").collect()}
    assert votes == {1: 1, 2: 0, 3: None}
