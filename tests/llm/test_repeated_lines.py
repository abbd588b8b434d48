import random

from eventide.llm import repeated_lines as L
from test_near_duplicates import components


def shingles(line):
    data = bytes(c + 32 if 65 <= c <= 90 else c for c in line.encode())
    return {data[i : i + 5] for i in range(max(1, len(data) - 4))}


def test_equals_a_comparison_of_all_lines(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(1, 300))).strip() + "x" for _ in range(30)]
    rows = [(0, None), (1, ""), (2, "\n\n "), (3, "one\nOne\n\none"), (4, "a\nb\n")]
    for i in range(5, 90):
        picked = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice("XYZ")
            picked.append("".join(line))
        rows.append((i, "\n".join(picked)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", L.F.lit("")).repartition(4)
    places = {(i, k): line for i, text in rows for k, line in enumerate((text or "").split("\n")) if line.strip()}
    sets = {p: shingles(line) for p, line in places.items()}
    links = [(p, q) for p, a in sets.items() for q, b in sets.items() if p < q and 100 * len(a & b) >= 80 * len(a | b)]
    first = components(sets, links)
    got = {r["doc_id"]: r for r in L.with_lines_kept(docs).collect()}
    for i, text in rows:
        parts = (text or "").split("\n")
        kept = [line for k, line in enumerate(parts) if (i, k) not in first or first[i, k] == (i, k)]
        assert (got[i]["n_lines"], got[i]["n_removed"], got[i]["kept"]) == (len(parts), len(parts) - len(kept), "\n".join(kept))
    assert L.with_lines_kept(docs.limit(0)).count() == 0


def test_short_lines_that_differ_in_a_letter_or_word(spark):
    """Made-up lines of 54 to 69 characters."""
    text = [
        "Read our terms of use before you post a comment on this page",
        "Read our terms of use before you post a comment in this page",
        "Subscribe to the weekly newsletter of the town library and museum now",
        "Subscribe to the weekly newsletter by the town library and museum now",
        "The harbour was quiet when the last ferry came back in",
    ]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in L.with_lines_kept(docs).collect()} == {0: 0, 1: 1, 2: 0, 3: 1, 4: 0}


def test_only_lines_with_links_are_returned(spark):
    """Lines in other cases have the same shingles and are linked; most lines stand alone and take no further part."""
    text = ["one line of some words", "One line of SOME words", "one line of some words!", "another text", "and a third one"]
    docs = spark.createDataFrame(list(enumerate(text)), "id long, text string")
    found = L.linked_texts(docs, L.char_shingles(L.SHINGLE), len(text), bands=L.BANDS)
    assert {r["id"]: r["component"] for r in found.collect()} == {0: 0, 1: 0, 2: 0}


def test_whole_texts_are_shuffled_once(spark):
    """Documents lie in buckets, so the last join moves only the numbers of repeated lines."""
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "two\nthree")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = L.with_lines_kept(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1


def test_lines_of_documents_with_the_same_id(spark):
    docs = spark.createDataFrame([(1, "one\ntwo"), (1, "three\nfour"), (2, "five")], "doc_id long, text string")
    places = L.lines(docs).select("id", L.F.struct("doc_id", "at").alias("place"), "line")
    found = L.lines_at(docs, places).select("line", "text").collect()
    assert sorted(map(tuple, found)) == [(w, w) for w in sorted(["one", "two", "three", "four", "five"])]
