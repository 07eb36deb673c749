import random

from starmart.llm import minhash_forest
from starmart.llm.minhash_forest import near_duplicates
from tests.llm.samples import documents, empty, prose, texts
from tests.llm.test_simhash import components


def shingles(text, length=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    length = min(length, len(words)) or 1
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def brute_force(rows):
    """{doc_id: (n_shingles, component_id)}, every document compared with every other."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    ids = sorted(sets)
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = components(pairs, ids)
    return {i: (len(sets[i]), low[i]) for i in ids}


def result(table):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}


def edited(rng, text, places):
    words = text.split(" ")
    for place in rng.sample(range(len(words)), places):
        words[place] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    bases = [prose(rng, n) for n in (8, 30, 80, 200, 200, 400)]
    rows = texts(4) + [edited(rng, base, places) for base in bases for places in (1, 1, 2, 4, 8) if places < 9]
    table = documents(spark, rows).withColumnsRenamed({"lang": "node", "source": "component"})
    assert result(table) == brute_force([(r.doc_id, r.text) for r in table.collect()])
    assert near_duplicates(empty(spark)).count() == 0


def test_large_group_of_copies_that_resemble_only_their_original(spark, monkeypatch):
    """Two copies share less than 80 %, so each can only be found beside the original, among very many others."""
    rng = random.Random(3)
    base = prose(rng, 300)
    rows = [base] + [edited(rng, base, 8) for _ in range(1500)]
    table = documents(spark, rows)
    want = brute_force([(0, base), *((i * 3, text) for i, text in enumerate(rows[1:40], start=1))])
    assert {c for _, c in want.values()} == {0}
    monkeypatch.setattr(minhash_forest, "ROWS_PER_RANGE", 2000)
    joined = sum(c == 0 for _, c in result(table).values())
    assert joined >= 0.99 * len(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "A b c d e f"), (7, "a b c d e f"), (7, "x"), (None, None), (9, None), (8, " ")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(map(str, [
        *found[:0], *[type(found[0])(doc_id=i, n_shingles=n, component_id=c) for i, n, c in
                      [(5, 3, 5), (5, 3, 5), (None, 3, 5), (7, 3, 5), (7, 1, 7), (None, 0, None), (9, 0, 9), (8, 0, 8)]]]))
