import random

import xxhash

from starmart.llm import simhash
from starmart.llm.components import connected_components
from tests.llm.samples import documents, empty, texts


def fingerprint(text, length):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    length = min(length, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + length]), 42) for i in range(len(words) - length + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(pairs, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_fingerprints_and_groups_equal_brute_force(spark):
    table = documents(spark, texts(3)).cache()
    prints = {r.doc_id: fingerprint(r.text, 4) for r in table.collect()}
    ids = sorted(prints)
    pairs = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(pairs, ids)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(table).collect()}
    assert got == {i: (prints[i], want[i]) for i in ids}
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_links_join_everything_within_the_distance(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(60)}
    prints = list(prints | {rng.getrandbits(64) for _ in range(300)})
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    for distance in (1, 4):
        keyed = nodes.select(simhash._variants(distance), "node", "fingerprint")
        links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: simhash._linked(distance, b), "a long, b long")
        got = {r.node: r.component for r in connected_components(links).collect()}
        pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance]
        want = components(pairs, range(len(prints)))
        assert got == {n: c for n, c in want.items() if n != c}


def test_components_of_long_chains(spark):
    chain = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)] + [(200, 300), (300, 200), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 300: 200}
