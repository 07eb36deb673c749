import re
from collections import Counter

from starmart.llm import collocations as mining
from tests.llm.samples import documents, empty, texts


def brute_force(rows, support, best):
    """All result rows, from counts of every phrase of up to five words."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= support and len(p) > 1}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= a}
        ranked = []
        for phrase, a in often.items():
            cuts = [(1000 * a * total[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in hidden:
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(mining, "PHRASES_PER_BUCKET", 5_000)
    rows = texts(5) + ["of the; Of the\tyear. of the", "été  à la mode,été à la mode"] * 9
    table = documents(spark, rows).withColumnsRenamed({"source": "words", "n_chars": "block"})
    table = table.unionByName(table.where("doc_id % 15 = 0"))
    data = [(r.lang, r.text) for r in table.collect()]
    for support, best in ((4, 2000), (9, 7)):
        want = brute_force(data, support, best)
        assert len(want) > 10 and any(row[2].count(" ") == 4 for row in want) or best == 7
        assert sorted(tuple(r) for r in mining.collocations(table, support=support, best=best).collect()) == want


def test_tables_without_phrases(spark):
    assert mining.collocations(empty(spark)).count() == 0
    assert mining.collocations(documents(spark, [None, "", "a b c"])).count() == 0
