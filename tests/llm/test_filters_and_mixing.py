import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import language, line_cleaning, mixing
from tests.llm.samples import documents, empty, prose, texts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_quality_counts_equal_brute_force(spark):
    table = documents(spark, ["a b\na b\n\nc\r\nc\na b", "# x | y\n" * 12, *texts(8)]).cache()
    want = {r.doc_id: counts(r.text) for r in table.collect()}
    rows = line_cleaning.clean_lines(table).collect()
    assert {r.doc_id: tuple(r[name] for name in line_cleaning.COUNTS) for r in rows} == want
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)
    assert line_cleaning.clean_lines(empty(spark)).count() == 0


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    good = "\n".join(prose(random.Random(i), 12).replace("\n", " ") + "." for i in range(5))
    menu = " | ".join(prose(random.Random(9), 30).split())
    shout = " ".join(word + "!!" for word in prose(random.Random(10), 30).upper().split())
    rows = line_cleaning.clean_lines(documents(spark, [good, f"{menu}\n{good}", menu, shout])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, False]
    assert rows[0].clean_text == rows[1].clean_text == good


def verdict(text):
    """The line rules, line by line in plain Python: how many words go."""
    ends, lines = ".!?:;\"')…。！？”’»؟۔।", [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    words = [re.findall(r"[^\x20\x09-\x0D]+", line) for line in lines]
    short = [len(own) <= 4 and len(line) <= 40 and own[-1][-1] not in ends + ",，、،" for own, line in zip(words, lines)]
    lost = 0
    for i, (own, line) in enumerate(zip(words, lines)):
        first, last = i, i
        while first and short[first - 1]:
            first -= 1
        while last + 1 < len(lines) and short[last + 1]:
            last += 1
        separators = sum(word in "|>/·»•›→" for word in own)
        lost += len(own) * bool(
            short[i] and last - first >= 4
            or separators > 1 and len(own) - separators <= 3 * (separators + 1) or separators > 0.3 * len(own)
            or sum(word.endswith("!!") for word in own) > 0.3 * len(own)
            or len(own) >= 40 and not any(word[-1] in ends for word in own)
            or len(re.findall(r"[#*$%&|<>]", line)) > 0.3 * len(own)
            or line in lines[:i]
            or len(own) <= 25 and any(phrase.decode() in line.lower() for phrase in line_cleaning.PHRASES))
    return lost


def test_line_rules_equal_brute_force(spark):
    # Made-up menus, notices and prose.
    menu = "About us | Contact us | Our team | Site map"
    entries = "Home\nNews and views\nOur shops\nJobs\nHelp"
    policy = " ".join(["The court read the privacy policy of the firm aloud, and nobody spoke."] * 1 + [prose(random.Random(4), 190)]).replace("\n", " ")
    cyrillic, german = ("кот идет домой " * 14).strip(), ("der Gruß am Fuß " * 14).strip()
    rows = ["\n".join(f"{menu} {i} | Page {i}" for i in range(10)), entries, entries + "\nA sentence ends here.", entries.replace("\n", ".\n"), policy,
            "Read our Privacy Policy", cyrillic, german, cyrillic + "。", "a > b", "wow!! yes!! no", "! !! é!!", *texts(12)]
    table = documents(spark, rows).cache()
    got = {r.doc_id: (r.n_lost_words, r.kept) for r in line_cleaning.clean_lines(table).collect()}
    base = {r.doc_id: r.base_failed for r in line_cleaning.clean_lines(table).collect()}
    for r in table.collect():
        lost = verdict(r.text)
        assert got[r.doc_id] == (lost, not base[r.doc_id] and lost <= 0.5 * counts(r.text)[0]), r.text
    assert [got[3 * i][1] for i in (0, 4)] == [False, True] and got[18][0] == 42


def test_kernel_model_equals_plain_ridge_regression(spark):
    # Made-up languages with other vowels and consonants.
    rows = [(i, prose(random.Random(i), 12).translate(str.maketrans("aeioubdgk", "ouaeivzhj") if i % 2 else {}), "ab"[i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    grams = [{text.lower()[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)} for _, text, _ in rows]
    kernel = np.array([[len(x & y) / (len(x) * len(y)) ** 0.5 for y in grams] for x in grams])
    truth = np.array([[lang == name for name in "ab"] for *_, lang in rows], float)
    plain = kernel[40:, :40] @ np.linalg.solve(kernel[:40, :40] + language.RIDGE * np.eye(40), truth[:40])
    got = language.predict(table.where("doc_id >= 40"), *language.fit(table.where("doc_id < 40"))).orderBy("doc_id").collect()
    clear = np.abs(plain[:, 0] - plain[:, 1]) > 0.05  # n-grams that share a place move scores a little
    assert clear.sum() > 10 and all(r.lang_pred == "ab"[k] for r, k, sure in zip(got, plain.argmax(1), clear) if sure)
    assert np.abs(np.array([r.score for r in got]) - np.clip(plain.max(1), 0, 1)).max() < 0.05


def test_many_labels_share_one_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_SAMPLE", 60)
    monkeypatch.setattr(language, "MAX_LANGUAGES", 30)
    table = spark.range(2000).selectExpr("id AS doc_id", "concat('text of ', id) AS text", "concat('l', id % 40) AS lang")
    languages, matrix = language.fit(table)
    assert 0 < len(languages) <= 30 and matrix.shape[1] == len(languages)


def test_stages_keep_columns_with_their_own_names(spark, tmp_path):
    table = documents(spark, [prose(random.Random(i), 60) for i in range(8)])
    own = ["score", "lang_pred", "row_key", "repetition", "copies", "plan", "added", "text_key", "component_id", "share"]
    for name in own:
        table = table.withColumn(name, F.concat(F.lit(name), "doc_id"))
    spark.createDataFrame([("q", "nothing like it")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:len(table.columns)] == table.columns
    assert docs.columns[len(table.columns):] == ["repetition_"]
    rows = docs.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in own)


def test_languages_of_unseen_texts(spark):
    # Made-up languages: the same words in two spellings.
    rows = [(i, ("".join(c + "h" * (c in "bdgkpt") for c in t) if i % 2 else t), "ab"[i % 2]) for i, t in
            enumerate(prose(random.Random(i), 40) for i in range(400))]
    table = spark.createDataFrame(rows + [(900, None, "a"), (901, "12 !", "b"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id < 300 OR doc_id >= 900"))
    got = {r.doc_id: r for r in language.predict(table, *model).collect()}
    assert sum(got[i].lang_pred == "ab"[i % 2] for i in range(300, 400)) >= 98
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.predict(table, *language.fit(table.limit(0))).where("lang_pred = 'und'").count() == 403


def test_mix_meets_its_targets(spark):
    sizes = {None: 50, "a": 900, "b": 20, "c": 300, "d": 0}
    rows = [(i, " ".join(["w"] * (i % 9 + 1)) if size else None, source) for i, (source, size) in
            enumerate((s, n) for s, n in sizes.items() for _ in range(n or 2))]
    plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = defaultdict(list)
    for r in plan.collect():
        found[r.source].append(r)
    assert sum(map(len, found.values())) == len(rows)
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    total = {s: sum(r.size for r in own) for s, own in found.items()}
    low, high = 0.0, 1e6
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * total[s], level * weights[s]) for s in total) < sum(total.values()) else (low, level)
    for source, own in found.items():
        assert abs(own[0].target - min(3 * total[source], level * weights[source])) < 1e-3
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 5 and max(r.copies for r in own) <= 3
    assert sorted(map(str, plan.collect())) == sorted(map(str, plan.repartition(7).collect()))
    assert mixing.mix_plan(empty(spark)).count() == 0


def test_pipeline_stages_in_order(spark, tmp_path):
    plain = [prose(random.Random(i), 60) for i in range(20)]
    table = documents(spark, [*plain, plain[0], "1234 5678", None, plain[1] + " mail to a.b@example.org"])
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", plain[5])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) - {69} == {3 * i for i in range(20) if i != 5}
    assert "example.org" not in "".join(kept.values())
    assert set(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().toPandas()["doc_id"]) <= set(kept)


def test_pipeline_keeps_rows_with_repeated_and_missing_ids(spark, tmp_path):
    # Made-up documents; the last ones hold a made-up address.
    plain = [prose(random.Random(i), 60) for i in range(12)]
    mail = [f"{prose(random.Random(50 + i), 60)} mail to a.b@example.org" for i in range(2)]
    rows = [(1, plain[0])] * 4 + [(2, plain[1]), (2, plain[2]), (2, plain[3])] + [(None, t) for t in plain[4:]] + [(5, mail[0]), (5, mail[1])]
    table = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("q", plain[3]), ("r", plain[4])], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    sizes, docs = [], table
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        sizes.append(docs.count())
    assert sizes == [17, 14, 12, 12, 12]
    found = Counter((r.doc_id, r.text) for r in docs.collect())
    masked = [(5, t.replace("a.b@example.org", "[email]")) for t in mail]
    assert found == Counter([(1, plain[0]), (2, plain[1]), (2, plain[2]), *((None, t) for t in plain[5:]), *masked])


def test_unlabelled_documents_stay_without_a_language(spark, tmp_path):
    table = documents(spark, ["some words", "12 !", None, "", "кот"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, table, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.text, r.lang) for r in kept] == [("some words", None), ("кот", None)]
