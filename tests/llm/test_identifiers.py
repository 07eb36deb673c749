import hashlib
import re

from pyspark.sql import functions as F

from starmart.llm import identifiers
from tests.llm.samples import documents, empty, texts

# Made-up addresses, numbers and texts; none belongs to anyone.
ODD = ["a@b.c@d.e x@@y.z .@-.- @a.b mail: ann.lee+x@mail-1.example.com.", "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.01 1.2.3",
       "4111 1111 1111 1111 and 4111-1111-1111-1112, 411111111111", "+1 (222) 333-4444 +12 +1 2 3 4 5 6 7 8 ( ) +123456789012345678",
       "ünï 漢字 é@x.yz ñ+49 30 123 456 78.", "9" * 5000, "@" * 3000, "1." * 3000, "+" + "1-" * 40, "5500 0000 0000 0004" * 3]


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_fixed_forms_equal_plain_patterns(spark):
    table = documents(spark, ODD + texts(4, 20)).cache()
    got = {r.doc_id: [tuple(s) for s in r.fixed] for r in identifiers.personal_data(table).collect()}
    assert got == {r.doc_id: expected(r.text) for r in table.collect()}
    assert sum(map(len, got.values())) > 10
    assert identifiers.personal_data(empty(spark)).count() == 0


def test_contexts_of_known_numbers_find_unknown_ones(spark):
    seeds = [f"Please call me at +1 (20{i}) 555-010{i} today" for i in range(9)]
    table = documents(spark, seeds + ["Please call me at 555-7788 today", "order no 12345 is late", "order no 54321 is late"])
    rows = identifiers.personal_data(table).orderBy("doc_id").collect()
    assert [tuple(s) for s in rows[9].added] == [(18, 3, 26)]
    assert not any(r.added for r in rows[:9] + rows[10:])
    masked = identifiers.masked_documents(table.withColumn("all_text", F.col("text"))).orderBy("doc_id").collect()
    assert masked[0].text == masked[9].text == "Please call me at [phone] today" and masked[10].text == masked[10].all_text


def test_numbers_are_found_whole(spark):
    seeds = [f"Please call me at +1 (20{i}) 555-010{i} today" for i in range(9)]
    forms = ["(555) 123-4567", "555 123 4567", "555.123.4567", "(5551234)"]
    rows = [(50, f"Please call me at {form} today") for form in forms] + [(50, None), (50, "room 12 a1b2c3d4 2024-06-01T10")]
    table = documents(spark, seeds).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    table = table.withColumn("added", F.lit("own")).withColumn("text_key", F.lit(7))
    found = identifiers.personal_data(table).where("doc_id = 50").collect()
    assert sorted([tuple(s) for s in r.added] for r in found) == [[], [], [(18, 3, 30)], [(18, 3, 30)], [(18, 3, 32)], [(19, 3, 26)]]
    masked = identifiers.masked_documents(table)
    assert masked.columns == table.columns and masked.where("added = 'own' AND text_key = 7").count() == 15
    assert masked.where("text = 'Please call me at [phone] today'").count() == 12
    assert masked.where("text = 'Please call me at ([phone]) today'").count() == 1


def test_query_on_files(spark, tmp_path):
    documents(spark, ["ip 10.0.0.1 to a.b@example.org, card 4111 1111 1111 1111", None]).write.parquet(str(tmp_path / "documents.parquet"))
    first, second = identifiers.document_identifiers(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 1, 1, 0)
    assert first.spans == "ip:3:11,email:15:30,card:37:56"
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert (second.n_email, second.spans) == (0, "")
