"""Identity resolution against a union-find over all qualifying pairs."""

import re

from pyspark.sql import functions as F

from starmart.plans.identity import customer_identity_resolution, link_edges, number_members
from starmart.sources.tables import read_transactions
from tests.fixtures import edge_feed

TITLES = ("dr.", "mr.", "mrs.", "ms.", "prof.")


def norm(name):
    s = re.sub(" +", " ", name.lower().strip())
    for t in TITLES:
        if s.startswith(t + " "):
            return s[len(t) + 1:]
    return s


def test_components_match_union_find(spark, sf001):
    rows = read_transactions(spark, sf001).collect()
    cust = lambda r: (r.full_name, r.marital_status, r.gender, r.birthdate)
    members, places = set(), {}
    for r in rows:
        c = cust(r)
        if None in c:
            continue
        members.add(c)
        if None not in (r.address, r.city, r.state, r.country):
            places.setdefault(c, set()).add((r.address, r.city, r.state, r.country))
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ms = sorted(members)
    for i, a in enumerate(ms):
        for b in ms[i + 1:]:
            if norm(a[0]) != norm(b[0]):
                continue
            if a[3] == b[3] or (a[2] == b[2] and places.get(a, set()) & places.get(b, set())):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for m in ms:
        groups.setdefault(find(m), []).append(m)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {(r.full_name, r.marital_status, r.gender, r.birthdate):
           ((r.rep_full_name, r.rep_marital_status, r.rep_gender, r.rep_birthdate), r.component_size)
           for r in customer_identity_resolution(spark, sf001).collect()}
    assert got == want


def test_links_are_pairs_of_member_numbers(spark):
    feed = edge_feed(spark).withColumns({"has_customer": F.expr("birthdate IS NOT NULL"), "has_location": F.lit(True)})
    other = feed.where("full_name = 'Ann Lee'").withColumn("marital_status", F.lit("Married"))
    members = number_members(feed.union(other))
    number = {(r.full_name, r.marital_status): r.member for r in members.collect()}
    assert sorted(number, key=number.get) == sorted(number)
    ends = {number["Ann Lee", "Single"], number["Ann Lee", "Married"]}
    links = [set(r) for r in link_edges(feed.union(other), members).collect()]
    assert links == [ends, ends]
