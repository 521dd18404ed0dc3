"""Licence scans against a plain search for phrases, and notices that were edited for the tests."""

from __future__ import annotations

import random
import re

from tickbars.llm import license_scan

SCHEMA = "doc_id long, text string, labels string, share double"


def named(text: str | None) -> tuple:
    lowered = (text or "").translate(str.maketrans(license_scan.UPPER, license_scan.LOWER))
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for phrase, label in license_scan.PHRASES.items():
        wanted = phrase.split(" ")
        found += [(k, label) for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
    places = [k for k, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_named_licences_equal_a_plain_search(spark):
    chosen = random.Random(8)
    parts = ["MIT", "license", "License,", "mit", "cc", "by", "CC-BY", "apache", "GNU", "general", "public", "é", "word", "\n", "/", "42", "licenses"]
    texts = [" ".join(chosen.choice(parts) for _ in range(chosen.randrange(60))) for _ in range(400)]
    texts += [None, "", "...", "mit license", "MIT LICENSE mit license", "gnu general public license", "cc", "w " * 30_000 + "MIT-License"]
    rows = [(n, text, "x", 0.1) for n, text in enumerate(texts)] + [(0, texts[0], "x", 0.1), (None, "Apache License", None, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    got = sorted((tuple(r)[:6] for r in found), key=repr)
    assert got == sorted(((doc_id, *named(text)) for doc_id, text, *_ in rows), key=repr)
    assert all(0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in found)


def test_quoted_notices(spark):
    mit = license_scan.NOTICES["mit"][0]
    edited = mit.replace("hereby granted", "hereby freely granted").replace("modify, ", "").replace("charge", "any charge")
    rows = [
        (1, "Some code. " + mit, {"mit"}),
        (2, "A longer text goes before it. " + edited.upper() + " and more after it", {"mit"}),
        (3, " ".join(mit.split(" ")[:25]), set()),  # half of a notice
        (4, "GNU Lesser General Public License", {"lgpl"}),
        (5, "published under CC BY-NC 4.0", {"cc-by", "cc-by-nc"}),
        (6, "Permission is hereby granted to enter the park free of charge, to any person", set()),
        (7, license_scan.NOTICES["isc"][0] + "\n" + license_scan.NOTICES["bsd"][1], {"isc", "bsd"}),
    ]
    docs = spark.createDataFrame([(n, text) for n, text, _ in rows], "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert {n: set(filter(None, r["labels"].split(","))) for n, r in found.items()} == {n: labels for n, _, labels in rows}
    assert found[1]["score"] == 1 and 0.8 <= found[2]["score"] < 1 and found[3]["score"] == 0
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
