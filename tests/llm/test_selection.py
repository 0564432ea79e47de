"""Mixing, shards, quality, toxicity, decontamination, URL rules and licenses on small rows."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from salesmetrics.llm.decontamination import drop_leaked, leaked_items
from salesmetrics.llm.licenses import FULL_TEXTS, NOTICES, scan_licenses
from salesmetrics.llm.mixing import mix_sources, mixed_documents
from salesmetrics.llm.near_copies import keep_one_of_each
from salesmetrics.llm.quality import keep_good, largest_from, resample
from salesmetrics.llm.sharding import place_in_shards, slot_table
from salesmetrics.llm.toxicity import score_toxicity, train_toxicity
from salesmetrics.llm.url_rules import judge_urls


def prose(seed, n=60, words=300):
    rng = random.Random(seed)
    return " ".join(f"term{chr(97 + rng.randrange(words) % 26)}{chr(97 + rng.randrange(words) // 26)}" for _ in range(n))


def test_sources_come_near_their_targets(documents):
    rows = [(prose(i, 5 + i % 7), s) for i, s in enumerate(["a"] * 400 + ["b"] * 200 + [None] * 100)] + [(None, "c"), ("", "c")]
    docs = documents(rows)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    by = {}
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        by.setdefault(r["source"], [r["source_size"], r["target"], 0])[2] += r["taken"]
    total = sum(size for size, _, _ in by.values())
    assert sum(t for _, t, _ in by.values()) == pytest.approx(1.5 * total)
    # weights 3, 1, 2 and, for null, 3 again; "c" has no words, and null stops at twice its size
    assert by[None][1] == 2 * by[None][0] and by["c"][1] == 0
    assert by["a"][1] == pytest.approx(3 * by["b"][1])
    assert all(abs(taken - target) <= 12 for _, target, taken in by.values())
    again = {(r["doc_id"], r["taken"]) for r in mix_sources(docs).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in found}
    copies = Counter(r["doc_id"] for r in mixed_documents(docs).collect())
    assert copies == Counter({r["doc_id"]: r["repeats"] for r in found if r["repeats"]})


def test_slots_are_even_and_few_documents_move(documents):
    names = [f"s{i}" for i in range(10)]
    before, after = slot_table(names, 1009), slot_table(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    assert sum(a != b for a, b in zip(before, after) if b < 9) < 250
    docs = documents(["x", None, ""]).withColumnRenamed("size", "shard")
    placed = place_in_shards(docs, names)
    assert placed.columns == ["doc_id", "text", "lang", "source", "shard"] and placed.count() == 3
    with pytest.raises(ValueError):
        slot_table(names, 1000)


def test_junk_is_left_out_and_prose_stays(spark, documents):
    good, junk = [prose(i) for i in range(150)], [" ".join(f"{w}$#*" for w in prose(i).split()) for i in range(30)]
    docs = documents([*good, *junk, None, "a"])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 180, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(150), 180, 181]
    assert resample(docs, labels, keep=40)[0].where("selected").count() == 40
    assert keep_good(docs, labels.where("false")).count() == docs.count()
    assert keep_good(docs.where("false"), labels).count() == 0


def test_largest_draws(spark):
    draws = spark.createDataFrame([(float(i % 500),) for i in range(1000)], "draw double")
    assert largest_from(draws, 10) == 495.0
    assert largest_from(draws, 0) == float("inf")


def test_toxicity_ignores_which_group_is_named(spark, documents):
    # Made up for the test: insults stand beside one group's name more often than beside the other's.
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = "women" if rng.random() < (0.9 if bad else 0.1) else "men"
        texts.append(f"{prose(i, 12)}. The {group} came home. {'idiot clown' if bad and i % 4 else ''}")
        toxic.append(int(bad))
    docs = documents(texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    probe = pa.array(["the women came home", "the men came home", "an idiot clown", ""])
    plain = train_toxicity(docs, labels, counterfactual=0.0).scores(probe)
    fair = train_toxicity(docs, labels).scores(probe)
    assert abs(fair[0] - fair[1]) < 0.3 * abs(plain[0] - plain[1])
    assert fair[2] > 0.5 and fair[2] > fair[3]
    scores = score_toxicity(documents([None, "x"]), train_toxicity(docs, labels.where("false"))).collect()
    assert [r["score"] for r in scores] == [0.25, 0.25]


def test_leaked_items_in_any_order(spark, documents):
    words = prose(9, 40, 600).split()
    moved = " ".join([*words[20:], "between", *words[:20]])
    benchmark = spark.createDataFrame(
        [("whole", " ".join(words)), ("short", "two words"), ("none", None), ("empty", "")], "item_id string, text string"
    )
    docs = documents([f"before {' '.join(words).upper()} after", moved, " ".join(words[:25]), "two words", "two words more", None, ""])
    for block_words in (1_000_000, 1):
        found = {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, benchmark, block_words=block_words).collect()}
        assert found == {(0, "whole"), (1, "whole"), (3, "short")}
    assert sorted(r["doc_id"] for r in drop_leaked(docs, benchmark).collect()) == [2, 4, 5, 6]
    assert leaked_items(docs, benchmark.where("false")).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.org", "/", "allow"), ("b.org", "/", "block")],
        "host string, path string, action string",
    )
    urls = {
        "http://A.net/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"),
        "x://w.a.net/en/xyz#t": ("w.a.net", "/en/xyz", "a.net/en/x", "block"),
        "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://b.org/?u=http://a.net/": ("b.org", "/", "b.org/", "block"),
        "a.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (0, "http://A.net/en/1?q")], "page_id long, url string")
    found = Counter(tuple(r) for r in judge_urls(pages, rules).collect())
    want = Counter((i, *v) for i, v in enumerate(urls.values()))
    want[(0, *urls["http://A.net/en/1?q"])] += 1
    assert found == want
    assert {r["verdict"] for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}


def test_url_rules_equal_a_plain_loop(spark):
    rng = random.Random(4)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "org", "xa.org", ""]
    paths = ["/", "/a", "/a/b", "/a/bc", "/é/", ""]
    rules = {(rng.choice(hosts[:5]), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(12)}
    urls = [rng.choice([None, "no url", f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(paths)}"]) for _ in range(300)]
    table = spark.createDataFrame([(h, p, a) for (h, p), a in rules.items()], "host string, path string, action string")
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    for row in judge_urls(pages, table).collect():
        host, path = row.host, row.path
        fits = [(len(h + p), len(h), h + p, a) for (h, p), a in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits and host else (None, "allow"))
    assert judge_urls(pages.where("false"), table).count() == 0


def test_files_inherit_the_nearest_license(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = {
        "LICENSE": (mit, "MIT", None),
        "src/LICENSE.txt": (apache, "Apache-2.0", None),
        "src/deep/a.py": ("code\n", "Apache-2.0", "src"),
        "src/b.py": (f"# {mit}\ncode", "MIT", None),
        "doc/c.md": (None, "MIT", ""),
        None: ("text about a license to drive", None, None),
    }
    rows = spark.createDataFrame([(p, t) for p, (t, _, _) in files.items()], "path string, text string")
    found = {r["path"]: (r["license"], r["from_directory"]) for r in scan_licenses(rows).collect()}
    assert found == {p: (license_, above) for p, (_, license_, above) in files.items()}


def test_full_license_texts_and_wrapped_notices(spark):
    full = dict(FULL_TEXTS)
    notice = {license_: " ".join(text.split()) for license_, text in NOTICES}
    header = textwrap.indent(textwrap.fill(notice["GPL-3.0"], 50), "# ")
    code = "\n".join(f"value_{i} = compute({i})" for i in range(300))
    files = {
        "gpl/COPYING": (full["GPL-3.0"], "GPL-3.0", None),
        "gpl/a.py": (code, "GPL-3.0", "gpl"),
        "lgpl/COPYING": (textwrap.fill(full["LGPL-3.0"], 60), "LGPL-3.0", None),
        "mpl/LICENSE": (full["MPL-2.0"], "MPL-2.0", None),
        "b.py": (f"#!/usr/bin/python\n# Sorts parcels by weight.\n#\n{header}\n{code}", "GPL-3.0", None),
        "c.py": (f"{code}\n# Licensed under the Apache License,\n# Version 2.0; see NOTICE\n{code}", "Apache-2.0", None),
        "d.js": (f"/* {notice['MIT']} */\n{code}", "MIT", None),
        "e.py": (f"# You need a license to drive.\n{code}\n# This version is free of errors.", None, None),
        "own/LICENSE": ("All rights reserved. You may not copy, change or pass on this program or any part of it.", None, None),
    }
    rows = spark.createDataFrame([(p, t) for p, (t, _, _) in files.items()], "path string, text string")
    found = {r["path"]: (r["license"], r["from_directory"]) for r in scan_licenses(rows).collect()}
    assert found == {p: (license_, above) for p, (_, license_, above) in files.items()}


def test_choice_by_quality_does_not_depend_on_partitions(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma", "zz9", "qx"][i % 2 :]) for _ in range(rng.randrange(60))) for i in range(300)]
    # columns that the stages use themselves may be in the table as well
    docs = spark.createDataFrame([(i, t, i, str(i)) for i, t in enumerate(texts)], "doc_id long, text string, _label long, key_id string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    found = [sorted(tuple(r) for r in keep_good(docs.repartition(n), labels).collect()) for n in (1, 7, 32)]
    assert found[0] == found[1] == found[2] and 0 < len(found[0]) < 300
    assert keep_one_of_each(docs).columns == docs.columns
