"""Exact copies, near copies and repeated passages against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa

from salesmetrics.llm.exact_copies import exact_copies
from salesmetrics.llm.near_copies import inverted_lists, keep_one_of_each, near_copies
from salesmetrics.llm.repeated_text import induced, remove_repeats

ODD = [None, "", " \t\n", "one", "one", "One two", "one  two", "é à ü", "a b " * 3000]


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(words, seed, n):
    rng, words = random.Random(seed), list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
    return words


def corpus():
    base = prose(1, 120)
    group = [" ".join(edited(base, i, i % 9)) for i in range(60)]
    return [*ODD, *group, *[" ".join(prose(i, 40)) for i in range(50, 70)], *[group[0]] * 20]


def test_exact_copies(documents):
    texts = corpus()
    for limit in (500_000, 0):  # with and without a broadcast
        found = {r["doc_id"]: r for r in exact_copies(documents(texts), digest_all=True, broadcast_groups=limit).collect()}
        same = {}
        for i, text in enumerate(texts):
            same.setdefault(text or "", []).append(i)
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            ids, row = same[text or ""], found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (ids[-1], len(ids), i == ids[-1])
            assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(rows).collect()}
    assert found == {(1, 1, 2, True), (None, 1, 2, False), (None, None, 1, True)}


def test_large_and_small_groups_of_one_length(documents):
    texts = [*["same"] * 900, *[f"{i:04d}" for i in range(1200)], *[f"{i:04d}" for i in range(1100)]]
    found = exact_copies(documents(texts)).groupBy("group_size", "kept").count().collect()
    assert {tuple(r) for r in found} == {(900, True, 1), (900, False, 899), (2, True, 1100), (2, False, 1100), (1, True, 100)}
    assert exact_copies(documents(["a"]).where("false")).count() == 0


def test_only_compared_texts_have_a_digest(documents):
    for limit in (500_000, 0):
        found = {r["doc_id"]: r["text_sha256"] for r in exact_copies(documents(["alone", "twice", "twice"]), broadcast_groups=limit).collect()}
        twice = hashlib.sha256(b"twice").hexdigest()
        assert found == {0: None, 1: twice, 2: twice}


def groups(texts, n, percent):
    sets, smallest = [], list(range(len(texts)))
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))})
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(smallest[i], smallest[j])
            changed |= (smallest[i], smallest[j]) != (low, low)
            smallest[i] = smallest[j] = low
    return [(len(s), c) for s, c in zip(sets, smallest)]


def test_near_copies(documents):
    texts = corpus()
    for words in (2, 5):
        found = sorted(tuple(r) for r in near_copies(documents(texts), words=words).collect())
        want = [(i, n, c, i == c) for i, (n, c) in enumerate(groups(texts, words, 80))]
        assert found == want


def test_one_of_each_group_stays_with_all_columns(documents):
    docs = documents(corpus())
    kept = keep_one_of_each(docs.union(docs.where("doc_id = 8")))
    assert kept.schema == docs.schema
    want = [i for i, (_, c) in enumerate(groups(corpus(), 5, 80)) if i == c]
    assert sorted(r["doc_id"] for r in kept.collect()) == want


def test_texts_that_share_an_id_are_judged_one_by_one(documents):
    first, other, last = (prose(seed, 120) for seed in (1, 2, 3))
    texts = [" ".join(x) for x in (first, edited(first, 5, 2), other, last, edited(last, 5, 2))]
    docs = documents(texts).selectExpr("element_at(array(0L, 1L, 1L, 2L, 2L), int(doc_id) + 1) as doc_id", "text")
    kept = [(r["doc_id"], r["text"]) for r in keep_one_of_each(docs).collect()]
    assert {(0, texts[0]), (1, texts[2])} < set(kept)
    assert len(kept) == 3 and {i for i, _ in kept} == {0, 1, 2}


def check_repeats(documents, texts):
    found = {r["doc_id"]: r for r in remove_repeats(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, window in enumerate(windows):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(windows)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        left = bytes(b for b, g in zip(data, gone) if not g)
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(data), sum(gone), spans, left)


def test_repeated_passages(documents):
    shared = " ".join(prose(3, 30))
    check_repeats(documents, [*corpus(), f"é {shared} tail", f"head {shared}", shared[:49], shared[:50], "ab" * 200, "ba" * 300])


def test_passages_that_a_document_holds_twice_in_equal_surroundings(documents):
    texts = []
    for seed in range(100, 120):
        line, around, other = " ".join(prose(seed, 12)), " ".join(prose(seed + 100, 12)), " ".join(prose(seed + 200, 12))
        texts += [f"{other} {line} {other}", f"{around} {line} {around} " * 3]
    check_repeats(documents, texts)


def test_sorted_suffixes_may_be_split_anywhere():
    rows = [(1, 1, 4), (1, 1, 4), (1, 1, 6), (1, 2, 3), (1, 2, 3), (2, 1, 5), (2, 1, 5), (2, 1, 7), (3, 1, 2), (3, 2, 2), (3, 2, 2), (3, 3, 9)]
    sample, context, id_ = (pa.array(x, pa.int64()) for x in zip(*rows))
    start = pa.array(range(len(rows)), pa.int32())
    batch = pa.record_batch([sample, context, id_, start, start], names=["sample", "context", "id", "start", "windows"])
    for size in range(1, len(rows) + 1):
        parts = [batch.slice(i, size) for i in range(0, len(rows), size)]
        found = {(r["start"], r["whole"]) for part in induced(iter(parts)) for r in part.to_pylist()}
        assert found == {(i, i in (2, 7)) for i in range(len(rows)) if i not in (5, 6)}


def test_empty_tables(documents):
    none = documents([]).where("false")
    assert exact_copies(none).count() == near_copies(none).count() == keep_one_of_each(none).count() == remove_repeats(none).count() == 0


def test_sets_of_unlike_sizes_are_not_listed_for_common_values(spark):
    common = list(range(40))
    # made-up sketches: the first two sets may be similar, the third is far too large for that
    rows = [(1, 100, common + [101, 102]), (2, 110, common + [103, 104]), (3, 900, common + [105, 106])]
    sets = spark.createDataFrame(rows, "node long, size long, sketch array<long>")
    assert {r["node"] for r in inverted_lists(sets, 0.8).collect()} == {1, 2}
    assert inverted_lists(sets.where("node <> 2"), 0.8).count() == 0
