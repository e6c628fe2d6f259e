"""Operators on documents, against brute force, on small made-up rows."""

import hashlib
import os
import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dayledger.llm import decontamination, lines, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"


def documents(spark, texts, first=0):
    """Documents with every other column null, one of them named like a column that operators add."""
    return spark.createDataFrame([(first + i, t, None, None, None, "own") for i, t in enumerate(texts)],
                                 DOCS)


def plain_fingerprint(text, n=4):
    words = [w for w in "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(keys, prints, bits):
    root = dict.fromkeys(keys)
    for k in sorted(keys):
        if root[k] is None:
            todo = [k]
            while todo:
                a = todo.pop()
                if root[a] is None:
                    root[a] = k
                    todo += [b for b in keys if root[b] is None
                             and (prints[a] ^ prints[b]).bit_count() <= bits]
    return root


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(300)]
    texts = [None, "", " \n\t", "one", "ONE", "Two words"]
    for _ in range(25):
        text = rng.choices(words, k=rng.choice((5, 60, 400)))
        texts += [" ".join(text), "\n".join(text).upper().replace("É", "é")]
        for _ in range(4):
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(list(prints), prints, 4)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4), st.integers(0, 63), st.integers(0, 63)),
                min_size=1, max_size=120))
def test_trie_join_links_what_all_pairs_link(rows):
    centres = [0, 0xFFFF0000FFFF0000, 0x123456789ABCDEF0, 1 << 63, 0xFFFFFFFFFFFFFFFF]
    keys = sorted({(g, centres[c] ^ (1 << a) ^ (1 << b)) for g, c, a, b in rows})
    group, prints = zip(*keys)
    root = simhash.join_nodes(np.array(group), np.array(prints, np.uint64), 3)
    expected = smallest_reachable(range(len(keys)), [g << 70 | g << 80 | g << 90 | g << 100 | p if g != 2
                                                     else p | 31 << 110 for g, p in keys], 3)
    assert root.tolist() == [expected[i] for i in range(len(keys))]


def test_buckets_beyond_the_limit_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TRIE_ROWS", 20)
    values = [(i, i * 0x10001 % (1 << 15)) for i in range(150)]
    nodes = spark.createDataFrame(values, "node long, print long")
    from dayledger.llm.components import connected_components
    found = {r.a: r.b for r in connected_components(simhash.near_links(nodes, 2)).collect()}
    expected = smallest_reachable(range(150), [p for _, p in values], 2)
    assert {i: found.get(i, i) for i in range(150)} == expected


def plain_line_dedup(docs, min_chars=40, min_documents=5):
    def key(line):
        return "".join(c.lower() if c in string.ascii_uppercase else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    return {i: "\n".join(x for x in (t or "").split("\n") if not (
        len(key(x)) >= min_chars and len(holders[key(x)]) >= min_documents and i != max(holders[key(x)])))
        for i, t in docs}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    pool = ["Menu " * 9, "É" * 40, "x" * 39, "y" * 40, "short", "", " \t" + "Banner text " * 5 + "\r",
            "banner text " * 5, "Privacy notice, all rights reserved by no one"]
    texts = [None, "", "\n", "\n\n"] + ["\n".join(rng.choices(pool, k=rng.randrange(1, 9)))
                                        for _ in range(40)]
    rows = lines.drop_repeated_lines(documents(spark, texts).drop("n_lines")).collect()
    assert {r.doc_id: r.text for r in rows} == plain_line_dedup(list(enumerate(texts)))
    for r in rows:
        before = (texts[r.doc_id] or "").split("\n")
        assert r.n_lines == len(before)
        left = len(r.text.split("\n")) if r.n_dropped < len(before) else 0
        assert r.n_lines - r.n_dropped == left
    assert lines.drop_repeated_lines(documents(spark, []).drop("n_lines")).count() == 0


def test_counts_take_the_place_of_columns_with_their_names(spark):
    docs = documents(spark, ["one\ntwo", None])
    counted, plain = lines.drop_repeated_lines(docs), lines.drop_repeated_lines(docs, counts=False)
    assert counted.columns == [c for c in docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.n_lines) for r in counted.collect()) == [(0, 2), (1, 1)]
    assert plain.columns == docs.columns and {r.n_lines for r in plain.collect()} == {"own"}


def test_repeated_lines_with_null_and_repeated_keys(spark):
    line = "the same long line stands in all of these documents"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line + "\nown"), (3, line),
                                  (4, line), (4, "other")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.text) for r in lines.drop_repeated_lines(docs).collect())
    assert rows == [("1", ""), ("1", ""), ("2", "own"), ("3", ""), ("4", "other"), ("4", line),
                    ("None", "")]


def edit_distance(pattern, text):
    """Smallest distance to any substring, by the plain recurrence."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, c in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != c), last[j] + 1, row[j - 1] + 1))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance(pattern, text):
    distance, _ = decontamination.best_match(pattern, decontamination.letter_masks(pattern), text)
    assert distance == edit_distance(pattern, text)


def leaks_by_document(docs, items, **options):
    """All documents with their leaks in order."""
    found = {r.doc_id: [] for r in docs.collect()}
    for r in decontamination.find_leaks(docs, items, **options).collect():
        found[r.doc_id].append(tuple(r.leak))
    return {i: sorted(hits) for i, hits in found.items()}


def test_leaks_survive_edits(spark):
    rng = random.Random(9)
    item = "What is the name of the river that flows through the old town and past the mill twice?"
    budget = int(len(item) * decontamination.ERROR_RATE)

    def edited(n):
        letters = list(item)
        for i in rng.sample(range(len(item)), n):
            letters[i] = rng.choice(("", "#", letters[i] + "~"))
        return "".join(letters)

    texts = [None, "", item, item.upper().replace(" ", "\n "), f"before {edited(budget)} after",
             f"before {edited(1)}", f"{edited(2 * budget)}", "Nothing to see here. " * 900 + item,
             item[:40], f"{edited(3)} {item} {item}"]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, item), (5, "the name"),
                                   (6, "Another question that no document holds at all")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    leaks = leaks_by_document(docs, items)
    found = {i: [hit[:2] for hit in hits] for i, hits in leaks.items()}
    for i, t in enumerate(texts):
        d = edit_distance(decontamination.plain(item), decontamination.plain(t))
        short = re.search(r"\bthe name\b", decontamination.plain(t))
        assert found[i] == [(1, d)] * (d <= budget) + [(5, 0)] * bool(short), (i, d)
    _, _, start, length = leaks[7][0]
    assert decontamination.plain(texts[7])[start:start + length] == item.lower()
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert leaks_by_document(docs, items, block_chars=1) == leaks
    clash = docs.withColumnRenamed("lang", "leak")
    assert leaks_by_document(clash, items) == leaks


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who is Ada?"), (2, "art"), (3, "誰ですか")], "item_id long, text string")
    docs = documents(spark, ["So: who  is ada? She", "who is adam?", "a party of art", "party, start", "彼は誰ですかと"])
    assert leaks_by_document(docs, items) == {
        0: [(1, 0, 4, 11)], 1: [], 2: [(2, 0, 11, 3)], 3: [], 4: [(3, 0, 2, 4)]}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_jobs_on_sample_tables(spark, data_root, scale):
    from dayledger.llm import jobs
    folder = os.path.join(data_root, scale)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    cleaned = plain_line_dedup(docs)
    rows = jobs.clean_lines(spark, folder).collect()
    assert {r.doc_id: r.kept_sha256 for r in rows} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in cleaned.items()}
    prints = {i: plain_fingerprint(t) for i, t in docs}
    found = jobs.find_near_duplicates(spark, folder).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(list(prints), prints, 4)
