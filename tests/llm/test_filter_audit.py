"""The filter audit against applying the filters one after another in every order."""

import string
from collections import Counter
from itertools import permutations

from dayledger.llm import filter_audit

WORDS = [a + b for a in string.ascii_lowercase for b in "aeiou0123456"]


def failures(docs):
    out = []
    for i, text, lang in docs:
        t = text or ""
        words = [w for w in t.replace("\n", " ").replace("\t", " ").split(" ") if w]
        out.append({f for f, failed in {
            "A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t), "D": any(c in "#$%&*|" for c in t),
            "E": any((other or "") == t and j is not None and (i is None or j < i) for j, other, _ in docs),
        }.items() if failed})
    return out


def plain_audit(docs, good, toxic):
    failed, out = failures(docs), {}
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        left = list(range(len(docs)))
        for step, f in enumerate(order, 1):
            for part in {d[2] or "" for d in docs}:
                own = [k for k in range(len(docs)) if (docs[k][2] or "") == part]
                removed = [k for k in left if k in own and f in failed[k]]
                fails = [k for k in own if f in failed[k]]
                shapley[part, f] += len(removed)
                out[part, order, step] = [
                    sum(k in own for k in left) - len(removed), len(removed), len(fails) - len(removed),
                    sum(failed[k] == {f} for k in own), sum(docs[k][0] in good for k in removed),
                    sum(docs[k][0] in toxic for k in removed)]
            left = [k for k in left if f not in failed[k]]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_applying_the_filters(spark):
    clean = " ".join(WORDS[:200])
    texts = [clean, clean + " end", "short", None, "", " \n\t", clean + " #", clean + " |", clean.upper(),
             " ".join(WORDS[:99] * 3), " ".join(WORDS[:100] * 2), "é" * 97 + "ABC", "é" * 96 + "ABC",
             clean.replace("a", "É"), clean, clean + " #", "short", "Short", clean]
    docs = [(i, t, ("en", "fr", "", None)[i % 4]) for i, t in enumerate(texts)]
    docs += [docs[0], (3, "short", "en"), (None, clean, "en"), (None, "alone", "fr"), (None, "alone", "fr")]
    labels = [(i, i % 2, i % 3 and 1) for i in range(18)] + [(4, 1, None), (4, None, 0), (99, 1, 1), (None, 1, 1)]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    rows = filter_audit.audit_filters(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, failed string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == plain_audit(docs, good, toxic)
    assert len(rows) == 3 * 120 * 5


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0


def test_shapley_weights_share_out_all_removals():
    weights = filter_audit.shapley_weights(3)
    # A document that fails filters 0 and 1 counts half for each of them.
    assert [sum(w for c, w in enumerate(row) if c & 3) for row in weights] == [0.5, 0.5, 0]
