"""The filter audit against filters applied one after another, on texts made up for the test."""

import re
from itertools import permutations

from panelcast.llm.filter_audit import FILTERS, audit_filters, failed_filters, shapley_weights

WORDS = " ".join(f"word{i}" for i in range(120))
#: doc_id, text, lang, and a clashing column. Repeated ids, copies across languages, odd white space.
ROWS = [
    (7, WORDS, "xx", 1), (3, WORDS, None, 1), (3, WORDS, "xx", 1), (9, WORDS, "", 1), (None, WORDS, "xx", 1),
    (1, None, "xx", 1), (2, "", "xx", 1), (4, " \t\n ", "yy", 1), (5, WORDS + " $5", "yy", 1), (6, "SHOUT " * 150, "yy", 1),
    (8, "a b " * 90, "xx", 1), (10, "ÉÉ A b" * 40, "xx", 1), (11, "x" * 40_000, "xx", 1),
    (12, WORDS.upper() + "|", "xx", 1), (13, WORDS.upper() + "|", "yy", 1), (None, None, None, 1),
]
LABELS = [(7, 1, 0), (7, 0, 1), (3, 1, None), (12, 0, 1), (13, 1, 1), (1, None, 1), (99, 1, 1)]


def fails(row, rows) -> str:
    doc_id, text, *_ = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = doc_id is not None and any(
        r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows
    )
    rules = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": earlier,
    }
    return "".join(f for f, failed in rules.items() if failed)


def expected(rows, labels) -> dict:
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, mark in labels if mark == 1}
    parts: dict = {}
    for row in rows:
        parts.setdefault(row[2] or "", []).append((row[0], fails(row, rows)))
    out = {}
    for part, docs in parts.items():
        total = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == f for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
        for key in out:
            if key[0] == part:
                out[key].append(total[key[1][key[2] - 1]])
    return {key: tuple(value) for key, value in out.items()}


def test_every_step_equals_filters_applied_in_turn(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, failed int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(failed_filters(docs, labels)).collect()}
    assert got == expected(ROWS, LABELS)
    assert audit_filters(failed_filters(docs.limit(0), labels.limit(0))).isEmpty()


def test_weights_of_one_and_two_filters():
    assert shapley_weights(1) == [[0, 1]]
    assert shapley_weights(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
