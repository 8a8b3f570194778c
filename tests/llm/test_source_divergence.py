"""The source audit against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from panelcast.llm import source_divergence as audit

RNG = random.Random(3)
TERMS = [
    "a", "Be", "straße", "eightlet", "ninelette", "sixteen-letterss", "abcdefghijklmnop", "abcdefghijklmnopq",
    "longer" * 4, "longer" * 4 + "x", "ÉCOLE", "école", "中文", "x" * 3000, "'s", "don't", "é",
]
PLACES = [("en", "web"), ("en", "news"), ("en", None), ("de", "web"), ("de", "news"), (None, "web"), ("fr", "only"), ("", "e")]


def text() -> str | None:
    return "".join(RNG.choice(TERMS) + RNG.choice([" ", "\n", "1", "\x7f", ". ", ""]) for _ in range(RNG.randint(0, 9)))


ROWS = [(i, text(), *RNG.choice(PLACES), 1) for i in range(300)] + [(None, None, "en", "silent", 1), (0, "a", "en", "web", 1)] * 2


def expected(rows, least: int, top: int) -> set:
    counts, held, groups = {}, {}, {}
    for _, body, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), body or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.setdefault(lang, set()).add(source)
        counts.setdefault((lang, source), Counter()).update(terms)
        counts.setdefault((lang,), Counter()).update(terms)
        held.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(key, kept=kept):
            total = sum(counts[key][t] for t in kept)
            return {t: 1 + 10**9 * (counts[key][t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares((lang,))
        for source in sources:
            own = shares((lang, source))
            pairs = [(-sum(abs(own[t] - q) for t, q in shares((lang, s)).items()), s.encode()) for s in sources - {source}]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least, entries", [(30, 500_000), (2, 20), (400, 500_000)])
def test_audit_equals_plain_counting(spark, monkeypatch, least, entries):
    for name, value in {"LEAST_DOCUMENTS": least, "ENTRIES_PER_TASK": entries, "TOP_TERMS": 4}.items():
        monkeypatch.setattr(audit, name, value)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, task int")
    got = [tuple(row) for row in audit.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(ROWS, least, 4)


def test_no_documents_give_no_rows(spark):
    assert audit.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
