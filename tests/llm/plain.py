"""Plain Python versions of what the text operators return, for small inputs."""

import hashlib
import math
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, match: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", match[0])
    rules = {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
        "assign": lambda: len(match[2]) >= 6,
        "access": lambda: len(match[0]) >= 20,
        "hex": lambda: len(match[0]) >= 24,
    }
    return rules[kind]()


def spans(text: str | None, patterns: dict[str, str]) -> list[tuple[int, int, int]]:
    """start, rank of the kind and end of every valid match."""
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "") if _valid(kind, m)]
    return sorted(found)


def digest(found: list[tuple[int, int, int]], patterns: dict[str, str]) -> str:
    kinds = list(patterns)
    return hashlib.sha256(",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in found).encode()).hexdigest()


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def lowered(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def word_likelihood(texts: list[str | None], training: list[bool]) -> list[tuple[int, int, int, float]]:
    """n_tokens, n_known, train_tokens and base_score of every text."""
    counts: Counter = Counter()
    for text, learnt in zip(texts, training, strict=True):
        if learnt:
            counts.update([*lowered(text), None])
    total, distinct = sum(counts.values()), len(counts)
    out = []
    for text in texts:
        tokens = [*lowered(text), None]
        score = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        out.append((len(tokens), sum(counts[t] > 0 for t in tokens), total, score))
    return out


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def near_duplicate_classes(texts: dict) -> set[frozenset]:
    """All pairs of a Jaccard similarity of 0.8 or more, joined into classes of ids."""
    sets, root = {key: shingles(text) for key, text in texts.items()}, {key: key for key in texts}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = list(texts)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            same = (texts[a] or "") == (texts[b] or "")
            union = len(sets[a] | sets[b])
            if same or (union and len(sets[a] & sets[b]) >= 0.8 * union):
                root[find(a)] = find(b)
    classes: dict = {}
    for key in keys:
        classes.setdefault(find(key), set()).add(key)
    return {frozenset(members) for members in classes.values()}
