"""Plain versions of what the operators compute, one row at a time."""

from __future__ import annotations

import re
from math import floor, log
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated 3-word runs."""
    text = text or ""
    found = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    runs = defaultdict(list)
    for i in range(len(found) - 2):
        runs[tuple(found[i : i + 3])].append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def near_groups(rows: list[tuple[int, str | None]], percent: int) -> dict[int, int]:
    """Smallest id that each id reaches over links, comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: top(i) for i in root}


def targets(sizes: dict[str | None, int], weights=(3, 1, 2), budget=1.5, passes=2) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_names, left = {}, set(names), budget * sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_names) for s in open_names}
        over = {s for s in open_names if share[s] > passes * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = passes * sizes[s]
            left -= target[s]
        open_names -= over


def ranked(docs: list[tuple[int, str | None]], queries: list[tuple[int, str | None]], k: int) -> list[tuple[int, int, int, int]]:
    """Item, rank, document and score of the best documents, scoring every document for every query."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    low = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    held = {i: Counter(term.findall(low(t))) for i, t in docs}
    n_docs, n_words = sum(map(bool, held.values())), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, tf in held.items():
            if tf:
                m = 10 + 90 * sum(tf.values()) * n_docs // n_words
                gain = lambda t: floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                scores.append((-sum(gain(t) for t in set(term.findall(low(text))) if tf[t]), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return out


def collocations(docs: list[tuple[str | None, str | None]], least: int, covered: int, top: int) -> list[tuple]:
    """Language, rank, phrase, a, l, r, n and score of each language's best phrases, counting every run of words."""
    count, out = defaultdict(Counter), []
    for lang, text in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            count[lang or "und"].update(tuple(found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    for lang, f in count.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in phrases.items() if len(p) > 2 for q in (p[:2], p[1:]) if 100 * a >= covered * f[q]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, r, p.decode(), -a, l, right, n, -s) for r, (s, a, p, l, right) in enumerate(sorted(scored)[:top], 1)]
    return out
