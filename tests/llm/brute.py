"""Plain Python versions of corpus operators, for tables that fit in memory."""

import re
from collections import Counter, defaultdict
from hashlib import sha256


def targets(sizes, weights, most=3):
    """Shares of all words by weight, stopped at ``most`` times each size, the excess shared again."""
    total, target, open_ = sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:
        rate = (total - sum(v for k, v in target.items() if k not in open_)) / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * rate > most * sizes[k]}
        if not full:
            return target | {k: weights[k] * rate for k in open_}
        target |= {k: most * sizes[k] for k in full}
        open_ -= full
    return target


def collocations(rows, least, per_language=2000, longest=5):
    """``lang, rank, phrase, a, l, r, n, score`` from ``(lang, text)`` rows."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j]) for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in found - inside:
            a, n = f[p], totals[lang]
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r, n) in enumerate(sorted(scored)[:per_language])]
    return out


def trie(conversations):
    """The rows of the trie of ``{conversation: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = conversations[conv]
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return [(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items()]
