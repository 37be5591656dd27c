"""Brute-force versions of the text jobs, in plain Python, for small inputs."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items, size=10):
    found = {}
    lists = {i: WORD.findall(lower(t)) for i, t in items}
    for doc_id, text in docs:
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for item, iw in lists.items():
            for s in range(max(1, len(iw) - size + 1) if iw else 0):
                window = iw[s:s + size]
                for p in range(len(words) - len(window) + 1):
                    if words[p:p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        ids.add(str(item))
        found[doc_id] = (len(words), len(hit), len(ids), sha(",".join(sorted(ids))), bool(hit))
    return found


def equal_texts(docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(lower(text), []).append(doc_id)
    return {d: (max(g), len(g), d == max(g), sha(t)) for t, g in groups.items() for d in g}


def repeated_windows(docs, size=35):
    starts = {}
    lists = {d: SPACED.findall(t or "") for d, t in docs}
    for d, words in lists.items():
        for p in range(len(words) - size + 1):
            starts.setdefault(tuple(words[p:p + size]), []).append((d, p))
    gone = {d: set() for d in lists}
    for places in starts.values():
        if len(places) > 1:
            for d, p in places:
                gone[d].update(range(p, p + size))
    return {d: (len(w), len(gone[d]), sha(" ".join(x for i, x in enumerate(w) if i not in gone[d])))
            for d, w in lists.items()}


def shingle_sets(docs, size=5):
    out = {}
    for d, text in docs:
        words = SPACED.findall(lower(text))
        out[d] = {tuple(words[p:p + size]) for p in range(max(1, len(words) - size + 1))} if words else set()
    return out


def jaccard_components(docs, percent=75):
    sets = shingle_sets(docs)
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {d: (len(sets[d]), root(d)) for d in ids}


def secrets(docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    out = {}
    for d, text in docs:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{['assign', 'access', 'hex'][k]}:{s}:{e}" for s, k, e in sorted(spans))
        out[d] = (*(sum(k == i for _, k, _ in spans) for i in range(3)), sha(listed), listed)
    return out


def licences(docs):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    out = {}
    for d, text in docs:
        words = WORD.findall(lower(text))
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
        at = [i for i, _ in places]
        out[d] = (len(words), len(places), min(at, default=None), max(at, default=None),
                  ",".join(sorted({x for _, x in places})))
    return out


def licence_templates(text, templates):
    """Labels of the templates of which a run of words holds four fifths, by comparing every run."""
    words, found = WORD.findall(lower(text)), set()
    for t in templates:
        wanted = set(WORD.findall(lower(t.text)))
        longest = -(-5 * len(WORD.findall(lower(t.text))) // 4)
        for i in range(len(words)):
            for j in range(i + 1, min(i + longest, len(words)) + 1):
                run = set(words[i:j])
                if run >= set(t.required) and not run & set(t.barred) and 5 * len(run & wanted) >= 4 * len(wanted):
                    found.add(t.label)
    return found


def conversations(rows):
    """{conv_id: (n_turns, turns digest, loss chars, loss digest)} of (conv_id, turn, role, text) rows."""
    by = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3] or "")):
        by.setdefault(conv, []).append((role, text or ""))
    return {c: (len(t), sha("".join(f"{r}\n{x}\n" for r, x in t)),
                len(loss := "".join(x for r, x in t if r == "assistant")), sha(loss)) for c, t in by.items()}


def merkle(records, branches=8):
    """{doc_id: (leaf, subroot, root, [(before, after), ...])} of (doc_id, source, lang, n_chars, text) records."""
    def tree(nodes):
        steps, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, p in enumerate(at):
                first = p // branches * branches
                steps[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + branches])))
                at[i] = p // branches
            nodes = [sha("".join(nodes[i:i + branches])) for i in range(0, len(nodes), branches)]
        return nodes[0], steps

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by = {}
    for r in sorted(records, key=lambda r: r[0]):
        by.setdefault(r[2], []).append((r[0], sha("".join(map(part, r)))))
    langs = sorted(by, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for _, leaf in by[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    return {doc: (leaf, trees[lang][0], root, trees[lang][1][i] + above[k])
            for k, lang in enumerate(langs) for i, (doc, leaf) in enumerate(by[lang])}


def hard_negatives(rows, every, positives=5, negatives=10, least=30, most=90):
    """{(anchor, positive, rank, negative, positive score, negative score)} of (vec_id, label, whole numbers) rows."""
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and least * -s <= 100 * -r[0] <= most * -s][:negatives]
            out |= {(anchor, positive, n, i, -s, -t) for n, (t, i, _) in enumerate(fit, 1)}
    return out
