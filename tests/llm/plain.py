"""What the training-data jobs have to return, worked out text by text without Spark."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def near_groups(docs: list[tuple], shingle: int, percent: int) -> dict:
    """doc_id -> (shingles, smallest doc_id that links reach), comparing all that share a shingle."""
    sets = {}
    for key, text in docs:
        words = WORD.findall(lower(text or ""))
        runs = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)}
        sets[key] = runs or ({tuple(words)} if words else set())
    holders = defaultdict(list)
    for key, own in sets.items():
        for run in own:
            holders[run].append(key)
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for key, own in sets.items():
        for other, common in Counter(o for run in own for o in holders[run] if o < key).items():
            if 100 * common >= percent * (len(own) + len(sets[other]) - common):
                a, b = sorted((find(key), find(other)))
                root[b] = a
    return {key: (len(own), find(key)) for key, own in sets.items()}


def cut_repeats(docs: list[tuple], window: int) -> dict:
    """doc_id -> (words, words removed, digest of what is left)."""
    words = {key: WORD.findall(text or "") for key, text in docs}
    first: dict = {}
    for key, own in words.items():
        for i in range(len(own) - window + 1):
            run = tuple(own[i : i + window])
            first[run] = min(key, first.get(run, key))
    out = {}
    for key, own in words.items():
        gone = {
            i + k for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < key for k in range(window)
        }
        left = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[key] = len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()
    return out


def counts(text: str | None) -> tuple:
    """words, their characters, symbols, repeated lines, words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def phrase_places(text: str | None, phrases: dict) -> tuple:
    """Words, and (first word, label) of each phrase."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    places = [
        (i, label)
        for phrase, label in phrases.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


def joined_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values) -> str:
    return joined_digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root over leaves, sixteen to a node, and for each leaf the runs it goes through and its places there."""
    paths: list[list] = [[] for _ in leaves]
    below = [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 16, len(leaves))) for k in range(0, len(leaves), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(([leaves[j] for j in run], k - run[0]))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        leaves = [joined_digest(*[leaves[k] for k in run]) for run in runs]
    return leaves[0], paths


def manifest(rows: list[tuple]) -> list[tuple]:
    """For rows (doc_id, source, lang, n_chars, text): what a manifest over them says, sorted."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((leaf_digest(*row), row))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    for own in groups.values():
        own.sort(key=lambda x: (x[1][0] is not None, x[1][0] or 0, x[0]))
    trees = [tree([leaf for leaf, _ in groups[n]]) for n in names]
    root, crown = tree([t[0] for t in trees])
    found = []
    for name, (subroot, paths), upper in zip(names, trees, crown, strict=True):
        for (leaf, row), path in zip(groups[name], paths, strict=True):
            proof = joined_digest(*[d for run, k in path + upper for j, d in enumerate(run) if j != k])
            node = leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                node = leaf_digest(*row[:4], None if row[4] is None else lower(row[4]))
            for run, k in path + upper:
                node = joined_digest(*run[:k], node, *run[k + 1 :])
            found.append((row[0] or 0, leaf, subroot, root, proof, node, node == root))
    return sorted(found)
