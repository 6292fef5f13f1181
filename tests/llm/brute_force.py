"""Brute-force reference implementations of the operators."""

from __future__ import annotations

from collections import Counter
from itertools import combinations


def words_of(text):
    return (text or "").encode().split()


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def remove_duplicate_word_windows(texts, min_words):
    """Return the words not covered by a repeat of an earlier window, keyed by document ID."""
    seen, remaining = set(), {}
    for doc_id in sorted(texts):
        words, removed = words_of(texts[doc_id]), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed.update(range(start, start + min_words))
            seen.add(window)
        remaining[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return remaining


def remove_duplicate_byte_windows(texts, min_bytes):
    """Return the bytes not covered by any window occurring more than once, keyed by document ID."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def iter_windows(content):
        return (content[i : i + min_bytes] for i in range(len(content) - min_bytes + 1))

    counts = Counter(
        window for content in contents.values() for window in iter_windows(content)
    )
    remaining = {}
    for doc_id, content in contents.items():
        removed = bytearray(len(content))
        for start, window in enumerate(iter_windows(content)):
            if counts[window] > 1:
                removed[start : start + min_bytes] = b"\x01" * min_bytes
        remaining[doc_id] = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
    return remaining


def shingle_set(text, size=5):
    words = [word.lower() for word in words_of(text)]
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def jaccard_groups(texts):
    """Map each document ID to the smallest ID reachable via Jaccard similarities >= 0.75."""
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and 4 * n_shared >= 3 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    return components(shingles, edges)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
