"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict

import xxhash

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def simhash(text, shingle_size=3):
    """Return the SimHash fingerprint as an unsigned integer."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def wordpiece_tokenize(word, vocabulary):
    """Tokenize a word by greedy longest match, or return None if it is out of vocabulary."""
    tokens, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(start + 1, len(word) + 1)
        ends = [end for end in ends if prefix + word[start:end] in vocabulary]
        if not ends:
            return None
        tokens.append(prefix + word[start : ends[-1]])
        start = ends[-1]
    return tokens


def find_pii_spans(text):
    """Return ``(kind, start, end)`` for the four high-confidence PII types, in report order."""
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        ]
        return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15
