"""Naive single-machine reference implementations of the operators, and synthetic test text."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_text(seed, n_words):
    """Generate sentences of synthetic words."""
    rng, tokens = random.Random(seed), []
    for _ in range(n_words):
        syllables = rng.choices(
            "ba de fi go lu ma ne pi ro su ta ve".split(), k=rng.randint(1, 4)
        )
        word = "".join(syllables) + rng.choices(["", ",", "."], [85, 7, 8])[0]
        tokens.append(
            word.capitalize() if not tokens or tokens[-1].endswith(".") else word
        )
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, width=5):
    tokens = words(text)
    return Counter(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_duplicate_clusters(texts):
    """Cluster near-duplicates by comparing every pair of texts that share a shingle."""
    shingle_counts = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, counts in shingle_counts.items():
        for shingle in [*counts, texts[doc_id] or ""]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            overlaps[a, b] += min(
                shingle_counts[a][shingle], shingle_counts[b][shingle]
            )
    sizes = {doc_id: counts.total() for doc_id, counts in shingle_counts.items()}
    return components(
        texts,
        [
            (a, b)
            for (a, b), n in overlaps.items()
            if 9 * n >= 4 * (sizes[a] + sizes[b])
        ],
    )


def _passes(pii_type, value):
    digits = [int(char) for char in value if char.isdigit()]
    if pii_type == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _passes(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize_ascii(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_phrase_positions(text, phrases):
    tokens = tokenize_ascii(text)
    return sorted(
        (pos, label)
        for label, phrase in phrases
        for phrase_tokens in [phrase.split()]
        for pos, token in enumerate(tokens)
        if token == phrase_tokens[0]
        and tokens[pos : pos + len(phrase_tokens)] == phrase_tokens
    )


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        next_row = [row[0] + 1]
        for i, char in enumerate(text):
            next_row.append(
                min(row[i] + (char != pattern_char), row[i + 1] + 1, next_row[i] + 1)
            )
        row = next_row
    return min(row)
