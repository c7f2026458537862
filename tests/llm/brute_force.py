"""Brute-force Python reference implementations of the corpus operators.

Texts are passed as a mapping from id to text, and results are also keyed by id.
"""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = re.compile(f"[^{ASCII_WHITESPACE}]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_component_ids(ids, edges):
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def deduplicate_lines(texts, min_chars=20, min_docs=3):
    """Return (deduplicated text, original line count, dropped line count) for each document."""
    lines_by_id = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_id.items():
        for line in lines:
            ids_by_line[line.strip(ASCII_WHITESPACE).translate(ASCII_LOWER)].add(doc_id)
    canonical_ids = {
        key: max(doc_ids)
        for key, doc_ids in ids_by_line.items()
        if len(key) >= min_chars and len(doc_ids) >= min_docs
    }
    result = {}
    for doc_id, lines in lines_by_id.items():
        kept_lines = [
            x
            for x in lines
            if canonical_ids.get(
                x.strip(ASCII_WHITESPACE).translate(ASCII_LOWER), doc_id
            )
            == doc_id
        ]
        result[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


def find_exact_groups(texts):
    """Return (canonical id, group size, whether it is kept, digest) for each document."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(WORD_PATTERN.findall(text or ""))].append(doc_id)
    result = {}
    for content, doc_ids in groups.items():
        canonical_id = min(
            doc_ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id)
        )
        result |= {
            doc_id: (
                canonical_id,
                len(doc_ids),
                doc_id == canonical_id,
                sha256_hex(content),
            )
            for doc_id in doc_ids
        }
    return result


def find_jaccard_groups(texts, width=5, threshold=Fraction(3, 4), count_links=False):
    """Return each document's shingle count, smallest id in its group and, optionally, degree."""
    sizes, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles = {" ".join(words[start : start + width]) for start in starts}
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, shingles in Counter(map(tuple, postings.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += shingles
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if overlap * threshold.denominator
        >= threshold.numerator * (sizes[left] + sizes[right] - overlap)
    ]
    roots = find_component_ids(texts, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (sizes[doc_id], roots[doc_id], degrees[doc_id])[: 2 + count_links]
        for doc_id in texts
    }


def find_cosine_groups(rows, threshold=0.93):
    """Return (degree, smallest id in the group) for each (id, vector, label) row."""
    vectors_by_space = defaultdict(dict)
    for vec_id, vector, label in rows:
        if label is not None and vector and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                vectors_by_space[label, len(vector)][vec_id] = vector
    edges = []
    for vectors_by_id in vectors_by_space.values():
        ids, vectors = list(vectors_by_id), np.array(
            list(vectors_by_id.values()), float
        )
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = np.triu(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1
        )
        edges += [(ids[i], ids[j]) for i, j in zip(*np.nonzero(is_similar))]
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_component_ids([row[0] for row in rows], edges)
    return {vec_id: (degrees[vec_id], root) for vec_id, root in roots.items()}


def find_base_secrets(text):
    """Return secret spans as (kind, start, end), sorted by start offset."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_pii(text):
    """Return validated PII spans as (kind, start, end), grouped by kind."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def compute_source_targets(sizes, weights, budget, max_passes):
    """Allocate the budget to sources by weight, redistributing the excess from capped sources."""
    capped_targets = {}
    while True:
        uncapped = [source for source in sizes if source not in capped_targets]
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        total_weight = sum(map(weights.get, uncapped))
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_passes * sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        capped_targets |= {source: max_passes * sizes[source] for source in over_cap}
