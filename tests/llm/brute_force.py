"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

import numpy as np

type Span = tuple[str, int, int]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def shingles(text: str | None) -> set[str]:
    tokens = words(text)
    return {
        " ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    }


def components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    parents = {node: node for node in nodes}

    def find_root(node: T) -> T:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def near_duplicate_components(texts: Mapping[int, str | None]) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        # Prefix filter: sets that meet the Jaccard threshold share a shingle in their rarest quarters.
        for shingle in sorted(doc_shingles, key=lambda s: (doc_freq[s], s))[
            : len(doc_shingles) // 4 + 1
        ]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return components(shingle_sets, edges)


def vector_groups(
    rows: list[tuple[int, list[float], int]],
) -> dict[int, tuple[int, int]]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (int(degree), roots[vec_id])
        for vec_id, degree in zip(roots, adjacency.sum(1), strict=True)
    }


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def personal_spans(text: str | None) -> list[Span]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(octet) <= 255 for octet in v.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text: str | None) -> list[Span]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def mix_targets[T](
    sizes: Mapping[T, int], weights: Mapping[T, float]
) -> dict[T, float]:
    """Allocate the total size by weight, redistributing until no source exceeds three epochs."""
    capped: dict[T, float] = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3.0 * sizes[s]
            for s in uncapped
            if size_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
