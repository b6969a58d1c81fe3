"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from martwright.llm.tokenizing import tokenizer_file
from martwright.llm.word_cache import BYTE_LEVEL_PATTERN

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    """Return the unsigned 64-bit SimHash of ``text``."""
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    shingles = (" ".join(tokens[i : i + shingle_size]).encode() for i in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest ID in each row's connected component, given an adjacency matrix."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, frontier = {start}, [start]
            while frontier:
                unvisited = set(np.flatnonzero(adjacency[frontier.pop()])) - component
                component |= unvisited
                frontier += unvisited
            min_id = min(
                (ids[row] for row in component if ids[row] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[row] for row in range(len(ids))]


def hamming_adjacency_matrix(
    fingerprints: Sequence[int], max_distance: int
) -> np.ndarray:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def simhash_groups(docs: Sequence[tuple], max_distance: int = 2) -> list[tuple]:
    ids = [doc[0] for doc in docs]
    fingerprints = [fingerprint(doc[1]) for doc in docs]
    component_ids = find_component_ids(
        ids, hamming_adjacency_matrix(fingerprints, max_distance)
    )
    return list(zip(ids, fingerprints, component_ids, strict=True))


def deduplicate_substrings(docs: Sequence[tuple], ngram_size: int) -> list[list[str]]:
    """Return the words of each ``(doc_id, text)``, removing n-grams that occur under a lower ID."""

    def iter_ngrams(tokens: list[str]) -> Iterable[tuple[int, str]]:
        return (
            (i, " ".join(tokens[i : i + ngram_size]))
            for i in range(len(tokens) - ngram_size + 1)
        )

    first_doc_ids = {}
    for doc_id, text in docs:
        for _, ngram in iter_ngrams(words(text) if doc_id is not None else []):
            first_doc_ids[ngram] = min(doc_id, first_doc_ids.get(ngram, doc_id))
    deduped_docs = []
    for doc_id, text in docs:
        tokens, duplicate_positions = words(text), set()
        for i, ngram in iter_ngrams(tokens if doc_id is not None else []):
            if first_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(i, i + ngram_size))
        deduped_docs.append(
            [token for i, token in enumerate(tokens) if i not in duplicate_positions]
        )
    return deduped_docs


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def padded(vectors: Sequence[list], dtype: type = float) -> np.ndarray:
    max_dim = max(map(len, vectors), default=0)
    rows = [[*vector, *[0] * (max_dim - len(vector))] for vector in vectors]
    return np.array(rows, dtype).reshape(len(vectors), max_dim)


def embedding_groups(rows: Sequence[tuple], threshold: float) -> list[tuple]:
    """Group ``(vec_id, vector, label)`` rows by cosine similarity within each label.

    Return ``(vec_id, n_links, component_id, kept)`` for each row.
    """
    ids = [row[0] for row in rows]
    labels = np.array([row[2] for row in rows], object)
    valid_mask = np.array(
        [is_finite(v) and any(v) and label is not None for _, v, label in rows]
    )
    vectors = padded(
        [
            row[1] if is_valid else [1.0]
            for row, is_valid in zip(rows, valid_mask, strict=True)
        ]
    )
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    adjacency &= (labels[:, None] == labels) & np.outer(valid_mask, valid_mask)
    np.fill_diagonal(adjacency, False)
    nodes = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        find_component_ids(ids, adjacency),
        strict=True,
    )
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in nodes
    ]


def top_k(queries: Iterable[tuple], candidates: Sequence[tuple], k: int) -> list[tuple]:
    """Return each query's top ``k`` candidates by dot product, excluding self-matches.

    Input rows are ``(id, integer vector)``. Output rows are ``(query_id, rank, vec_id, score)``.
    """
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return results


def classify_url(
    url: str | None, rules: Iterable[tuple], default_verdict: str = "allow"
) -> tuple:
    """Return ``(host, path, rule, verdict)`` using the longest matching ``(host, path, verdict)`` rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = host.translate(_LOWER), slash + rest
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return host, path, rule, verdict


@cache
def library_tokenizer(file_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(file_name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_document(text: str | None, file_name: str) -> list[int]:
    return [
        *library_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
        2,
    ]


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing bin packing."""
    bins_by_free_space = [0] * (capacity + 1)
    for length in sorted(lengths, reverse=True):
        free_space = next(
            (space for space in range(length, capacity) if bins_by_free_space[space]),
            capacity,
        )
        bins_by_free_space[free_space] -= free_space < capacity
        bins_by_free_space[free_space - length] += 1
    return sum(bins_by_free_space)
