"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from tests.llm.corpora import Document, split_on_ascii_whitespace, sha256


def compute_bpe_digests(documents: list[Document], tokenizer: Tokenizer) -> list[tuple]:
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in documents
    ]
    return [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]


def compute_stored_tokens(
    documents: list[Document], tokenizer: Tokenizer, end_id: int
) -> list[tuple]:
    records, offset = [], 0
    for doc_id, text in sorted(
        documents, key=lambda document: (document[0] is not None, document[0])
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        records.append((doc_id, offset, ids))
        offset += len(ids)
    return records


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def evaluate_base_rules(text: str | None) -> tuple:
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = split_on_ascii_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(
    documents: list[Document], width: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in documents
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_jaccard_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = find_connected_components(list(shingle_sets), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def without_repeats(documents: list[Document], window: int) -> list[tuple]:
    """Remove n-grams seen in earlier documents; return (id, word count, removed word count, remaining text) rows."""
    seen, result = set(), []
    for doc_id, text in sorted(documents, key=lambda document: document[0]):
        words = split_on_ascii_whitespace(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(word for i, word in enumerate(words) if i not in removed),
            )
        )
        seen.update(ngrams)
    return result


def compute_source_targets(
    sizes: dict, weights: dict, total_share: float, max_repeats: int
) -> dict:
    capped = {}
    while True:
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        remaining_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > max_repeats * sizes[source]
        ]
        if not over_cap:
            return targets | capped
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def build_page_captures(
    pages: list[tuple[int, str | None]], min_revisit_bytes: int = 0
) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    response_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    captures = []
    for page_id, payload in payloads.items():
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and response_id_by_payload[payload] != page_id
        )
        type_and_reference = (
            ("revisit", response_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        captures.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return captures
