"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import combinations
from zlib import crc32

from tokenizers import Tokenizer

from tests.llm.corpus import Document


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def checksum(ids: Sequence[int]) -> int:
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return (
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        if words
        else []
    )


def token_ids(
    tokenizer_path: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    input_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        input_texts, add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the token count of each sequence after best-fit decreasing bin packing."""
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return bin_loads


def similarity_groups(
    docs: Sequence[Document], width: int = 5, min_jaccard_pct: int = 75
) -> list[tuple]:
    doc_words = [split(ascii_lower(text)) for _, text in docs]
    shingle_sets = [set(windows(words, min(width, len(words)))) for words in doc_words]
    cluster_ids = {doc_id: doc_id for doc_id, _ in docs}
    candidates = [
        (doc[0], shingles)
        for doc, shingles in zip(docs, shingle_sets)
        if shingles and doc[0] is not None
    ]
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        candidates, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if 100 * overlap >= min_jaccard_pct * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            if min_id != max_id:
                cluster_ids = {
                    key: min_id if cluster == max_id else cluster
                    for key, cluster in cluster_ids.items()
                }
    return [
        (doc_id, len(shingles), cluster_ids[doc_id])
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def contamination(docs: Iterable[Document], items: Iterable[tuple]) -> list[tuple]:
    """Return (ID, word count, matched word count, matched item IDs, contaminated) per document."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(tokenize(text), min(13, len(tokenize(text)))):
            items_by_ngram[ngram].add(item_id)
    widths = set(map(len, items_by_ngram))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_items |= items_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(map(str, matched_items))),
                is_contaminated,
            )
        )
    return results


def quality_measures(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    counts = Counter(trigrams := windows(words, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    name = r"(password|passwd|secret|token|api_?key)"
    patterns = (
        (
            "assign",
            rf"""(?ai){name}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def without_repeats(docs: Sequence[Document], width: int = 50) -> list[tuple]:
    """Return (ID, word count, removed word count, deduplicated text) per document."""
    min_id_by_ngram = {}
    for doc_id, text in docs:
        for ngram in windows(split(text), width) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    results = []
    for doc_id, text in docs:
        words, removed_positions = split(text), set()
        for start, ngram in enumerate(
            windows(words, width) if doc_id is not None else ()
        ):
            if min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results
