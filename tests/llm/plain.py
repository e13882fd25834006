"""Brute-force Python reference implementations of the operators. Most take a dict mapping document ID to text."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

import xxhash
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def find_connected_components(ids, links) -> dict:
    components = {node: {node} for node in ids}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_previously_seen_passages(texts: dict, window: int = 13) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = WORD_PATTERN.findall(texts[doc_id] or "")
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), digest(deduped_text)))
    return rows


def find_repeated_substrings(texts: dict, length: int = 200) -> list[tuple]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in encoded.items():
        duplicate_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = [True] * length
        deduped_bytes = bytes(
            byte for byte, removed in zip(data, duplicate_mask) if not removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                sum(removed for removed, _ in groupby(duplicate_mask)),
                digest(deduped_bytes),
            )
        )
    return rows


def fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_fingerprint(fingerprints: dict, max_distance: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def group_by_simhash(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in group_by_fingerprint(fingerprints, 2).items()
    ]


def _extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def redact_pii(texts: dict) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in BASE_PII_RULES.items()
        ]
        rows.append(
            (
                doc_id,
                *map(len, spans_by_type),
                digest(",".join(span for spans in spans_by_type for span in spans)),
            )
        )
    return rows


def get_vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(documents: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    offset = 0
    rows = []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in documents):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows
