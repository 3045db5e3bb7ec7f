"""Plain Python reference implementations of the operators, for corpora of the form {doc_id: text}."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

Corpus = dict[int, str | None]

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWERCASE_TABLE))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def compute_simhash(text: str | None) -> int:
    tokens = lower_words(text)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, linking fingerprints within `max_distance` bits."""
    keys = sorted(fingerprints)
    bits = np.array([fingerprints[key] for key in keys], np.uint64)
    component_ids = {}
    for root in keys:
        frontier = [] if root in component_ids else [root]
        while frontier:
            neighbors = np.flatnonzero(
                np.bitwise_count(bits ^ np.uint64(fingerprints[frontier.pop()]))
                <= max_distance
            )
            unvisited = [keys[i] for i in neighbors if keys[i] not in component_ids]
            component_ids.update(dict.fromkeys(unvisited, root))
            frontier += unvisited
    return component_ids


def simhash_groups(corpus: Corpus) -> list[tuple]:
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in corpus.items()}
    component_ids = hamming_components(fingerprints, 3)
    return [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def exact_groups(corpus: Corpus) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in corpus.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def quality_measures(corpus: Corpus) -> list[tuple]:
    result = []
    for doc_id, text in corpus.items():
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
        counts = Counter(ngrams)
        n_repeated = len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
        result.append(
            (
                doc_id,
                len(tokens),
                sum(map(len, tokens)),
                n_symbols,
                len(lines) - len(set(lines)),
                n_repeated,
                failed,
            )
        )
    return result


def repeated_substrings(corpus: Corpus, length: int = 100) -> list[tuple]:
    seen, result = set(), []
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                len(re.findall(b"\1+", duplicate_mask)),
                sha256(deduplicated),
            )
        )
    return result


def repeated_line_runs(corpus: Corpus, min_run: int = 3) -> list[tuple]:
    seen, result = set(), []
    for doc_id in sorted(corpus):
        lines, duplicate_indices = (corpus[doc_id] or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for start in range(len(nonblank_indices) - min_run + 1):
            run = tuple(
                lines[i].strip(" \t\x0b\x0c\r")
                for i in nonblank_indices[start : start + min_run]
            )
            duplicate_indices.update(
                nonblank_indices[start : start + min_run] if run in seen else ()
            )
            seen.add(run)
        text = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        result.append((doc_id, len(lines), len(duplicate_indices), text))
    return result


def personal_data(corpus: Corpus) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    result = []
    for doc_id, text in corpus.items():
        spans = sorted(
            (match.start(), order, kind, match.end())
            for order, (kind, (pattern, is_valid)) in enumerate(pii_rules.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        result.append(
            (doc_id, *(counts[kind] for kind in pii_rules), sha256(serialized_spans))
        )
    return result


def unigram_scores(corpus: Corpus) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*lower_words(text), None] for doc_id, text in corpus.items()
    }
    counts = Counter(
        token
        for doc_id in corpus
        if assign_fold(doc_id, 5) != 1
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            *(
                doc_id,
                assign_fold(doc_id, 5) == 1,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
