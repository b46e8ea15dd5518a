"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations

import xxhash

from tests.llm.made_up import lower_ascii, split_words


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ngrams(words: list[str], length: int) -> list[tuple]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def expected_archive_rows(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        matching_ids = [
            i for i, other in payloads if other == payload and i is not None
        ]
        canonical_id = (
            min(matching_ids) if matching_ids and len(payload) >= 100 else page_id
        )
        record = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    return rows


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join(str(int(2 * c.count("1") > len(bits))) for c in zip(*bits)), 2
    )


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    groups = {fp: {fp} for _, fp in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))

    def min_doc_id(fp: int) -> int | None:
        return min(
            (i for i, other in fingerprints if other in groups[fp] and i is not None),
            default=None,
        )

    return [(doc_id, fp, min_doc_id(fp)) for doc_id, fp in fingerprints]


def mix_targets(sizes: dict, weights: dict, volume: float, max_epochs: int) -> dict:
    targets, remaining = dict.fromkeys(sizes, 0.0), volume * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            break
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(reversed(extract_digits(value)))
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            ".",
            lambda v: max(map(int, v.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", "", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            "+",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, required_char, is_valid) in detectors.items()
        if required_char in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text: str | None) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def span_summary(doc_id: int | None, spans: list[tuple], kinds: list[str]) -> tuple:
    counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return doc_id, *(counts[kind] for kind in kinds), sha256(serialized)


def overlap(text: str | None, items: list[tuple]) -> tuple[int, set[int], list]:
    """Return the word count, matched word positions and IDs of the matching benchmark items."""

    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    doc_ngrams = {}
    for item_id, item in items:
        if length := min(10, len(tokenize(item))):
            item_ngrams = set(ngrams(tokenize(item), length))
            if length not in doc_ngrams:
                doc_ngrams[length] = ngrams(words, length), set(ngrams(words, length))
            if item_ngrams & doc_ngrams[length][1]:
                starts = [
                    i
                    for i, gram in enumerate(doc_ngrams[length][0])
                    if gram in item_ngrams
                ]
                matched_positions.update(
                    pos for i in starts for pos in range(i, i + length)
                )
                matched_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_ids - {None})


def url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams(words, 8))
    starts = (i for i, gram in enumerate(ngrams(words, 8)) if ngram_counts[gram] > 1)
    n_repeated_words = len({pos for i in starts for pos in range(i, i + 8)})
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def exactly_repeated_words(rows: list[tuple], length: int) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a passage also found in a lower-ID document."""
    seen, repeated = set(), set()
    for doc_id, text, *_ in sorted(set(rows)):
        passages = ngrams(split_words(lower_ascii(text)), length)
        starts = (i for i, passage in enumerate(passages) if passage in seen)
        repeated.update((doc_id, pos) for i in starts for pos in range(i, i + length))
        seen.update(passages)
    return repeated


def near_duplicate_words(rows: list[tuple], length: int = 50) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a near-duplicate passage.

    A match needs a Jaccard similarity of at least 0.8 with a passage in a lower-ID document. Every
    alignment implied by a shared shingle is checked.
    """
    inverted_index = {}
    shingles_by_doc = {}
    repeated = set()
    width = length - 4
    for doc_id, text, *_ in sorted(set(rows)):
        shingles = shingles_by_doc[doc_id] = list(
            map(hash, ngrams(split_words(lower_ascii(text)), 5))
        )
        is_indexed = [shingle in inverted_index for shingle in shingles]
        for start in range(len(shingles) - width + 1):
            if not any(is_indexed[start : start + width]):
                continue
            passage = set(shingles[start : start + width])
            if sum(shingle in inverted_index for shingle in passage) < 0.8 * len(
                passage
            ):
                continue
            candidates = (
                set(shingles_by_doc[source_id][i - offset : i - offset + width])
                for offset in range(width)
                for source_id, i in inverted_index.get(shingles[start + offset], ())
                if 0 <= i - offset <= len(shingles_by_doc[source_id]) - width
            )
            if any(
                len(passage & other) / len(passage | other) >= 0.8
                for other in candidates
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + length))
        for i, shingle in enumerate(shingles):
            inverted_index.setdefault(shingle, []).append((doc_id, i))
    return repeated
