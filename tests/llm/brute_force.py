"""Brute-force Python reference implementations of the corpus operators. Documents are a dict from id to text."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict
from functools import cache

import tiktoken
from tokenizers import Tokenizer

from curbline.llm.queries import RANKS_FILE, TOKENIZER_FILE
from curbline.llm.vocabulary import SPLIT_PATTERN, parse_ranks, vocabulary_path

Texts = dict[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def rank_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    ranks = parse_ranks(vocabulary_path(name).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PERSONAL_DATA = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}

SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def base_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def span_report(text: str | None, rules: dict) -> tuple:
    """Return the span count for each kind, followed by the digest of all base spans."""
    spans = base_spans(text, rules)
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in rules), sha256(
        ",".join(":".join(map(str, span)) for span in spans)
    )


def base_quality(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_exact_duplicates(texts: Texts) -> dict[int, tuple]:
    """Return (keep_id, group_size, kept, text digest) for each document."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    return {
        id_: (max(ids), len(ids), id_ == max(ids), sha256(text))
        for text, ids in groups.items()
        for id_ in ids
    }


def find_near_duplicates(
    texts: Texts, width: int = 5, percent: int = 80
) -> dict[int, tuple]:
    """Return (n_shingles, component_id, n_links) for each document in the Jaccard similarity graph."""
    sets, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_LOWER))
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        sets[doc_id] = {" ".join(tokens[start : start + width]) for start in starts}
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)

    neighbors = {}
    for node, shingles in sets.items():
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != node
        )
        neighbors[node] = [
            other
            for other, n in overlaps.items()
            if 100 * n >= percent * (len(shingles) + len(sets[other]) - n)
        ]

    components: dict[int, int] = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return {
        node: (len(sets[node]), components[node], len(neighbors[node])) for node in sets
    }


def remove_shared_lines(texts: Texts) -> dict[int, tuple]:
    """Return (n_lines, n_dropped, remaining text) for each document after line deduplication."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    for doc_id, lines in doc_lines.items():
        for line in lines:
            inverted_index[normalize(line)].add(doc_id)
    keep_ids = {
        line: max(ids)
        for line, ids in inverted_index.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    retained = {
        id_: [line for line in lines if keep_ids.get(normalize(line), id_) == id_]
        for id_, lines in doc_lines.items()
    }
    return {
        id_: (len(lines), len(lines) - len(retained[id_]), "\n".join(retained[id_]))
        for id_, lines in doc_lines.items()
    }
