"""Secret detection using regex rules and token efficiency, in a single pass without a shuffle.

A BPE vocabulary has long tokens for natural language but none for random data. A string that averages only
one or two characters per token is therefore random, and is flagged unless it is a known digest or an identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from curbline.llm.documents import select_id_and_text
from curbline.llm.vocabulary import SPLIT_PATTERN, parse_ranks
from curbline.llm.workers import map_column

# Maps each kind to (pattern, capture group containing the secret, minimum length of that group).
_BASE_RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
BASE_KINDS = tuple(_BASE_RULES)
RANDOM_KIND = "random"

# Characters used by base64, URL-safe base64 and common key formats.
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Random but public: hexadecimal digests and numbers, UUIDs, ULIDs, integrity hashes and IPFS content ids.
_KNOWN_DIGEST = re.compile(
    r"""(?:[A-Za-z0-9]{1,12}[/_-])?(?:0x)?[0-9a-fA-F-]++
    | [0-7][0-9A-HJKMNP-TV-Z]{25}
    | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]++=*
    | Qm[1-9A-HJ-NP-Za-km-z]{44} | bafy[a-z2-7]++""",
    re.VERBOSE,
)
# Labels that immediately precede a digest or encoded public data.
_DIGEST_LABEL = re.compile(
    r"""(?:(?:checksum|digest|etag|fingerprint|h1|hash|integrity|md5|sha-?\d+)["']? *[:=] *["']?"""
    r"|;base64,|ssh-\w+ )\Z",
    re.IGNORECASE,
)
_LABEL_CHARACTERS = 24

# Segments of identifiers and paths: lowercase, uppercase or camelCase words, numbers, and digests.
_NAME_PART = re.compile(
    r"(?:[a-z]++|[A-Z]{2,}(?![a-z])|[A-Z](?![a-z]))?\d*+(?:[A-Z][a-z]{2,}+(?:[A-Z]{2,}(?![a-z]))?\d*+"
    r"|(?:As|At|By|Id|If|In|Is|Of|On|Or|To|Up)(?![a-z]))*+|[0-9a-f]++"
)

# Encode long strings in chunks, because BPE merging can take quadratic time on one very long piece.
_ENCODE_CHUNK_CHARS = 512

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)


@dataclass(frozen=True)
class TokenEfficiencyConfig:
    """Thresholds for flagging a string as random: at least ``min_length`` key characters, below ``max_chars_per_token``."""

    min_length: int = 20
    max_chars_per_token: float = 2.0


def find_secrets(
    docs: DataFrame,
    ranks_path: str | Path,
    config: TokenEfficiencyConfig = TokenEfficiencyConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (kind, start, end, is_base) for each row.

    Base spans are assignments to a password, secret, token or key, cloud access keys, and long
    lowercase hexadecimal strings. The token efficiency check uses the tiktoken vocabulary at
    ``ranks_path`` and adds ``random`` spans for strings not already covered by base spans.
    Spans are ordered by start, then by kind; spans of different kinds may overlap.

    A null or empty text has no spans. Every input row produces one output row, even with a null or
    duplicate id, and empty input produces empty output. Other columns are ignored.
    """
    ranks = Path(ranks_path).read_bytes()
    candidate_pattern = f"{_KEY_CHARACTER}{{{config.min_length},}}={{0,2}}"
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _, _ in _BASE_RULES.values()), candidate_pattern]
    )

    def find_spans(text: str) -> list[tuple]:
        spans = list(_find_base_spans(text))
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        for match in re.finditer(candidate_pattern, text):
            if covered.find(0, *match.span()) >= 0 and not _is_false_positive(match):
                if (
                    chars_per_token(match[0], _build_encoding(ranks))
                    < config.max_chars_per_token
                ):
                    spans.append((RANDOM_KIND, *match.span(), False))
        return sorted(spans, key=lambda span: span[1])

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        # Prefilter with one vectorized search so that Python skips the many texts with no candidates.
        candidate_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        spans = [
            find_spans(text.as_py()) if has_candidate else []
            for text, has_candidate in zip(texts, candidate_mask)
        ]
        return [pa.array(spans, pa.list_(_SPAN_TYPE))]

    span_type = "array<struct<kind string, start long, end long, is_base boolean>>"
    return map_column(select_id_and_text(docs), "text", scan_batch, spans=span_type)


def chars_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    chunks = (
        text[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(text), _ENCODE_CHUNK_CHARS)
    )
    return len(text) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


@lru_cache(maxsize=1)
def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(ranks),
        special_tokens={},
    )


def _find_base_spans(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in _BASE_RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span(), True


def _is_false_positive(match: re.Match) -> bool:
    """Return whether a candidate is a known digest, is labeled as one, or looks like an identifier or path."""
    label = match.string[max(match.start() - _LABEL_CHARACTERS, 0) : match.start()]
    if _KNOWN_DIGEST.fullmatch(match[0]) or _DIGEST_LABEL.search(label):
        return True
    return all(
        _NAME_PART.fullmatch(part) for part in re.split("[/_-]", match[0].rstrip("="))
    )
