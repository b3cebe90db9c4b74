"""Load byte-level BPE vocabularies from tiktoken rank files or Hugging Face tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex: matches contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        byte: chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    }


BYTE_TO_CHAR = _bytes_to_unicode()
CHAR_TO_BYTE = {ord(character): byte for byte, character in BYTE_TO_CHAR.items()}


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder) / name


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a tiktoken rank file, which has one base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


@dataclass(frozen=True)
class Vocabulary:
    """A serialized byte-level BPE tokenizer. Tasks deserialize it, so only the driver needs the source file."""

    definition: str
    size: int

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load a Hugging Face tokenizer file. It must split on ``SPLIT_PATTERN`` and leave the text unmodified."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        splitter = config["pre_tokenizer"] or {}
        is_plain = (
            splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
        )
        if (
            not is_plain
            or config["normalizer"]
            or config["model"]["type"] != "BPE"
            or config["model"]["dropout"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls._of(tokenizer)

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file. Token IDs match those tiktoken produces with ``SPLIT_PATTERN``."""
        ranks = parse_ranks(Path(path).read_bytes())
        ids = {
            token.decode("latin-1").translate(BYTE_TO_CHAR): rank
            for token, rank in ranks.items()
        }
        merges = [
            tuple(parts)
            for token in sorted(ids, key=ids.get)
            if len(parts := _last_merge(token, ids)) == 2
        ]
        tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        tokenizer.decoder = decoders.ByteLevel()
        return cls._of(tokenizer)

    @classmethod
    def _of(cls, tokenizer: Tokenizer) -> Vocabulary:
        ids = tokenizer.get_vocab()
        if not all(character in ids for character in BYTE_TO_CHAR.values()):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(tokenizer.to_str(), max(ids.values()) + 1)


def _last_merge(token: str, ranks: dict[str, int]) -> list[str]:
    """Recover the merge pair that forms ``token`` by applying all lower-ranked merges."""
    parts, token_rank = list(token), ranks[token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], token_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= token_rank:
            break
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
