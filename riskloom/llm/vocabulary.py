"""Read and parse byte-level BPE tokenizer files."""

import json
import os
from pathlib import Path
from typing import NamedTuple

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes that map to their own code point in the file. The rest map to code points from U+0100 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """Token bytes indexed by id, ordered merges as (left, right, merged) ids, and added tokens."""

    spellings: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON from ``path``, or from the default file in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def bytes_to_unicode() -> dict[int, int]:
    """Map each byte to the code point that represents it in a tokenizer file."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    return {b: b for b in _PRINTABLE} | {
        b: 0x100 + n for n, b in enumerate(non_printable)
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Parse a tokenizer's vocabulary, raising ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            "Only byte-level BPE without normaliser or prefix space is supported."
        )
    ids = config["model"]["vocab"]
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {character: byte for byte, character in bytes_to_unicode().items()}
    id_to_bytes = [b""] * (1 + max((ids | added).values()))
    for token, token_id in (ids | added).items():
        token_bytes = (
            token.encode()
            if token in added
            else token.translate(char_to_byte).encode("latin-1")
        )
        id_to_bytes[token_id] = token_bytes
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    return Vocabulary(
        id_to_bytes, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], added
    )
