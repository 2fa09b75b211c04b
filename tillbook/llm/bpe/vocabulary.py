"""Loader for byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

import json
from dataclasses import dataclass
from pathlib import Path

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: Latin-1 if visible, otherwise U+0100 onward."""
    fallback_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["model"]["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(config["model"].get, _UNSUPPORTED_MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary indexed by rank: the 256 byte tokens, then one token per merge, in order."""

    spellings: list[bytes]
    ids: list[int]
    merges: list[tuple[int, int]]
    special_ids: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ranks = {character: byte for byte, character in enumerate(_bytes_to_unicode())}
        token_bytes = [bytes([byte]) for byte in range(256)]
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"{path} must build {left + right!r} once, from earlier tokens"
                )
            ranks[left + right] = len(token_bytes)
            merges.append((ranks[left], ranks[right]))
            token_bytes.append(token_bytes[ranks[left]] + token_bytes[ranks[right]])
        ids = [config["model"]["vocab"][token_text] for token_text in ranks]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        return cls(token_bytes, ids, merges, special_ids)
