"""A byte-level BPE vocabulary, loaded into arrays from a JSON file of the tokenizers library."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to the code point of the same value. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The split pattern that the ByteLevel pre-tokenizer uses when none is configured.
_DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NON_LATIN_PATTERN = regex.compile(r"[^\x00-ȟ\p{P}\p{S}\p{Z}]")


class Vocabulary:
    """A BPE tokenizer's pre-tokenization rules, base symbols, merge table and token bytes."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_supported(model["type"] == "BPE", "its model")
        _require_supported(
            not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            ),
            "its options",
        )
        for flag in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[flag] for token in added_tokens),
                f"special tokens that are {flag}",
            )
        token_to_id = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""

        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        ]
        self._words = regex.compile(
            _get_split_pattern(
                _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )
        preprocessing_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(preprocessing_config))

        remapped_chars = (chr(0x100 + index) for index in range(256))
        alphabet = [
            chr(byte) if byte in _PRINTABLE_BYTES else next(remapped_chars)
            for byte in range(256)
        ]
        self.inner_symbols = np.array(
            [token_to_id[char] for char in alphabet], np.int64
        )
        self.final_symbols = np.array(
            [token_to_id[char + suffix] for char in alphabet], np.int64
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            np.int64,
        )
        left, right, self.merged = merges.reshape(-1, 3).T
        sort_order = np.argsort(left << 32 | right)
        self._pair_keys = np.append(
            (left << 32 | right)[sort_order], np.iinfo(np.int64).max
        )
        self._pair_ranks = np.append(sort_order, NO_MERGE).astype(np.int32)

        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self.special_ids).items()
        }
        merge_rank = np.full(max(id_to_token) + 1, -1)
        np.maximum.at(merge_rank, self.merged, np.arange(len(pairs)))
        _require_supported(
            np.all(
                np.maximum(merge_rank[left], merge_rank[right]) < np.arange(len(pairs))
            ),
            "merges out of order",
        )

        decoder = config["decoder"] and config["decoder"]["type"]
        _require_supported(decoder in (None, "ByteLevel"), "its decoder")
        char_to_byte = (
            {char: byte for byte, char in enumerate(alphabet)} if decoder else {}
        )
        self.separator = b"" if decoder else b" "
        self.tokens = pa.array(
            [
                _token_to_bytes(id_to_token.get(token_id), char_to_byte)
                for token_id in range(len(merge_rank))
            ],
            pa.binary(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or ``NO_MERGE``, by binary search over the sorted pair keys."""
        keys = left << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NO_MERGE
        )

    def segments(self, text: str) -> list[str]:
        """Split text on special tokens, with ordinary text at even indices and special tokens at odd indices."""
        return (
            self._specials.split(text)
            if any(token in text for token in self.special_ids)
            else [text]
        )

    def words(self, text: str) -> list[str]:
        """Normalize ordinary text and pre-tokenize it into words. Merges never cross word boundaries."""
        if not text.isascii() and any(
            map(_is_unassigned_in_unicode_3_2, set(_NON_LATIN_PATTERN.findall(text)))
        ):
            return self._words_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._words.findall(text)

    def _words_by_library(self, text: str) -> list[str]:
        """Fall back to the tokenizers library for newer characters, as its Unicode version differs from Python's."""
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _is_unassigned_in_unicode_3_2(character: str) -> bool:
    return unicodedata.ucd_3_2_0.category(character) == "Cn"


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercase per character: str.lower() alone would turn a word-final sigma into its final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    raise ValueError(f"This tokenizer is not supported: the normalizer {step['type']}.")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("This tokenizer is not supported: its pre-tokenizer.")


def _token_to_bytes(token: str | None, char_to_byte: dict[str, int]) -> bytes | None:
    if token is None:
        return None
    return (
        bytes(map(char_to_byte.get, token))
        if all(char in char_to_byte for char in token)
        else token.encode()
    )


def _require_supported(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"This tokenizer is not supported: {feature}.")
