"""Encode text to token ids using a Hugging Face ``tokenizers`` JSON file."""

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenizer regex that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points from 256 upwards.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE vocabularies use ``tiktoken``, which returns the same ids about five times as fast. Other
    tokenizers, texts that contain an added token and texts that ``tiktoken`` rejects fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            self._by_ranks(config["model"]["vocab"])
            if _is_plain_byte_level(config)
            else None
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text as a uint32 array."""
        if self._fast is None or any(token in text for token in self._added):
            return self._encode_slowly(text)
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return self._encode_slowly(text)

    def _encode_slowly(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_ranks(self, vocabulary: dict[str, int]) -> tiktoken.Encoding:
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256)
        )
        regular_tokens = (
            (token, rank)
            for token, rank in vocabulary.items()
            if token not in self._added
        )
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in regular_tokens
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the standard regex and ids assigned in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return [model["vocab"].get("".join(merge)) for merge in model["merges"]] == list(
        range(256, len(regular_tokens))
    )
