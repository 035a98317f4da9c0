"""Convert byte-level BPE vocabularies to mergeable ranks for tiktoken, which produces the same ids much faster.

The tokenizers library has the overhead of building token strings and tracking offsets. It merges only pairs in the
merge list, whereas tiktoken merges any adjacent pair that forms a token, lowest id first. The two are equivalent if
ids increase in merge order and each token's text encodes to that token, since no unlisted pair can then form a token.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import tiktoken
import tokenizers
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

# The split pattern used by the ByteLevel pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabulary files represent printable bytes as Latin-1 and non-printable bytes as code points starting at U+0100.
_NON_PRINTABLE_BYTES = dict(
    enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer only matches literal added tokens, pre-tokenizes the rest and applies BPE merges."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        config["post_processor"] and config["post_processor"]["type"] != "ByteLevel",
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer["use_regex"],
        *(
            model[name]
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        # The two libraries resolve overlapping added-token matches differently.
        len({token["normalized"] for token in added_tokens}) > 1,
        *(
            text.startswith(prefix)
            for prefix, text in pairwise(
                sorted(token["content"] for token in added_tokens)
            )
        ),
    ]
    return not any(unsupported_features)


@dataclass(frozen=True)
class ByteRanks:
    """Mappings from a vocabulary's byte sequences and added tokens to token ids."""

    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def of(cls, tokenizer_json: bytes) -> ByteRanks | None:
        """Build ranks from a serialized tokenizer, or return None if identical token ids cannot be guaranteed."""
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        if not (
            isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and isinstance(tokenizer.model, BPE)
        ):
            return None
        config = json.loads(
            tokenizer.to_str()
        )  # Re-serialize to include defaults that the file omits.
        if not _is_plain_byte_level_bpe(config):
            return None
        vocab = config["model"]["vocab"]
        merged_tokens = ["".join(pair) for pair in config["model"]["merges"]]
        tokens = [*ByteLevel.alphabet(), *merged_tokens]
        is_compatible = (
            set("".join(merged_tokens)) <= set(ByteLevel.alphabet())
            and len({vocab[token] for token in tokens if token in vocab}) == len(tokens)
            and all(
                vocab[prev_token] < vocab[next_token]
                for prev_token, next_token in pairwise(merged_tokens)
            )
            and all(
                len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
            )
        )
        if not is_compatible:
            return None
        ranks = {
            token.translate(_NON_PRINTABLE_BYTES).encode("latin-1"): vocab[token]
            for token in tokens
        }
        return cls(
            ranks, {token["content"]: token["id"] for token in config["added_tokens"]}
        )

    def load(self, otherwise: Callable[[str], list[int]]) -> Callable[[str], list[int]]:
        """Return a function that encodes text to ids, falling back to ``otherwise`` if tiktoken cannot pre-tokenize it."""
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.added,
        )

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except (
                ValueError
            ):  # About a million consecutive spaces overflow tiktoken's regex engine.
                return otherwise(text)

        return encode
