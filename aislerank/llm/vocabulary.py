"""A byte-level BPE vocabulary, read from a tokenizer's JSON file into flat arrays."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from aislerank.llm.arrays import RaggedArray
from aislerank.llm.pretokenize import character_classes

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max

# Tokenizer files map these bytes to their own code points, and the rest to code points from 256 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding, a few MB in total regardless of corpus size.

    Attributes:
        tokens: the bytes of each token id.
        byte_ids: the token id of each single byte.
        pairs: the mergeable id pairs, each packed into one integer, in ascending order.
        pair_ranks: the merge rank of each pair; the lowest rank merges first.
        merged_ids: the token id produced by each merge, indexed by rank.
        added: the ids of added tokens, which are matched literally before any other step.
        classes: the character class of every code point, used for pre-tokenization.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added: dict[bytes, int]
    classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or `NO_MERGE` if it has none."""
        pair_keys = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NO_MERGE
        )


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a vocabulary from `path`, which defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    Only the process that builds the query needs the file. Raises `ValueError` for unsupported
    tokenizer configurations, which would be encoded incorrectly.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    spec = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = spec["model"]["vocab"]
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}

    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token)) for token, id_ in token_to_id.items()
    }
    id_to_bytes |= {id_: content for content, id_ in added_tokens.items()}
    tokens = pa.array(
        [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 1)], pa.binary()
    )

    merges = [
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    ]
    pair_to_rank = {
        (token_to_id[left] << 32) | token_to_id[right]: rank
        for rank, (left, right) in enumerate(merges)
    }
    pair_to_rank[np.iinfo(np.int64).max] = NO_MERGE
    pairs = sorted(pair_to_rank)
    return Vocabulary(
        tokens=RaggedArray.of_bytes(tokens),
        byte_ids=np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pairs=np.array(pairs, np.int64),
        pair_ranks=np.array([pair_to_rank[pair] for pair in pairs], np.int32),
        merged_ids=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
        added=added_tokens,
        classes=character_classes(),
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not spec["normalizer"]
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )
