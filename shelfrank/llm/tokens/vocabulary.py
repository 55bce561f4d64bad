"""A byte-level BPE vocabulary, read from a file in the format of the tokenizers library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfrank.llm.text.ragged import RaggedArray

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point in the file. All others map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """``spellings`` maps token ids to bytes; ``merges`` has one (left id, right id, merged id) row per rank."""

    spellings: RaggedArray
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]

    def __len__(self) -> int:
        return len(self.spellings)

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that fits all token ids plus one extra value."""
        return np.dtype("<u2" if len(self) < 2**16 else "<u4")

    @property
    def end_id(self) -> int:
        """The end-of-document token id, taken to be the highest special token id."""
        if not self.special_ids:
            raise ValueError(
                "The vocabulary has no special token to end a document with."
            )
        return max(self.special_ids.values())


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a vocabulary file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.

    The file is only needed on the driver. Files that require more than plain byte-level BPE are
    rejected, as they would produce incorrect token ids.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    config = json.loads(path.read_text("utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path.name} is not a plain byte-level BPE vocabulary.")

    ids = config["model"]["vocab"]
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, start=0x100)
    )
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    regular_ids = {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in ids.items()
    }
    id_to_bytes = {
        id_: token for token, id_ in (*regular_ids.items(), *special_ids.items())
    }

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64
    ).reshape(-1, 3)
    token_bytes = pa.array(
        [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )
    ranks = np.arange(len(merges))
    merge_rank_by_id = np.full(len(token_bytes), -1)
    np.maximum.at(merge_rank_by_id, merges[:, 2], ranks)
    if (merge_rank_by_id[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            f"{path.name} has a merge that ranks before one of its own parts."
        )
    byte_ids = np.array([regular_ids[bytes([byte])] for byte in range(256)])
    return Vocabulary(RaggedArray.of_bytes(token_bytes), byte_ids, merges, special_ids)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
