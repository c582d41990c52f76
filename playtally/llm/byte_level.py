"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np

from playtally.errors import PlaytallyError
from playtally.llm.arrays import counts_to_offsets

# The format maps printable bytes to themselves and the rest, in order, to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = {
    256 + i: byte for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise PlaytallyError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(directory, filename)


@dataclass(frozen=True)
class ByteVocabulary:
    """Token bytes indexed by ID, ``(left, right, merged)`` IDs in rank order, and added tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteVocabulary":
        """Load a tokenizer file, raising on unsupported options that would change its output."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        token_options = ("single_word", "lstrip", "rstrip")
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in model_options)
            or any(
                token[option]
                for token in config["added_tokens"]
                for option in token_options
            )
        ):
            raise PlaytallyError(f"{path} is not a plain byte-level BPE tokenizer.")

        vocab = model["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (1 + max([*vocab.values(), *added_tokens.values()]))
        for token_text, token_id in vocab.items():
            if token_text not in added_tokens:
                tokens[token_id] = token_text.translate(_UNPRINTABLE).encode("latin-1")
        for token_text, token_id in added_tokens.items():
            tokens[token_id] = token_text.encode()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(tokens, np.array(merges, np.int32).reshape(-1, 3), added_tokens)


@cache
def character_classes() -> np.ndarray:
    """Classify every code point as a letter, number, whitespace or other (0).

    Uses the ``tokenizers`` regex engine because Unicode versions differ on newer characters.
    """
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    classes = np.zeros(len(code_points), np.uint8)
    for plane, plane_classes in zip(
        code_points.reshape(-1, 1 << 16), classes.reshape(-1, 1 << 16)
    ):
        for char_class, pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _SPACE: r"\s+",
        }.items():
            splitter = Split(Regex(pattern), "removed", invert=True)
            for _, (start, end) in splitter.pre_tokenize_str(
                plane.tobytes().decode("utf-32-le")
            ):
                plane_classes[start:end] = char_class
    return classes


def find_word_starts(texts: Sequence[str], classes: np.ndarray) -> np.ndarray:
    """Return a mask of the characters in the concatenated ``texts`` that start a tokenizer word.

    A word is a contraction or a run of characters of the same class. The last whitespace character
    before another class is a separate word, unless it is a plain space, which starts the next word.
    """
    code_points = np.frombuffer("".join([*texts, "\0\0"]).encode("utf-32-le"), "<u4")
    char_classes = classes[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[counts_to_offsets([len(text) for text in texts])] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(suffix) + 1] = True
    return is_word_start[:-3]
