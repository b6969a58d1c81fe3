"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from martwright.llm.arrays import from_binary
from martwright.llm.word_cache import TOKEN_ID, WordCache

_TEXTS_PER_CALL = 1_000
# Pre-tokenization pattern for word-level BPE vocabularies; whitespace is dropped.
_WORD_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_SPLIT_KEEPING_SPACES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_SPLIT_DROPPING_SPACES = {
    "pattern": {"Regex": _WORD_LEVEL_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
# Tokenizer steps that give the same result on the word cache's segments as on the whole text.
_WORDWISE_STEPS = (
    _BYTE_LEVEL,
    _SPLIT_DROPPING_SPACES,
    _LOWERCASE_NORMALIZER,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Those steps never split a word of Latin-1 letters; at most they change its case and leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map unprintable bytes, in order, to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes a whole text without special tokens and appends ``end_id``.

    Special token strings are treated as ordinary text, and null text as empty. The object stores
    the file's contents, so executors need no access to the file. When broadcast, it reuses its
    word cache across tasks.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "DocumentTokenizer":
        return cls(Path(path).read_text("utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for a block of texts."""
        if self._word_cache:
            ids, offsets = self._word_cache.encode(texts)
        else:
            encoded_texts = _encode_texts(
                self._tokenizer, texts.fill_null("").to_pylist()
            )
            data, byte_offsets = from_binary(pa.array(encoded_texts, pa.large_binary()))
            ids = data.view(TOKEN_ID)
            offsets = byte_offsets // TOKEN_ID.itemsize
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        """A word cache if the config shows that words are encoded independently, else None."""
        config = json.loads(self.definition)
        steps = _get_stage_steps(config["normalizer"]) + _get_stage_steps(
            config["pre_tokenizer"]
        )

        def has_step(spec: dict) -> bool:
            return any(spec.items() <= step.items() for step in steps)

        is_cacheable = (
            (
                has_step(_SPLIT_KEEPING_SPACES)
                or has_step(_SPLIT_DROPPING_SPACES)
                and has_step(_BYTE_LEVEL)
            )
            and all(
                any(spec.items() <= step.items() for spec in _WORDWISE_STEPS)
                for step in steps
            )
            and all(token["special"] for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )
        as_piece = partial(
            _to_byte_level_piece,
            has_step(_LOWERCASE_NORMALIZER),
            has_step(_SPLIT_DROPPING_SPACES),
        )
        return (
            WordCache(partial(_encode_words, self._tokenizer, as_piece))
            if is_cacheable
            else None
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        array("I", encoding.ids).tobytes()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]


def _encode_words(
    tokenizer: Tokenizer, as_piece: Callable[[str], str], words: list[str]
) -> list[bytes]:
    """Encode words, passing plain ones directly to the model at a fifth of the pipeline's cost."""
    tokenize = tokenizer.model.tokenize
    plain_matches = list(map(_PLAIN_WORD.fullmatch, words))
    fallback_words = [
        word for word, match in zip(words, plain_matches, strict=True) if not match
    ]
    fallback_ids = iter(_encode_texts(tokenizer, fallback_words))
    return [
        (
            array("I", [token.id for token in tokenize(as_piece(match[0]))]).tobytes()
            if match
            else next(fallback_ids)
        )
        for match in plain_matches
    ]


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _to_byte_level_piece(lower_case: bool, without_space: bool, word: str) -> str:
    word = word.lower() if lower_case else word
    word = word.lstrip() if without_space else word
    return codecs.charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)[0]
