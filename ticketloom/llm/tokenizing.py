"""Batch tokenization that caches token ids so each distinct word is encoded only once."""

import codecs
import json
import os
import re
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ticketloom.llm.texts import Texts

Encode = Callable[[str], list[int]]

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")

# Split pattern of end-of-word vocabularies. It drops whitespace, so tokens never span whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that give the same result whether applied to a whole text or word by word.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 140

# UTF-8 byte classes. Non-ASCII whitespace has lead byte C2 (two bytes) or E1 to E3 (three bytes).
# Lead bytes C3, D0 and D1 start an upper- or lowercase letter, except for the signs × and ÷.
(
    _BREAK,
    _CONTROL,
    _STOP,
    _LETTER,
    _LEADS_TWO,
    _LEADS_THREE,
    _LEADS_LETTER,
    _ENDS_LETTER,
) = range(8)
_BYTES_BY_KIND = {
    _BREAK: b" \n",
    _CONTROL: range(32),
    _STOP: b".,;:!?",
    _LETTER: string.ascii_letters.encode(),
    _LEADS_TWO: b"\xc2",
    _LEADS_THREE: b"\xe1\xe2\xe3",
    _LEADS_LETTER: b"\xc3\xd0\xd1",
    _ENDS_LETTER: {*range(0x80, 0xC0)} - {*"×÷".encode()},
}
_BYTE_KINDS = bytes(
    min(
        (kind for kind, members in _BYTES_BY_KIND.items() if byte in members),
        default=255,
    )
    for byte in range(256)
)


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON, resolving a relative ``file`` against ``folder`` or TOKENIZER_DIR."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", "."), file).read_text(
        encoding="utf-8"
    )


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Return the steps of a tokenizer's normalizer or pre-tokenizer."""
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def is_wordwise(config: dict) -> bool:
    """Return whether a text can be split at word boundaries without changing its token ids."""
    pre_tokenizers = get_stage_steps(config["pre_tokenizer"])
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    patterns = [
        (step.get("pattern"), step.get("behavior")) for step in pre_tokenizers[:-1]
    ]
    splits_words = patterns == [({"Regex": _WORD_PATTERN}, "Removed")] or (
        not patterns and pre_tokenizers[-1].get("use_regex", True)
    )
    return (
        splits_words
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_stage_steps(config["normalizer"])
        )
        and not any(map(_crosses_word_boundary, config["added_tokens"]))
    )


class MemoizedEncoder:
    """Encodes texts word by word when the tokenizer allows it, using a size-bounded word cache.

    ``encode`` returns the token ids of any string. Plain alphabetic words skip the normalizer and
    pre-tokenizer, which cost more than the BPE merges, and are passed directly to ``merge`` in
    their byte-level representation.
    """

    def __init__(self, config: dict, encode: Encode, merge: Encode) -> None:
        self._encode = encode
        self._merge = merge
        self._wordwise = is_wordwise(config)
        self._lowers = {"type": "Lowercase"} in get_stage_steps(config["normalizer"])
        self._dropped = " " if len(get_stage_steps(config["pre_tokenizer"])) > 1 else ""
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        boundaries = _word_ends(texts) if self._wordwise else np.unique(texts.offsets)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        encoded_words = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed_ids = Texts.of(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        offsets = (
            packed_ids.offsets[np.searchsorted(boundaries, texts.offsets)]
            // ID_TYPE.itemsize
        )
        return packed_ids.data.view(ID_TYPE), offsets

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cached_ids = map(self._memo.get, words)
        return [
            self._learn(word) if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._wordwise and _PLAIN_WORD.fullmatch(text):
            normalized = (text.lower() if self._lowers else text).lstrip(self._dropped)
            ids = self._merge(
                codecs.charmap_decode(normalized.encode(), None, BYTE_ALPHABET)[0]
            )
        else:
            ids = self._encode(text)
        packed_ids = self._memo[word] = struct.pack(f"<{len(ids)}I", *ids)
        self._memo_bytes += len(word) + len(packed_ids) + _CACHE_ENTRY_BYTES
        return packed_ids


def build_encoder(tokenizer_json: str) -> MemoizedEncoder:
    """Build an encoder that matches the tokenizers library's ids, without adding special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    return MemoizedEncoder(
        json.loads(tokenizer_json),
        encode=lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        merge=lambda word: [token.id for token in tokenize(word)],
    )


def _crosses_word_boundary(token: dict) -> bool:
    has_boundary = len(_word_ends(Texts.of(pa.array([f"a{token['content']}"])))) > 2
    return has_boundary or token["rstrip"] or token["single_word"]


def _word_ends(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and guaranteed token boundaries.

    A token always ends at a space or newline after a visible character, and at punctuation after
    a letter.
    """
    kinds = np.pad(texts.translated(_BYTE_KINDS).data, (3, 1))
    current = kinds[3:]
    prev1 = kinds[2:-1]
    prev2 = kinds[1:-2]
    prev3 = kinds[:-3]
    after_visible = (prev1 > _CONTROL) & (prev2 != _LEADS_TWO) & (prev3 != _LEADS_THREE)
    after_letter = (prev1 == _LETTER) | (
        (prev2 == _LEADS_LETTER) & (prev1 == _ENDS_LETTER)
    )
    is_boundary = ((current == _BREAK) & after_visible) | (
        (current == _STOP) & after_letter
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
