"""Encode a corpus to token ids and decode it back, using byte-level BPE tokenizers.

The tokenizer config defines normalisation and pre-tokenization. Merges are applied by the
backtracking encoder, and decoding looks up token bytes in an offset table.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ticketloom.llm.backtracking import BacktrackingEncoder
from ticketloom.llm.corpus import select_text_bytes
from ticketloom.llm.texts import (
    Texts,
    rebatch_by_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from ticketloom.llm.tokenizing import BYTE_ALPHABET, MemoizedEncoder, get_stage_steps

Batches = Iterator[pa.RecordBatch]

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
_IDS_PER_SLICE = 1 << 20


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizers library.

    ``tokenizer`` is the JSON returned by ``read_tokenizer``. No tokens are added and there is no
    truncation or padding, but special tokens in the text are recognised. Null or empty text yields
    no ids. Long text is encoded in full, in linear time. Null and duplicate document ids pass
    through, extra columns are ignored, and empty input returns no rows.
    """
    return select_text_bytes(docs).mapInArrow(
        _make_encode_fn(docs.sparkSession, tokenizer), _ENCODED_SCHEMA
    )


def decode_ids(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Special tokens are included in the output. Null and out-of-vocabulary ids are skipped, a null
    list decodes to an empty string, and invalid UTF-8 becomes U+FFFD. If the tokenizer has no
    decoder, tokens are joined with spaces. All of this matches the tokenizers library.
    """
    df = df.drop("decoded")
    schema = StructType(list(df.schema)).add("decoded", "string")
    return df.mapInArrow(_make_decode_fn(df.sparkSession, tokenizer), schema)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Apply ``encode_texts`` then ``decode_ids``, in one Python worker per task instead of two."""
    encode, decode = (
        factory(docs.sparkSession, tokenizer)
        for factory in (_make_encode_fn, _make_decode_fn)
    )

    def encode_and_decode(batches: Batches) -> Batches:
        return decode(encode(batches))

    return select_text_bytes(docs).mapInArrow(
        encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string"
    )


def _make_encode_fn(
    spark: SparkSession, tokenizer: str
) -> Callable[[Batches], Batches]:
    _require_byte_level_bpe(json.loads(tokenizer))
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        encode = None
        for batch in rebatch_by_bytes(batches):
            encode = encode or _build_backtracking_encoder(broadcast_tokenizer.value)
            ids, offsets = encode(Texts.of(batch["text"]))
            ids = list_array(offsets, ids.view(np.int32))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def _make_decode_fn(
    spark: SparkSession, tokenizer: str
) -> Callable[[Batches], Batches]:
    table, separator = _build_offset_table(json.loads(tokenizer))
    broadcast_table = spark.sparkContext.broadcast(table)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for chunk in slice_by_weight(counts, _IDS_PER_SLICE):
                texts = _decode(
                    batch["ids"][chunk], counts[chunk], broadcast_table.value, separator
                )
                yield batch[chunk].append_column("decoded", texts)

    return decode_batches


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    if model["type"] != "BPE":
        raise ValueError(f"the tokenizer's model is {model['type']}, not BPE")
    pre_tokenizers = [step["type"] for step in get_stage_steps(config["pre_tokenizer"])]
    byte_tokens = (
        char + suffix for char in _CHAR_TO_BYTE for suffix in ("", word_suffix)
    )
    if "ByteLevel" not in pre_tokenizers or not all(
        byte_token in model["vocab"] for byte_token in byte_tokens
    ):
        raise ValueError("the tokenizer must work on bytes and have a token for each")
    options = [
        (model, name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [
            (token, name) for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if unsupported := sorted(
        {name for settings, name in options if settings.get(name)}
    ):
        raise ValueError(
            f"these tokenizer options are not supported: {', '.join(unsupported)}"
        )


def _build_backtracking_encoder(tokenizer_json: str) -> MemoizedEncoder:
    config = json.loads(tokenizer_json)
    model = config["model"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    encoder = BacktrackingEncoder(
        model["vocab"], merges, model.get("end_of_word_suffix") or ""
    )

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_regex = re.compile(f"({special_pattern or '(?!)'})")
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    preprocessor = Tokenizer.from_str(json.dumps(config | empty_model))
    normalize = preprocessor.normalizer.normalize_str if config["normalizer"] else str
    pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str

    def encode(text: str) -> list[int]:
        ids = []
        for part in special_regex.split(text):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += encoder.encode(word)
        return ids

    return MemoizedEncoder(config, encode, encoder.encode)


def _build_offset_table(config: dict) -> tuple[pa.LargeBinaryArray, bytes]:
    """Return a table of token bytes indexed by id, and the separator that prefixes each token.

    The last entry is empty and serves as the fallback for unknown ids.
    """
    decoder = (config["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {decoder} is not supported")
    tokens = {token_id: text for text, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    separator = b"" if decoder else b" "
    entries = [b""] * (max(tokens) + 2)
    for token_id, text in tokens.items():
        is_byte_level = decoder and all(char in _CHAR_TO_BYTE for char in text)
        token_bytes = (
            bytes(map(_CHAR_TO_BYTE.get, text)) if is_byte_level else text.encode()
        )
        entries[token_id] = separator + token_bytes
    return pa.array(entries, pa.large_binary()), separator


def _decode(
    id_lists: pa.ListArray,
    counts: np.ndarray,
    table: pa.LargeBinaryArray,
    separator: bytes,
) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = Texts.of(
        table.take(np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1))
    )
    texts = (
        Texts(tokens.data, tokens.offsets[lengths_to_offsets(counts)])
        .to_arrow()
        .to_pylist()
    )
    return pa.array(
        [text.removeprefix(separator).decode(errors="replace") for text in texts]
    )
