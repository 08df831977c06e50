"""Tokenise documents and split their token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskframe.llm.batches import (
    to_binary_array,
    expand_group_indices,
    text_bytes,
    slice_text_batches,
)
from riskframe.llm.frames import map_texts, select_aliased

TOKEN_ID = np.dtype("<u4")
SLICE_BYTES = 1 << 20
WORD_CACHE_SIZE = 340_000
CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 128

# Normalisers that never cross a word boundary, and the standard split pattern of tokenizers that drop whitespace.
WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def distribute_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a driver-local tokenizer file and return a lightweight function that gets its ``Encoder`` in a task."""
    # Python workers cache broadcast values across tasks, so the encoder and its word cache are reused too.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the ids into chunks of at most ``max_length`` tokens.
    The first chunk holds the remainder, so all later chunks are full.

    Returns one row per chunk: the id, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids``, packed as little-endian uint32. ``tokenizer_file`` is a ``tokenizers`` JSON file that only
    needs to be readable on the driver.

    Null or empty text produces one chunk containing only ``end_id``, and long texts are not truncated. Each row is
    a separate document, even if its id is duplicated or null. Other columns are ignored, and empty input returns
    an empty result.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            yield _split_into_pieces(
                batch["id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_length,
            )

    df = select_aliased(docs, id=id_column, text=text_column).withColumn(
        "text", make_valid_utf8("text")
    )
    schema = StructType(
        [
            df.schema["id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return map_texts(df, encode_and_split, schema).withColumnRenamed("id", id_column)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_index, piece_index = expand_group_indices(-(-doc_lengths // max_length))
    first_length = (doc_lengths[doc_index] - 1) % max_length + 1
    lengths = np.where(piece_index == 0, first_length, max_length)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * max_length - lengths,
            "length": lengths,
            "ids": to_binary_array(
                ids, np.append(0, np.cumsum(lengths)) * TOKEN_ID.itemsize
            ),
        }
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word and does not add special tokens.

    Neither plain byte-level BPE nor BPE over ``SPACELESS_WORD_PATTERN`` merges across the boundaries found by
    ``_word_starts``. For these tokenizers, texts are split at those boundaries and each distinct word is encoded
    once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._token_bytes = _token_bytes(config)
        self._ends_word = _word_ends(config)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = text_bytes(texts)
        if self._token_bytes is None and self._ends_word is None:
            ids_per_text = list(self._ids(data, offsets))
            return _packed(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = text_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        cached = pa.array(
            list(map(self._known.get, _as_list(words))), pa.large_binary()
        )
        misses = words.filter(cached.is_null())
        encoded = (
            self._encode_spaceless(misses)
            if self._token_bytes is None
            else self._encode_words(misses)
        )
        if len(self._known) + len(misses) <= WORD_CACHE_SIZE:
            is_cacheable = pc.less_equal(pc.binary_length(misses), CACHED_WORD_BYTES)
            self._known.update(
                zip(
                    _as_list(misses.filter(is_cacheable)),
                    _as_list(encoded.filter(is_cacheable)),
                )
            )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating those that cannot merge, then split the ids by byte length."""
        data, offsets = text_bytes(words)
        batch_offsets = offsets[
            ~_word_starts(data)[offsets]
            | (np.arange(len(offsets)) % WORDS_PER_CALL == 0)
        ]
        ids = _packed(self._ids(data, batch_offsets))
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return to_binary_array(
            ids, np.searchsorted(token_offsets, offsets) * TOKEN_ID.itemsize
        )

    def _encode_spaceless(self, words: pa.Array) -> pa.Array:
        """Batch-encode words made of a space or newline plus letters, then split the ids at end-of-word tokens."""
        is_alpha = pc.match_substring_regex(
            words.cast(pa.large_string()), r"^[ \n]\pL+$"
        )
        data, offsets = text_bytes(words.filter(is_alpha))
        ids = _packed(
            self._ids(data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1]))
        )
        ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        # Every word has at least one end-of-word token. The counts differ if normalisation splits a word in two.
        if len(ends) != len(offsets):
            return self._encode_apart(words)
        parts = [
            self._encode_apart(words.filter(pc.invert(is_alpha))),
            to_binary_array(ids, ends * TOKEN_ID.itemsize),
        ]
        return pa.concat_arrays(parts).take(np.argsort(pc.sort_indices(is_alpha)))

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        """Encode each word as a separate tokenizer input."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[start : start + WORDS_PER_CALL]
            for start in range(0, len(texts), WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        ids_per_word = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return to_binary_array(
            _packed(ids_per_word),
            np.cumsum([0, *map(len, ids_per_word)]) * TOKEN_ID.itemsize,
        )

    def _ids(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        for text in _as_list(to_binary_array(data, offsets)):
            yield self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids


def _as_list(strings: pa.Array) -> list[bytes]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def _packed(id_lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pattern is guaranteed to start a new word.

    These are a space or newline after printable ASCII or a two-byte character from U+00C0 upwards (none of which is
    whitespace), and a full stop or comma after a lowercase ASCII letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    previous = data[1:-1]
    current = data[2:]
    after_printable = ((previous > 0x20) & (previous < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_start[2:-1] = after_printable & ((current == ord(" ")) | (current == ord("\n")))
    is_start[2:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_start


def _has_plain_added_tokens(definition: dict) -> bool:
    """Return True if no added token can span a boundary found by ``_word_starts``."""
    added = definition["added_tokens"]
    return not any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in added
    )


def _word_ends(definition: dict) -> np.ndarray | None:
    """Return a mask of end-of-word tokens, indexed by token id.

    Returns None unless the tokenizer is lossless BPE over ``SPACELESS_WORD_PATTERN`` with an end-of-word suffix.
    """
    normaliser = definition.get("normalizer") or {"normalizers": []}
    model = definition["model"]
    split, *remaining_steps = (definition.get("pre_tokenizer") or {}).get(
        "pretokenizers"
    ) or [None]
    suffix = model.get("end_of_word_suffix")
    is_supported = (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and suffix
        and {byte + suffix for byte in ByteLevel.alphabet()} <= model["vocab"].keys()
        and all(
            step in WORDWISE_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and split
        == {
            "type": "Split",
            "pattern": {"Regex": SPACELESS_WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and [step["type"] for step in remaining_steps] == ["ByteLevel"]
        and _has_plain_added_tokens(definition)
        and not any(token["content"].isalpha() for token in definition["added_tokens"])
    )
    if not is_supported:
        return None
    is_word_end = np.zeros(max(model["vocab"].values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(suffix)
        ]
    ] = True
    return is_word_end


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is plain, lossless byte-level BPE."""
    model = definition["model"]
    splitter = definition.get("pre_tokenizer") or {}
    added = definition["added_tokens"]
    is_supported = (
        (model.get("type"), splitter.get("type"), definition.get("normalizer"))
        == ("BPE", "ByteLevel", None)
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and _has_plain_added_tokens(definition)
    )
    if not is_supported:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
