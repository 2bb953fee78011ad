"""Split texts into words that can be tokenized independently without changing the token ids."""

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from latentrec.llm.buffers import Texts, make_byte_mask, iter_chunks

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Normalizer and pre-tokenizer configs for which no token crosses a WordSplitter boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_CONFIG = {
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_LEVEL_PIPELINES = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        _COLLAPSE_WHITESPACE,
        {"type": "Lowercase"},
        {"type": "Split"} | _WORD_SPLIT_CONFIG,
        _BYTE_LEVEL | {"use_regex": False},
    ],
)
# ASCII whitespace and control characters, plus the UTF-8 lead bytes of all other whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
_IS_LETTER = make_byte_mask(string.ascii_letters.encode())
_ENCODE_BATCH_BYTES = 1 << 16


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        return file.read()


def make_batch_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a string column encoder that adds no special tokens and does not truncate or pad."""
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], TOKEN_IDS_TYPE)]
        for chunk in iter_chunks(strings, strings, _ENCODE_BATCH_BYTES):
            encodings = tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded)

    return encode


@dataclass(frozen=True)
class SplitTexts:
    """Texts split into dictionary-encoded words.

    Text ``i`` is the concatenation of ``distinct[codes[firsts[i]:firsts[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    firsts: np.ndarray

    def rows_in(self, words: pa.Array) -> np.ndarray:
        """Return each distinct word's index in ``words`` (which must be unique), or -1 if absent."""
        # Build the hash table on ``self.distinct``, which stays small as ``words`` grows.
        matches = pc.index_in(words, self.distinct).fill_null(-1).to_numpy()
        indices = np.full(len(self.distinct), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        return indices

    def join(self, ids: pa.ListArray, indices: np.ndarray) -> pa.ListArray:
        """Concatenate each text's token ids, given every word occurrence's index into ``ids``."""
        ids_per_word = ids.take(indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(self.firsts), ids_per_word.values
        )


@dataclass(frozen=True)
class WordSplitter:
    """Splits text before a word's leading space, and between a letter and punctuation.

    The rules rely only on ASCII, so they cannot conflict with the tokenizer's handling of rare
    characters. Finer splits are left to the tokenizer. For unsupported tokenizers, texts are left
    unsplit, which is slow but correct.
    """

    starts_word: np.ndarray
    ends_word: np.ndarray

    @classmethod
    def of(cls, tokenizer_json: str) -> "WordSplitter":
        config = json.loads(tokenizer_json)
        if not _supports_word_level_encoding(config):
            return cls(make_byte_mask(b""), make_byte_mask(b""))
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        return cls(
            ~make_byte_mask(
                _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in added_tokens)
            ),
            make_byte_mask(f"{string.punctuation}\n".encode())
            & ~make_byte_mask(b"".join(added_tokens)),
        )

    def split(self, column: pa.Array) -> SplitTexts:
        texts = Texts.of(column)
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self.starts_word[data[spaces + 1]]
        # The byte after a text's last byte belongs to the next text and must not trigger a split.
        is_boundary[texts.offsets[1:] - 1] = False
        before_punctuation = np.flatnonzero(self.ends_word[data[1:]])
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Texts(data, boundaries).to_arrow(pa.string()).dictionary_encode()
        first_word_indices = np.searchsorted(boundaries, texts.offsets)
        return SplitTexts(
            words.dictionary, words.indices.to_numpy(), first_word_indices
        )


def _supports_word_level_encoding(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    def is_plain_token(token: dict) -> bool:
        options = (
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not any(options) and token["content"].split() == [token["content"]]

    pipeline = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    dropout = config["model"].get("dropout")
    has_plain_tokens = all(map(is_plain_token, config["added_tokens"]))
    return pipeline in _WORD_LEVEL_PIPELINES and has_plain_tokens and not dropout


class CachingEncoder:
    """Encodes texts using a task-local word cache, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer_json: str, max_cached_bytes: int = 64 << 20):
        self._splitter = WordSplitter.of(tokenizer_json)
        self._encode = make_batch_encoder(tokenizer_json)
        self._max_cached_bytes = max_cached_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_cached_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        split_texts = self._splitter.split(texts)
        cache_indices = split_texts.rows_in(self._words)
        uncached_words = split_texts.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        return split_texts.join(self._ids, cache_indices[split_texts.codes])
