"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from nestweave.llm.batches import split_batches, values
from nestweave.llm.columns import encode_utf8
from nestweave.operators.ranking import require_positive

ID_BYTES = 4

_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_000_000
# Letters in the Basic Latin and Latin-1 blocks, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PIECE_FIELDS = pa.struct(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is tokenized in full, without special tokens, and ``end_id`` is appended. Documents
    longer than ``max_tokens`` are split into full pieces and a remainder. ``ids`` holds little-endian
    unsigned 32-bit integers. A null or empty text yields only ``end_id``. Duplicate rows and rows
    with a null id are processed like any other. Other columns are ignored regardless of name.
    Empty input returns no rows.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver.
    """
    require_positive("max_tokens", max_tokens)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    tokenize = partial(
        _tokenize_batches, definition=definition, max_tokens=max_tokens, end_id=end_id
    )
    pieces = texts.mapInArrow(
        tokenize, f"id {id_type}, piece INT, start LONG, length LONG, ids BINARY"
    )
    return pieces.withColumnRenamed("id", id_column)


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids.

    If a probe text shows that the tokenizer encodes each word independently, token ids are cached
    per word, which is many times faster. Otherwise, each text is encoded as a whole.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_uncached = partial(_encode, tokenizer)
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode_uncached
    probe_words = [
        f"{letter}e{letter}{_PUNCTUATION[i % len(_PUNCTUATION) :]}"
        for i, letter in enumerate(_LETTERS)
    ]
    probe_text = (
        f" One  two\tTHREE\n\nit's 42,\r\n\v\f{' '.join(probe_words)} \n".encode()
    )
    cache = _WordCache(tokenizer)
    return (
        cache.encode
        if cache.encode(probe_text) == encode_uncached(probe_text)
        else encode_uncached
    )


class _WordCache(dict):
    """A size-bounded cache mapping words to their packed token ids.

    Words made of plain letters are passed directly to the tokenizer's model, after a per-letter
    translation that reproduces the tokenizer's normalization and pre-tokenization.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {}
        for letter in _LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._spelling[ord(letter)] = "".join(part for part, _ in parts)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes | str) -> bytes:
        """Encode and cache a raw word (``bytes``) or an already pre-tokenized run of letters (``str``)."""
        if isinstance(word, str):
            ids = _pack_ids([token.id for token in self._model.tokenize(word)])
        elif match := _PLAIN_WORD.fullmatch(word.decode(errors="replace")):
            ids = self[match[1].translate(self._spelling)] + self[match[2].encode()]
        else:
            ids = _encode(self._tokenizer, word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    texts = [text.decode(errors="replace")]
    return _pack_ids(
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = make_text_encoder(Tokenizer.from_str(definition.value))
    piece_bytes = max_tokens * ID_BYTES
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        row_indices, pieces = [], []
        for row_index, text in enumerate(values(batch["text"])):
            encoded = encode(text) + _pack_ids([end_id])
            for piece_index, offset in enumerate(range(0, len(encoded), piece_bytes)):
                ids = encoded[offset : offset + piece_bytes]
                row_indices.append(row_index)
                pieces.append(
                    (piece_index, piece_index * max_tokens, len(ids) // ID_BYTES, ids)
                )
        piece_batch = pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_FIELDS))
        yield piece_batch.add_column(0, "id", batch["id"].take(row_indices))
