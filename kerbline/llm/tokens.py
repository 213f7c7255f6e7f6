"""Tokenize documents and split the token ids into chunks."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kerbline.llm.arrays import iter_with_memory_release, batch_slices, iter_utf8
from kerbline.llm.documents import use_small_batches

ID_BYTES = 4
# A full word cache uses about 100 MB per worker.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 32
_DOCUMENT_BATCH_SIZE = 512
_PUNCTUATION = b'!"#$%&)*,.:;?]'


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _NormalizedCharMap(dict):
    """Maps a code point to its normalized, pre-tokenized form, or to a space if the character would split a word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        word = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(word)
        return self.setdefault(
            code_point, pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else " "
        )


class Encoder(dict):
    """Encodes UTF-8 text to packed token ids. The underlying dict is a bounded cache of encoded words."""

    def __init__(
        self, tokenizer: Tokenizer, remembered_words: int = MAX_CACHED_WORDS
    ) -> None:
        super().__init__()
        self._remembered_words = remembered_words
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _NormalizedCharMap(tokenizer)

    def whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode an uncached word. Plain alphabetic words skip preprocessing, which costs far more than the model."""
        stem = word.rstrip(_PUNCTUATION)
        decoded = stem.decode(errors="replace")
        is_nfc_alpha = decoded.isalpha() and unicodedata.is_normalized("NFC", decoded)
        if not is_nfc_alpha or " " in (
            normalized := decoded.translate(self._spellings)
        ):
            ids = self.whole(word)
        elif len(stem) < len(word):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = _pack_ids([token.id for token in self._model.tokenize(normalized)])
        if len(self) < self._remembered_words and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``max_tokens``. The last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only the EOS id. Duplicate rows each get their own chunks.

    ``by_word`` encodes each distinct word once per worker, which is several times faster. It gives the same ids only
    for a tokenizer that drops whitespace, keeps runs of letters together and splits off punctuation.
    ``remembered_words`` is the cache size: lowering it trades speed for memory without changing the ids. The tokenizer
    file is read on the driver and broadcast to the executors.
    """
    use_small_batches(docs)
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )
    eos_bytes = _pack_ids([eos_id])
    bytes_per_chunk = max_tokens * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Tokenizer.from_str(broadcast.value["definition"]), remembered_words
            )
        encode = (
            broadcast.value["encoder"].by_word
            if by_word
            else broadcast.value["encoder"].whole
        )
        for batch in iter_with_memory_release(batches):
            for row_slice in batch_slices(len(batch), _DOCUMENT_BATCH_SIZE):
                rows, chunk_ids, chunks = [], [], []
                for row, text in enumerate(
                    iter_utf8(batch["text"][row_slice]), row_slice.start
                ):
                    ids = encode(text) + eos_bytes
                    for chunk_id, chunk_slice in enumerate(
                        batch_slices(len(ids), bytes_per_chunk)
                    ):
                        rows.append(row)
                        chunk_ids.append(chunk_id)
                        chunks.append(ids[chunk_slice])
                columns = [
                    batch["doc_id"].take(rows),
                    pa.array(chunk_ids, pa.int32()),
                    pa.array(chunks, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    input_df = docs.select("doc_id", "text").toDF("doc_id", "text")
    schema = (
        StructType([input_df.schema["doc_id"]])
        .add("piece", "integer")
        .add("ids", "binary")
    )
    return input_df.mapInArrow(tokenize_batches, schema).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )
