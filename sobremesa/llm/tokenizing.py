"""Load pretrained tokenizers from their vocabulary files and apply them to Arrow batches."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from sobremesa.llm.batches import Ragged, iter_chunks
from sobremesa.llm.byte_ranks import ByteRanks

# The tokenizer libraries use about 100 bytes of memory per token, so keep batches small.
ENCODE_BATCH_BYTES = 1 << 16
DICTIONARY_BYTES = 32 << 20

_WORD_SEPARATOR = "\x7f"
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[[:punct:]]*)$"
_WORD_PROBE = " It's  A\ttest,\r\nof 12\x0b3 Words?!\x0c . etc. "

EncodeFn = Callable[[list[str]], list[list[int]]]


def resolve_tokenizer_path(name: str) -> Path:
    """Return ``name`` if it is an existing file, otherwise resolve it against the ``TOKENIZER_DIR`` directory."""
    if Path(name).is_file():
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"{name} is no file, and TOKENIZER_DIR names no folder to look for it in"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file's content, serialized with the tasks so that executors do not need the file."""

    library: str
    content: bytes
    ranks: ByteRanks | None = field(default=None, compare=False)

    @classmethod
    def from_file(cls, name: str) -> Tokenizer:
        """Read a ``.model`` file for sentencepiece or a ``.json`` file for tokenizers."""
        path = resolve_tokenizer_path(name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        library = libraries[path.suffix]
        content = path.read_bytes()
        return cls(
            library, content, ByteRanks.of(content) if library == "tokenizers" else None
        )

    def version_digest(self) -> str:
        """Return a digest that changes whenever the vocabulary or the library version changes."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()

    def load(self) -> EncodeFn:
        """Return a function that encodes texts to token ids, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        if self.ranks:
            encode = self.ranks.load(
                otherwise=lambda text: self._load_json()([text])[0]
            )
            return lambda texts: [encode(text) for text in texts]
        return self._load_json()

    def _load_json(self) -> EncodeFn:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def works_by_word(self) -> bool:
        """Return whether :func:`encode_words` matches full-text encoding on a probe text."""
        encode = self.load()
        ((_, ids),) = encode_words(encode, [pa.record_batch({"text": [_WORD_PROBE]})])
        return ids.to_arrow().to_pylist() == encode([_WORD_PROBE])


def _encode_individually(encode: EncodeFn, texts: list[str]) -> Ragged:
    ids = encode(texts)
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(ids), "<u4"),
        np.fromiter(map(len, ids), np.int64),
    )


def _encode_concatenated(encode: EncodeFn, words: list[str]) -> Ragged:
    """Encode words as one delimited string, falling back to per-word encoding if the separator id is ambiguous."""
    separator_ids, ids = encode(
        [_WORD_SEPARATOR, f" {_WORD_SEPARATOR} ".join([*words, ""])]
    )
    ids = np.array(ids, "<u4")
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(ends) != len(words):
        return _encode_individually(encode, words)
    return Ragged.of_lengths(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


def _encode_all(
    encode: EncodeFn, texts: pa.Array, method: Callable[[EncodeFn, list[str]], Ragged]
) -> Ragged:
    chunks = iter_chunks([pa.record_batch({"text": texts})], ENCODE_BATCH_BYTES)
    parts = [method(encode, chunk["text"].to_pylist()) for chunk in chunks]
    return Ragged.of_lengths(
        np.hstack([ids.values for ids in parts]),
        np.hstack([ids.lengths for ids in parts]),
    )


def _encode_distinct_words(encode: EncodeFn, words: pa.Array) -> Ragged:
    """Encode distinct words, reusing results for those that differ only in ASCII case or trailing punctuation."""
    stems, suffixes = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
    parts = pa.concat_arrays(
        [pc.coalesce(pc.ascii_lower(stems), words), suffixes.fill_null("")]
    ).dictionary_encode()
    ids = _encode_all(encode, parts.dictionary, _encode_concatenated).take(
        parts.indices.to_numpy().reshape(2, -1).T.ravel()
    )
    return Ragged(ids.values, ids.offsets[::2].copy())


def encode_texts(
    encode: EncodeFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield chunks of rows, each paired with the token ids of its texts."""
    for chunk in iter_chunks(batches):
        yield chunk, _encode_all(encode, chunk["text"], _encode_individually)


def encode_words(
    encode: EncodeFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Like :func:`encode_texts`, but encode each distinct word only once per batch.

    The tokenizer must ignore case, drop whitespace, and never merge a word with its trailing punctuation.
    """
    for batch in iter_chunks(batches, DICTIONARY_BYTES):
        word_lists = pc.ascii_split_whitespace(batch["text"])
        lengths = word_lists.value_lengths().to_numpy()
        dict_encoded = word_lists.flatten().dictionary_encode()
        del word_lists
        word_indices = Ragged.of_lengths(dict_encoded.indices.to_numpy(), lengths)
        row_offset = 0
        ids_by_word = _encode_distinct_words(encode, dict_encoded.dictionary)
        for chunk in iter_chunks([batch]):
            chunk_words = word_indices.take(
                np.arange(row_offset, row_offset + chunk.num_rows)
            )
            ids = ids_by_word.take(chunk_words.values)
            yield chunk, Ragged(ids.values, ids.offsets[chunk_words.offsets])
            row_offset += chunk.num_rows
