"""Fast tokenising of whole texts inside Spark tasks.

Tokenizers that split at white space give a word the same ids wherever it
stands, so each distinct word is encoded once per worker and the ids of a text are
looked up by word.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Texts are handled in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 4 << 20
#: Distinct words, and distinct parts of words, whose ids a worker keeps; its memory starts afresh beyond it.
REMEMBERED = 400_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in each piece take about SLICE_BYTES, one row at least.

    After each batch the worker gives memory it no longer uses back, since it lives on after its task.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, NULL as empty: where each text's words start, a code per word, the distinct words.

    The blank-separated pieces may include the empty string, before a leading
    blank or after a trailing one.
    """
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = pieces.flatten().dictionary_encode()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs [start, start + length), one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


#: The splitting rule of lower-casing word BPE files. Each match is encoded on its own.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _encodes_parts(definition: dict) -> bool:
    """Whether a tokenizers file composes and lowers characters, then encodes each match of _PARTS by its bytes."""
    steps = (definition.get("normalizer") or {}).get("normalizers", [])
    splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return False
    split, to_bytes = splits
    kept = split["pattern"].get("Regex") == _PARTS and split["behavior"] == "Removed" and split["invert"]
    return kept and not to_bytes["use_regex"] and not to_bytes["add_prefix_space"]


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as they are and number the others from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


_BYTES = _byte_characters()


class WordTokenizer:
    """Encodes texts with a tokenizers file whose splitting rule never joins words across white space."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            self._by_parts = _encodes_parts(json.load(file))
        self._ids: dict[str, bytes] = {}
        self._part_ids: dict[str, bytes] = {}

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _part(self, part: str) -> bytes:
        ids = self._part_ids.get(part)
        if ids is None:
            spelled = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(_BYTES)
            ids = array("I", [t.id for t in self._tokenizer.model.tokenize(spelled)]).tobytes()
            if len(self._part_ids) >= REMEMBERED:
                self._part_ids.clear()
            self._part_ids[part] = ids
        return ids

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of distinct words. Words that may hold special tokens, or whose case or form depends on context, are encoded whole."""
        whole, part, split = [], self._part, regex.compile(_PARTS).findall
        for word in words:
            low = word.lower()
            if not self._by_parts or "<|" in word:
                whole.append(word)
            elif word.isascii() or is_normalized("NFC", word) and "\u0130" not in word and "\u03a3" not in word:
                yield word, part(low) if low.isalpha() else b"".join(map(part, split(low)))
            else:
                whole.append(word)
        for start in range(0, len(whole), 10_000):
            some = whole[start : start + 10_000]
            yield from zip(some, self._encode_whole(some))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start (with the end of the last), and all ids in order."""
        word_starts, codes, distinct = split_words(texts)
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        if len(self._ids) + len(words) > REMEMBERED:
            self._ids.clear()
        known = self._ids
        known.update(self._encode_words([w for w in words if w not in known]))
        spelled = [known[w] for w in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled)) // 4
        vocabulary = np.frombuffer(b"".join(spelled), "<u4")
        per_word = lengths[codes]
        ids = vocabulary[gather((np.cumsum(lengths) - lengths)[codes], per_word)]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        return ends[word_starts], ids


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer per worker process and file, with the words it has seen."""
    return WordTokenizer(tokenizer_file)


def with_end(starts: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    ended = np.insert(ids, starts[1:], end_id).astype("<u4")
    return starts + np.arange(len(starts)), ended
