"""Token ids of whole texts from a ``tokenizers`` file, cached by word.

The vocabulary file drops white space and never joins characters across a
space or a line break, so the ids of a text are the ids of its
space-separated words in order. Running text repeats most of its words; each
distinct word goes through the library once per worker while it stays cached.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from chartlens.llm.halves import LEAF_CHARS, encode_halves

#: File name of the vocabulary in the tokenizer folder.
VOCABULARY = "word_bpe_49k.json"

#: Words of composed Latin letters with marks after them. Their normal form is
#: lower case and they split between letters and marks, so the merge model
#: can take both parts directly.
PLAIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)([.,;:!?]*)")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of ``path`` without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts word by word.

    ``max_words`` bounds the cached words: a cache that has outgrown it is
    dropped before the next batch, which costs time and never changes ids.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        self.tokenizer = load_tokenizer(path)
        self.max_words = max_words
        self.ids: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self.byte_symbols = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in letters})

    def _part(self, part: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.byte_symbols))
        ids = self.parts[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def _learn(self, words: Iterable[str]) -> None:
        known, others = self.parts.get, []
        for word in words:
            if word not in self.ids:
                if len(word) > LEAF_CHARS:
                    ids = encode_halves(self.tokenizer, word)
                    self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)
                elif plain := PLAIN_WORD.fullmatch(word):
                    letters, marks = plain[1].lower(), plain[2]
                    ids = known(letters)
                    ids = self._part(letters) if ids is None else ids
                    if marks:
                        after = known(marks)
                        ids += self._part(marks) if after is None else after
                    self.ids[word] = ids
                else:
                    others.append(word)
        for start in range(0, len(others), 20_000):
            part = others[start : start + 20_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.ids.update(zip(part, (struct.pack(f"<{len(e.ids)}I", *e.ids) for e in encoded), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one bound more than texts).

        Ids are unsigned 32-bit little-endian integers; null and empty texts have none.
        """
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        if len(self.ids) > self.max_words:
            self.ids = {}
        if len(self.parts) > self.max_words:
            self.parts = {"": b""}
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        known = [self.ids[w] for w in distinct]
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        table = np.frombuffer(b"".join(known), dtype="<u4")
        at = words.indices.to_numpy(zero_copy_only=False)
        word_bounds = np.concatenate([[0], np.cumsum(sizes[at])])
        shift = (np.cumsum(sizes) - sizes)[at] - word_bounds[:-1]
        ids = table[np.repeat(shift, sizes[at]) + np.arange(word_bounds[-1])]
        text_bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return ids, word_bounds[text_bounds]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``; one per Python worker, kept between tasks."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
