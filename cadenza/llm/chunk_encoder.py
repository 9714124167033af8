"""Token ids of whole texts under tokenizers that drop white space, one distinct word at a time.

Such a tokenizer never joins characters across white space, so a text's ids are those of its chunks
between blanks, one after the other. Chunks are looked up, and new ones encoded once.

Most of the library's time goes to normalising and splitting. For chunks of Latin letters, digits and signs, lower
case is all that normalising does, so the encoder lowers and splits them itself and has the library merge only the
bytes of pieces that it hasn't met, many at a time. The last token of a piece is marked in the vocabulary, which
tells them apart. Other chunks, and files with other settings, take the library's own way.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Chunks and pieces whose ids stay in memory; others are encoded again in each batch.
KEPT = 200_000
PIECES_AT_ONCE = 50
_NOT_LATIN = "[^!-~¡-ɏ]"
_NORMAL_FORM = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The process's encoder for a file, shared by the tasks that it runs."""
    return ChunkEncoder(tokenizer_file)


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, np.uint32).tobytes()


class ChunkEncoder:
    """Encodes columns of texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.library = Tokenizer.from_file(tokenizer_file)
        ids = self._plain([" \t\n\x0b\x0c\r", "a b\nc", "a", "b", "c"])
        self.drops_blanks = not ids[0] and ids[1] == b"".join(ids[2:])
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        split = (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        ending = settings["model"].get("end_of_word_suffix")
        self.merges = bool((settings.get("normalizer") or {}).get("normalizers") == _NORMAL_FORM and ending
                           and [s.get("type") for s in split] == ["Split", "ByteLevel"] and not split[1]["use_regex"]
                           and split[0]["behavior"] == "Removed" and split[0]["invert"] and "Regex" in split[0]["pattern"])
        if self.merges:
            self.split = regex.compile(split[0]["pattern"]["Regex"]).findall
            special = [re.escape(t["content"]) for t in settings["added_tokens"]]
            self.unusual = re.compile("|".join([_NOT_LATIN, *special])).search
            self.merger = Tokenizer.from_file(tokenizer_file)
            self.merger.normalizer = normalizers.Sequence([])
            self.merger.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.library.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for t, i in vocabulary.items() if t.endswith(ending)]] = True

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [_bytes(e.ids) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that the tokenizer takes as one word each."""
        lines = [" ".join(pieces[k:k + PIECES_AT_ONCE]) for k in range(0, len(pieces), PIECES_AT_ONCE)]
        found = [e.ids for e in self.merger.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.array([i for line in found for i in line], np.uint32)
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        if not self.merges:
            return dict(zip(chunks, self._plain(chunks)))
        unusual = [c for c in chunks if self.unusual(c)]
        found = dict(zip(unusual, self._plain(unusual)))
        parts = {c: [low] if (low := c.lower()).isalpha() else self.split(low) for c in chunks if c not in found}
        new = list({p for some in parts.values() for p in some if p not in self.pieces})
        ids = dict(zip(new, self._merged(new)))
        if len(self.pieces) < KEPT:
            self.pieces.update(ids)
        for chunk, some in parts.items():
            found[chunk] = b"".join([ids.get(p) or self.pieces[p] for p in some])
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.drops_blanks:
            found = self._plain(texts.to_pylist())
            return np.frombuffer(b"".join(found), np.uint32), np.array([len(i) // 4 for i in found], np.int64)
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        chunks, number = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = self._learn([c for c in chunks if c not in self.chunks])
        ids = [self.chunks.get(c) if c not in new else new[c] for c in chunks]
        if len(self.chunks) < KEPT:
            self.chunks.update(new)
        sizes = np.array([len(i) for i in ids], np.int64) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        count = sizes[number]
        first = (np.cumsum(sizes) - sizes)[number] - (np.cumsum(count) - count)
        place = np.repeat(first, count) + np.arange(count.sum())
        totals = np.bincount(pc.list_parent_indices(split).to_numpy(), weights=count, minlength=len(texts))
        return flat[place], totals.astype(np.int64)
