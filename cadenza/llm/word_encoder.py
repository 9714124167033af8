"""Exact and fast byte-pair encoding of whole texts with the ``tokenizers`` library.

Byte-level tokenizers split a text into words and then merge the bytes of each. The library
never joins words across a single space that stands before a visible character. The encoder cuts
texts there, has the library encode each piece it hasn't met, and looks the others up.

No token of such a vocabulary reaches over a word's edge, apart from white space and
apostrophes. Pieces without these therefore need no split before their bytes are merged, which
saves most of the library's work. The encoder checks both for the tokenizer it is given, and
otherwise encodes whole texts the usual way.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: Pieces whose ids stay in memory; others are encoded again in each batch.
CACHED_PIECES = 200_000
PIECES_AT_ONCE = 50
_BLANK_AFTER_SPACE = re.compile(r" \s")
_PIECE_START = re.compile(r" (?=\S)")
_NEEDS_SPLIT = re.compile(r"^$|^\s|'|\s\s|\s$")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The process's encoder for a file, shared by the tasks that it runs."""
    return WordEncoder(tokenizer_file)


class WordEncoder:
    """Token ids of texts under a tokenizer file of the ``tokenizers`` library.

    The strings of special tokens in a text give those tokens, as in the library; none are added.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer, pre_tokenizers

        self.splitter = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.splitter.get_added_tokens_decoder().values()]
        vocabulary = self.splitter.get_vocab()
        #: Bytes of each token: a byte-level vocabulary spells each byte as one character.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings.get("pre_tokenizer") or {}
        self.merges = (settings.get("normalizer") is None and split.get("type") == "ByteLevel"
                       and split.get("use_regex", True) and not split.get("add_prefix_space")
                       and self._keeps_to_words(vocabulary))
        if self.merges:
            self.merger = Tokenizer.from_file(tokenizer_file)
            self.known: dict[str, bytes] = {}
            self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _keeps_to_words(self, vocabulary: dict[str, int]) -> bool:
        texts = self.splitter.decode_batch([[i] for t, i in vocabulary.items() if t not in self.special])
        return all(len(self.splitter.pre_tokenizer.pre_tokenize_str(t)) == 1
                   for t in texts if t.strip() and "\ufffd" not in t and not _NEEDS_SPLIT.search(t.removeprefix(" ")))

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that follow a space."""
        found: dict[str, bytes] = {}
        plain = [p for p in pieces if not _NEEDS_SPLIT.search(p)]
        for at in range(0, len(plain), PIECES_AT_ONCE):
            some = plain[at:at + PIECES_AT_ONCE]
            ids = np.array(self.merger.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = self.lengths[ids].cumsum().searchsorted(np.array([len(p.encode()) + 1 for p in some]).cumsum()) + 1
            data, start = ids.tobytes(), 0
            for piece, end in zip(some, (4 * ends).tolist()):
                found[piece], start = data[start:end], end
        rest = [p for p in pieces if p not in found]
        for piece, encoding in zip(rest, self.splitter.encode_batch_fast([" " + p for p in rest], add_special_tokens=False)):
            found[piece] = np.array(encoding.ids, np.uint32).tobytes()
        return found

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.splitter.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them for the whole text."""
        if not self.merges:
            return self._whole(texts)
        marked = [k for k, t in enumerate(texts) if any(s in t for s in self.special)]
        if marked:  # special tokens also change how the text beside them is split
            whole = dict(zip(marked, self._whole([texts[k] for k in marked])))
            rest = iter(self.encode([t for k, t in enumerate(texts) if k not in whole]))
            return [whole[k] if k in whole else next(rest) for k in range(len(texts))]
        cut = [_PIECE_START.split(t) if _BLANK_AFTER_SPACE.search(t) else t.split(" ") for t in texts]
        heads = self.splitter.encode_batch_fast([pieces[0] for pieces in cut], add_special_tokens=False)
        known = self.known
        learned = self._learn(list(set().union(*(pieces[1:] for pieces in cut)).difference(known)))
        known.update(learned)
        get = known.__getitem__
        ids = [np.frombuffer(np.array(head.ids, np.uint32).tobytes() + b"".join(map(get, pieces[1:])), np.uint32)
               for head, pieces in zip(heads, cut)]
        if len(known) > CACHED_PIECES:
            for piece in learned:
                del known[piece]
        return ids
