"""Token ids of whole texts, encoding each distinct word once.

The vocabulary's pre-tokeniser never joins characters across white space, so
a text's ids are those of its white-space separated words in order.  Words are
far fewer than their occurrences; plain Latin words take a short way into the
model, all others go through the tokenizer as they stand.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.slices import ascii_lower

#: Letters whose lower case and normal form are one character.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Marks that end a word are a piece of their own to the pre-tokeniser.
_MARKED = r"^(.*[\pL\pN])([!-/:-@\[-`{-~]+)$"
#: Words kept between batches; beyond it the store starts anew, so memory is bounded.
STORED_WORDS = 700_000


class _Words(dict):
    """Numbers of the words met so far; a new word is encoded and its ids stored."""

    def __init__(self, tokenizer, mapped: dict[int, str]):
        self._tokenizer, self._model, self._mapped = tokenizer, tokenizer.model, mapped
        self.ids, self.ends = array("I"), array("Q", [0])

    def __missing__(self, word: str) -> int:
        if _PLAIN.fullmatch(word):
            self.ids.extend([t.id for t in self._model.tokenize(word.lower().translate(self._mapped))])
        else:
            self.ids.extend(self._tokenizer.encode(word, add_special_tokens=False).ids)
        number = self[word] = len(self)
        self.ends.append(len(self.ids))
        return number


class TokenIds:
    """Encodes batches of texts with one tokenizer file (no special tokens are added)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        to_model = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._mapped = {c: to_model.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._words = _Words(self._tokenizer, self._mapped)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32), and where each text's ids start and the last end."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        special = pc.any(pc.match_substring(texts, "<|")).as_py()  # special tokens count in their own case, as they stand
        if not special:
            texts = ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        if len(self._words) > STORED_WORDS:
            self._words = _Words(self._tokenizer, self._mapped)
        distinct = words.flatten().dictionary_encode()
        bare = pc.replace_substring_regex(distinct.dictionary, _MARKED, r"\1") if not special else distinct.dictionary
        marks = pc.if_else(pc.equal(bare, distinct.dictionary), "", pc.replace_substring_regex(distinct.dictionary, _MARKED, r"\2"))
        known = np.stack([self._numbers(bare), self._numbers(marks)], axis=1)
        flat, stored = np.array(self._words.ids, np.uint32), np.array(self._words.ends, np.int64)
        which = known[distinct.indices.to_numpy()].ravel()
        counts = stored[which + 1] - stored[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        take = np.repeat(stored[which] - ends[:-1], counts)
        take += np.arange(int(ends[-1]))
        bounds = np.asarray(words.offsets)
        return flat[take], ends[2 * (bounds - bounds[0])]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        distinct = words.dictionary_encode()
        known = np.fromiter(map(self._words.__getitem__, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        return known[distinct.indices.to_numpy()]
