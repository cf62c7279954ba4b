"""Fast encoding with tokenizers that treat each word on its own."""

from __future__ import annotations

import os
import string

import numpy as np

from roastery.llm.text import LOWER_ASCII

MARKS = string.punctuation.replace("'", "")
LONGEST_KEPT = 64  # bytes of a word that is worth remembering


class WordEncoder(dict):
    """Encodes whole texts word by word, remembering the words it has met.

    It suits tokenizers that lower-case their input, drop white space, and
    split letters from punctuation, so that a text's ids are those of its
    words put together.  Words of letters go straight to the vocabulary
    model; all others take the tokenizer's full path.
    """

    def __init__(self, path: str, words_kept: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")
        self.words_kept = words_kept
        latin = [chr(c) for c in range(ord("a"), 0x250) if chr(c).isalpha() and chr(c).islower()]
        self.pieces = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in latin}

    def ids(self, text: str) -> bytes:
        """The text's ids as unsigned numbers of ``self.dtype``."""
        data = text.encode()
        if b"<|" not in data:  # special tokens are matched before lower-casing
            data = data.translate(LOWER_ASCII)
        if len(self) > self.words_kept:
            self.clear()
        return b"".join(map(self.__getitem__, data.split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(MARKS)
        if letters and all(ord(c) in self.pieces for c in letters):
            if len(letters) < len(text):
                found = self[letters.encode()] + self[text[len(letters) :].encode()]
            else:
                found = self.packed([t.id for t in self.tokenizer.model.tokenize(text.translate(self.pieces))])
        else:
            found = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()
