"""Whole texts to token ids, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

#: Words kept per worker, about 150 bytes each; a fuller table is emptied, never searched less.
MEMO_WORDS = 1_000_000
RUN = re.compile(r"\s\s")
LONE = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Marks that may follow a word; both vocabularies start anew at the first of them.
MARKS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"
#: Letters below this one are lower-cased alike by Python and the library, and never composed.
LATIN_END = "\u0130"
#: Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordIds(dict):
    """Word to its ids as little-endian unsigned 32-bit bytes; new words are encoded on sight."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.lowers = self.by_library(" A") == self.by_library(" a")
        self.keeps_space = self.by_library(" a") != self.by_library("a")
        probes = (" Word", "word", " Élan", "übergroß")
        self.plain = all(self.by_model(w) == self.by_library(w) for w in probes)

    def by_library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def by_model(self, word: str) -> bytes:
        """The ids of one word of Latin letters, without the steps that would leave it as it is."""
        word = word.lower() if self.lowers else word
        word = word if self.keeps_space else word.lstrip()
        if word.isascii():
            signs = word.replace(" ", "Ġ")
        else:
            signs = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(signs)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        bare = letters[1:] if letters[:1] in (" ", "\n") else letters
        if not self.plain or not bare.isalpha() or max(bare) >= LATIN_END:
            ids = self.by_library(word) if word else b""
        elif letters[0] == "\n":
            ids = self["\n"] + self[word[1:]]
        elif len(letters) < len(word):
            ids = self[letters] + self[word[len(letters):]]
        else:
            ids = self.by_model(word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, the same as one call of the tokenizer on all of it gives.

        Both vocabularies in use start a new word at a single space or line break between
        visible characters, so the parts can be encoded apart. Longer runs of white space stay
        whole.
        """
        if not text:
            return b""
        if len(self) > MEMO_WORDS:
            self.clear()
        if "\0" in text or RUN.search(text):
            return b"".join(map(self.__getitem__, LONE.split(text)))
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")))


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """The worker's table for a tokenizer file, kept between tasks."""
    return WordIds(tokenizer_file)
