"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import os
import re
import string
import struct
import sys
from array import array
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer

END_ID = 0
END = struct.pack("<I", END_ID)

# A word with all white space before it, or white space at the end of a text.
# Tokenizers do not count the separators 1C to 1F as white space.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# Marks that are never in one token with a letter before them, as an apostrophe may be.
MARKS = string.punctuation.replace("'", "")
# Byte-level models see printable bytes as themselves and the others as the
# characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTES = {b: 256 + n for n, b in enumerate(_HIDDEN)}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read where the job is started; it travels
    with the tasks, so the file need not exist on other machines."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed(ids: list[int]) -> bytes:
    """Ids as four bytes each, lowest first."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordEncoder(dict):
    """Encodes texts with a byte-level tokenizer that never joins a character and
    white space after it, nor a letter and a mark after it, into one token.

    A text is the sequence of its words, each with the white space before it.
    Ids of words after a single blank or line end are kept for the next time the
    word comes up.  Ids are returned as bytes, four for each id, lowest first.
    """

    def __init__(self, definition: str, most_words: int = 1_500_000, longest_word: int = 64):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        # Marks such as the end of a text are tokens of their own wherever they stand.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.most_words, self.longest_word = most_words, longest_word
        # What the model sees of a blank before a word, and whether it sees capitals.
        self.blank = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.folds_case = self.whole("A") == self.whole("a")
        self.marks = lru_cache(10_000)(self.whole)

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a blank and letters, which the model takes as they are."""
        seen = word if word.isascii() else word.encode().decode("latin-1").translate(BYTES)
        return packed([token.id for token in self.model.tokenize(self.blank + seen)])

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if len(word) > self.longest_word:
            return self.whole(word if word[:1] == "\n" else " " + word)
        if stem != word and stem[-1:].lower().isalpha():
            ids = self[stem] + self.marks(word[len(stem) :])
        elif word.isalpha() and (word.isascii() or (word.islower() and is_normalized("NFC", word))):
            ids = self._letters(word.lower() if self.folds_case else word)
        else:
            ids = self.whole(word if word[:1] == "\n" else " " + word)
        if len(self) >= self.most_words:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if any(mark in text for mark in self.special):
            return self.whole(text)
        if " ".join(text.split()) != text.replace("\n", " "):
            words = WORD.findall(text)
            return b"".join(self[w[1:]] if w[0] == " " and not w[1:2].isspace() and w != " " else self.whole(w) for w in words)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(definition: str, most_words: int = 1_500_000) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept from task to task with up to
    ``most_words`` words, about 200 bytes each."""
    return WordEncoder(definition, most_words)
