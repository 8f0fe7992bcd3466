"""Token ids of whole texts, with the ids of frequent words kept in memory.

The word-level vocabulary drops white space and never joins characters across
it, so a text's ids are the ids of its words in a row.  Each word is encoded
once and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words whose ids a Python worker keeps; it encodes further ones whenever they come.
MOST_WORDS = 600_000

END_ID = 1
ID = np.dtype("<u4")
END = np.array([END_ID], ID).tobytes()
# Letters, then marks other than the apostrophe: the letters are one run, and so are the marks.
PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")
# The vocabulary spells letters beyond a-z as one character for each of their bytes. With an entry for every
# character of plain words, none has to be looked up in vain.
SPELLING = [ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] if c >= "\xc0" else c for c in map(chr, range(256))]


class WordIds(dict[bytes, bytes]):
    """The little-endian unsigned 32-bit ids of words, each encoded when it is first asked for."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = PLAIN.fullmatch(word)
        if not plain:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        elif plain[2]:
            # Most letters were met before with other marks or none.
            ids = self[plain[1]] + self[plain[2]]
        else:
            # There is nothing to split, and only case to normalize.
            letters = word.decode()
            if not letters.isascii():
                letters = letters.lower().translate(SPELLING)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        if len(self) < MOST_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        raw = (text or "").encode()
        # The vocabulary is lower-case; only the names of special tokens, as in <|name|>, keep their case.
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this Python worker, with the words it has met so far."""
    return WordIds(path)


def encoded(path: str, texts: Iterable[str | None]) -> Iterator[bytes]:
    """The ids of each text followed by the end id."""
    encoder = word_ids(path)
    return (encoder.encode(text) + END for text in texts)
