"""Token ids of texts from a tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered by a worker, and the longest of them in bytes.
WORDS_KEPT, LONGEST_KEPT = 400_000, 64


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file, read where the job starts and sent to its tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordTokens(dict):
    """Ids of each word, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join across it, a text's ids are those of its words in a row.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(model)

    def of(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text."""
        split = [text.split() for text in texts]
        found = [list(map(self.get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None}
        self._encode(list(new))
        ids = [b"".join(map(self.__getitem__, words) if None in known else known) for words, known in zip(split, found)]
        full = len(self) > WORDS_KEPT  # words met early are the frequent ones, so those stay
        for word in new:
            if full or len(word) > LONGEST_KEPT:
                del self[word]
        return ids

    def _encode(self, words: list[bytes]) -> None:
        """Encode many words in one call; each token's place in the joined text tells the word it is of."""
        for first in range(0, len(words), 5000):
            part = words[first : first + 5000]
            texts = [word.decode("utf-8", "replace") for word in part]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
            cuts = (4 * np.searchsorted(places, starts)).tolist()
            data = np.array(found.ids, "<u4").tobytes()
            for word, begin, end in zip(part, cuts, cuts[1:]):
                self[word] = data[begin:end]


@lru_cache(maxsize=1)
def word_tokens(model: bytes) -> WordTokens:
    """The worker's encoder for a tokenizer file; kept from task to task."""
    return WordTokens(model)
