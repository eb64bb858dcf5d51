"""Token ids of whole texts, tokenizing each distinct word once.

For tokenizers that ignore case and drop white space, the ids of a text are those of its
words one after another, and punctuation after a letter is a word of its own. Words repeat, so each
Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# Words kept per worker before it starts afresh: about 150 MB.
MAX_KNOWN_WORDS = 1_000_000
# Punctuation between a letter and white space.
_MARK = re.compile(rb"[.,;:!?](?<=[a-z].)(?=[ \n])")


class WordTokenizer:
    """Token ids as little-endian unsigned 32-bit integers, by word."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, without special tokens around them."""
        split = [_MARK.sub(rb" \g<0>", t.lower()).split() for t in texts]
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), 10_000):
            some = new[at: at + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, found))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a ``tokenizers`` file whose model ignores case and drops white space."""
    return WordTokenizer(path)
