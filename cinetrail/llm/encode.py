"""Fast exact token ids: the tokenizer runs once per distinct word, not per occurrence.

Both supported tokenizer kinds start a new token wherever white space follows a
word, so a text's ids are the ids of its words in a row, each with the white space
before it. Texts with other white space than ASCII may not split so and are
encoded whole.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array

import numpy as np

from cinetrail.llm.common import ASCII_SPACE

ID_BYTES = 4

MARKS = ".,;:!?&$#%*"

# Neither stands inside a word: a line feed, or a control character between spaces.
SEPARATORS = ("\n", " \x01")
JOINED = 256  # words encoded as one text
_UNSAFE = re.compile(r"[\x01\n]|\s$")

_WORDS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def split_words(text: str) -> list[str] | None:
    """The words of a text, each with the white space before it; a single space is left out.

    None where the text has white space beyond ASCII.
    """
    solid = len("".join(text.split()))  # split() takes every kind of white space
    # Line feeds in a row can share a token, so they must not be parted.
    if (solid == len(text) - text.count(" ") - text.count("\n")
            and "  " not in text and " \n" not in text and "\n\n" not in text):
        return text.replace("\n", " \n").split(" ")
    if solid != len(text) - sum(map(text.count, ASCII_SPACE)):
        return None
    return _WORDS.findall(text)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_file: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True  # a control string in a text is ordinary text
        self._most_words = most_words
        # A separator that is a token of its own between words lets many words be encoded as one text.
        self._separator = next(((s, ids[0]) for s in SEPARATORS if len(ids := self._ids([s])[0]) == 1), None)
        self._known: dict[str, bytes] = {}
        self._stops: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [split_words(text) for text in texts]
        # The first word has no space before it, so it is not looked up.
        heads = self._whole([text if split is None else split.pop(0) if split else ""
                             for text, split in zip(texts, words)])
        words = [split or () for split in words]
        new = set().union(*words).difference(self._known)
        if len(self._known) + len(new) > self._most_words:
            # Frequent words come early, so the oldest are the ones worth keeping.
            self._known = dict(itertools.islice(self._known.items(), self._most_words // 2))
            new = set().union(*words).difference(self._known)
        self._learn(new)
        known = self._known.__getitem__
        return [head + b"".join(map(known, split)) for head, split in zip(heads, words)]

    def _learn(self, new: set[str]) -> None:
        """Add words; one that ends in marks is its stem and these, which never share a token."""
        stems = {word: stem for word in new
                 if (stem := word.rstrip(MARKS)) != word and stem and stem[-1].lower().isalnum()}
        plain = list(((new - stems.keys()) | set(stems.values())).difference(self._known))
        self._known.update(zip(plain, self._words([w if w[:1] and w[0] in ASCII_SPACE else " " + w for w in plain])))
        stops = list({word[len(stem):] for word, stem in stems.items()}.difference(self._stops))
        self._stops.update(zip(stops, self._whole(stops)))
        self._known.update({word: self._known[stem] + self._stops[word[len(stem):]] for word, stem in stems.items()})

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, which starts with white space."""
        if self._separator is None or len(words) < JOINED:
            return self._whole(words)
        text, number = self._separator
        plain = [i for i, word in enumerate(words) if not _UNSAFE.search(word)]
        parts = [plain[i:i + JOINED] for i in range(0, len(plain), JOINED)]
        done: list[bytes | None] = [None] * len(words)
        for part, ids in zip(parts, self._ids([text.join(map(words.__getitem__, part)) for part in parts])):
            ids = np.array(ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == number), len(ids))
            if len(ends) != len(part):
                raise ValueError("the tokenizer doesn't keep words apart")
            data, start = ids.tobytes(), 0
            for place, end in zip(part, (ends * ID_BYTES).tolist()):
                done[place] = data[start:end]
                start = end + ID_BYTES
        rest = [i for i, ids in enumerate(done) if ids is None]
        for place, ids in zip(rest, self._whole(list(map(words.__getitem__, rest)))):
            done[place] = ids
        return done

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self._ids(texts)]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    return TextEncoder(tokenizer_file)
