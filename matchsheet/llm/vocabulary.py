"""Public tokenizer files as functions from text to ids, cached in each Python worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from unicodedata import is_normalized

WORDS_HELD = 600_000
# Byte-level vocabularies spell the bytes that have no printable Latin-1 character from U+0100 on.
UNPRINTABLE = {b: 289 + b - 127 for b in range(127, 161)} | {173: 323}
_loaded: dict[int, Callable[[str], bytes]] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def end_of_word_ids(model: str) -> Callable[[str], bytes]:
    """Encoder of a tokenizer (its JSON) that never joins text across white space.

    Gives the ids as little-endian unsigned 32-bit integers, without special tokens. As white space
    always splits and is dropped, each distinct run of other characters is encoded once and kept
    (up to WORDS_HELD of them, then the store starts anew); words of letters alone, the most common
    case, skip the tokenizer's normalizer and go to its merge model. Python also splits at U+001C to U+001F,
    which the tokenizer reads as characters; texts with one of them are encoded whole.
    """
    key = hash(model)
    if key in _loaded:
        return _loaded[key]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer_model = tokenizer.model
    known: dict[str, bytes] = {}
    tails: dict[str, bytes] = {"": b""}

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids_of(word: str) -> bytes:
        letters = word.rstrip(".,")
        if not letters.isalpha() or "\u0130" in letters or "\u03a3" in letters or not is_normalized("NFC", letters):
            return whole(word)
        tail = word[len(letters):]
        if tail not in tails:
            tails[tail] = whole(tail)
        lower = letters.lower()
        ids = known.get(lower)
        if ids is None:
            spelled = lower if lower.isascii() else lower.encode().decode("latin-1").translate(UNPRINTABLE)
            ids = known[lower] = array("I", [t.id for t in tokenizer_model.tokenize(spelled)]).tobytes()
        return ids + tails[tail]

    def encode(text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return whole(text)
        words = text.split()
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > WORDS_HELD:
                known.clear()
                new = list(set(words))
            known.update(zip(new, map(ids_of, new)))
        return b"".join(map(known.__getitem__, words))

    _loaded[key] = encode
    return encode
