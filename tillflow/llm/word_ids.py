"""Token ids of whole texts, with each distinct word encoded once per worker process.

For vocabularies whose tokenizer drops white space and never joins what it separates:
there the ids of a text are the ids of its words in a row.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from struct import pack

import regex
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
# Words, and pieces of words, kept by one encoder, some 150 MB in all; longer ones than MEMO_BYTES
# are encoded each time.
MEMO_WORDS = 300_000
MEMO_BYTES = 64

# Composed Latin letters and visible ASCII: no normalisation changes them but lower case.
_LATIN = regex.compile(r"[!-~À-ɏ]+")
# Byte-level vocabularies write a byte as the Latin-1 letter of the same code, and the
# bytes that have no visible one as the letters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def read_vocabulary(path: str | None = None) -> str:
    """The JSON of a vocabulary file; by default the one in the folder TOKENIZER_DIR.
    Read once where the job is planned, then sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _lower_case_pattern(vocabulary: str) -> str | None:
    """The split pattern of a tokenizer that composes and lower-cases letters, splits by a
    pattern and works on bytes; None for any other tokenizer."""
    spec = json.loads(vocabulary)
    normal = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in split] == ["Split", "ByteLevel"]:
        return split[0]["pattern"].get("Regex")
    return None


class WordIds:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers.

    A new word of Latin letters and ASCII signs is put together from its pieces in lower
    case, so a word costs little more when it comes again with a comma or a capital. New
    pieces go straight to the tokenizer's model, which takes a third of the time of its
    whole pipeline; any other word goes through the pipeline.
    """

    def __init__(self, vocabulary: str):
        self._memo: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}  # the memo before the last change; words still in use are taken over
        self._pieces: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        pattern = _lower_case_pattern(vocabulary)
        self._split = regex.compile(pattern).findall if pattern else None
        self._added = tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())

    def _piece(self, piece: str) -> bytes:
        packed = self._pieces.get(piece)
        if packed is None:
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self._model.tokenize(letters)]
            packed = pack(f"<{len(ids)}I", *ids)
            if len(piece) <= MEMO_BYTES:
                if len(self._pieces) >= MEMO_WORDS:
                    self._pieces = {}
                self._pieces[piece] = packed
        return packed

    def _encoded(self, word: str) -> bytes:
        if self._split and _LATIN.fullmatch(word) and not ("<" in word and any(a in word for a in self._added)):
            word = word.lower()
            return self._piece(word) if word.isalpha() else b"".join(map(self._piece, self._split(word)))
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _packed(self, word: bytes) -> bytes:
        packed = self._memo.get(word)
        if packed is None:
            packed = self._older.get(word) or self._encoded(word.decode("utf-8", "replace"))
            if len(word) <= MEMO_BYTES:
                if len(self._memo) >= MEMO_WORDS:
                    self._older, self._memo = self._memo, {}
                self._memo[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        found = list(map(self._memo.get, words))
        if None in found:
            for i in [i for i, packed in enumerate(found) if packed is None]:
                found[i] = self._packed(words[i])
        return b"".join(found)


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> WordIds:
    """The encoder of this process, so that a worker's later tasks know the words of its earlier ones."""
    return WordIds(vocabulary)
