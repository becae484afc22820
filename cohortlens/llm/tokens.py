"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

No merge reaches across white space, so texts are cut there and each distinct
chunk is encoded once a worker.  A chunk in Latin letters is cut further into the
words that the vocabulary's own split pattern gives, which go straight to its
merge model; any other chunk goes through the library's whole pipeline.
The ids are those the library gives for the whole text; strings that spell a
control token are ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import islice
from struct import pack

#: What the vocabularies' patterns call white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and digits of Latin-1, and chunks without any other script.
LETTERS, LOWER, DIGITS, LATIN = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r"[ -~¡-ÿ]+"
SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
#: Chunks that merge on their own, and the words in a chunk, where white space belongs to the next word ...
SPACED = (rf"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]",
          rf"{SHORT}| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{LETTERS}{DIGITS} ]+| ")
#: ... and where it is dropped and letters become lower case.
DROPPED = rf"[^{SPACE}]+", rf"{SHORT}|[{LOWER}]+|[{DIGITS}]|[^{LOWER}{DIGITS}]+"
#: The vocabularies spell bytes as characters: printable ones as themselves, the others from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: How many chunks, and words, a worker remembers, and how many of the first and so most common ones it keeps when it has more.
HELD, KEPT = 340_000, 100_000
#: Longer ones aren't remembered.
LONGEST = 100


def _as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Ids(dict):
    """Ids of pieces of text as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self.find(piece)
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def trim(self) -> None:
        if len(self) > HELD:
            for late in list(islice(self, KEPT, None)):
                del self[late]


class TextEncoder:
    """Encodes texts, remembering the ids of chunks it has seen."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.lower = self.tokenizer.normalizer is not None
        chunk, word = DROPPED if self.lower else SPACED
        self.cut, self.cut_words = re.compile(chunk).findall, re.compile(word).findall
        self.latin = re.compile(LATIN).fullmatch
        self.words, self.chunks = _Ids(self._encode_word), _Ids(self._encode_chunk)

    def _encode_word(self, word: str) -> bytes:
        if not word.isascii() or " " in word:
            word = word.encode().decode("latin-1").translate(BYTES)
        return _as_bytes([t.id for t in self.merge(word)])

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isprintable() or self.latin(chunk):
            return b"".join(map(self.words.__getitem__, self.cut_words(chunk.lower() if self.lower else chunk)))
        return _as_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        ids = b"".join(map(self.chunks.__getitem__, self.cut(text)))
        self.chunks.trim()
        self.words.trim()
        return ids


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder a worker and file, kept from task to task."""
    return TextEncoder(tokenizer_file)


def encode_texts(texts: Iterable[str | None], tokenizer_file: str) -> Iterable[bytes]:
    """The ids of each text; null counts as empty."""
    encode = text_encoder(tokenizer_file).encode
    return (encode(text or "") for text in texts)
