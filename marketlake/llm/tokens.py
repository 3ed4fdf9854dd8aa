"""Token ids of texts, computed with the ``tokenizers`` library inside tasks."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

#: Pieces of text that byte-level BPE encodes one by one. The first four are
#: pre-tokens plain to see: runs of Latin letters, of digits or of ASCII marks
#: (no apostrophe, which starts contractions), each with the space before it,
#: and line ends. A run counts only where the next character cannot belong to
#: it. Whatever else comes reaches up to a space between two words.
_PIECE = re.compile(
    r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]++(?![^\x00-\x7F])"
    r"| ?[0-9]++(?![^\x00-\x7F])"
    r"| ?[!-&(-/:-@\[-`{-~]++(?!['\x7F]|[^\x00-\x7F])"
    r"|\n(?= ?\S)|\n+(?=\n\S)"
    r"|(?=.|\n)\s*+\S*+(?:(?! \S)\s++\S*+)*+")
_PLAIN = re.compile(r" ?(?:[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)|\n+")


class _Memory(dict):
    """Results of ``make`` by argument.

    It is emptied at ``most`` entries and keeps none for arguments of over 64
    characters, which bounds its size.
    """

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str):
        if len(key) > 64:
            return self.make(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class WordTokens:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    Words repeat, so each worker encodes a piece of text once and then looks it
    up. Plain pieces go straight to the vocabulary's merge model, others through
    the whole tokenizer. Tokens added to the vocabulary, such as an end mark,
    are cut out of a text first, since they have an id of their own wherever
    they stand.
    """

    def __init__(self, tokenizer, most: int = 500_000):
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(f"({'|'.join(map(re.escape, added)) or '(?!)'})")
        self.visible = _Memory(lambda c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0], 1 << 16)
        self.pieces = _Memory(self._piece, most)

    def _piece(self, piece: str) -> bytes:
        if self.added.fullmatch(piece) or not _PLAIN.fullmatch(piece):
            return self.encode(piece)
        return array("I", [t.id for t in self.merge("".join(map(self.visible.__getitem__, piece)))]).tobytes()

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def text_ids(self, text: str) -> bytes:
        """Exactly the ids of encoding the whole text at once."""
        between = self.added.split(text)
        if len(between) == 1:
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
        return b"".join(self.pieces[part] if i % 2 else b"".join(map(self.pieces.__getitem__, _PIECE.findall(part)))
                        for i, part in enumerate(between))


@cache
def word_tokens(path: str) -> WordTokens:
    """The worker's encoder for a tokenizer file whose tokens start at spaces (byte-level BPE)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_file(path))
