"""Token ids of texts, by the tokenizers library.

A byte-level tokenizer splits a text before it merges, and always between a
visible character and a following space, and between a letter and a following
full stop or comma.  A text is therefore cut at its spaces, every distinct word
is encoded once, and the ids of the text are those of its words in order.  They
equal the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
WORD = re.compile(f"[{LETTERS}]+")
# Distinct words remembered per Python worker.
MEMORY = 1_500_000


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids of a byte-level BPE vocabulary.

    The name of a special token in a text is encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, memory: int = MEMORY):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {ord(c): split.pre_tokenize_str(c)[0][0] for c in " " + LETTERS}
        self.n_ids = self._tokenizer.get_vocab_size()
        self._bytes = [i.to_bytes(4, "little") for i in range(self.n_ids)]
        # Words after a space, with their ids; those not used while the newer half fills up are forgotten.
        self._known: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}
        self._half = memory // 2
        self._tails: dict[str, bytes] = {}
        self._newline = self._whole(["\n"])[0]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join(map(self._bytes.__getitem__, x.ids)) for x in found]

    def _letters_only(self, before: str, word: str) -> bytes | None:
        """The ids of `before` and a word of letters, full stops and commas after them; else None."""
        stem = word.rstrip(".,")
        if not WORD.fullmatch(stem):
            return None
        tail = word[len(stem):]
        if tail not in self._tails:
            self._tails[tail] = self._whole([tail])[0]
        ids = self._known.get(stem) if before else None
        if ids is None:
            ids = b"".join([self._bytes[t.id] for t in self._model.tokenize((before + stem).translate(self._letters))])
        return ids + self._tails[tail]

    def _after_space(self, word: str) -> bytes | None:
        """The ids of a space and `word`; None if they depend on what follows."""
        if word in self._older:
            return self._older[word]
        if ids := self._letters_only(" ", word):
            return ids
        if not word or word[-1].isspace():
            return None
        line, found, start = word.partition("\n")
        if found and line and not line[-1].isspace() and (ids := self._letters_only("", start)):
            return self._after_space(line) + self._newline + ids
        return self._whole([" " + word])[0]

    def encode(self, text: str | None, end_id: int | None = END_ID) -> bytes:
        """The ids of one text, null counting as empty, followed by `end_id` unless that is None."""
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        first, *words = (text or "").split(" ")
        if len(self._known) > self._half:
            self._known, self._older = {}, self._known
        known = self._known
        for word in set(words).difference(known):
            known[word] = self._after_space(word)
        ids = [known[w] for w in words]
        if None in ids or (words and (not first or first[-1].isspace())):
            return self._whole([text])[0] + end
        return self._whole([first])[0] + b"".join(ids) + end


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TokenEncoder:
    """The encoder of this process, so that tasks after the first find its words remembered."""
    return TokenEncoder(tokenizer_json)


def vocabulary_size(tokenizer_file: str) -> int:
    """The number of ids of a tokenizer file."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).get_vocab_size()
