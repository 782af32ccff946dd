"""Token ids and token counts of whole texts, exactly as the tokenizer's own library gives them.

Very long texts are encoded in overlapping chunks with offsets, and neighbouring chunks are joined
at a place that no token can cross, where both encodings agree on the tokens before and after it.
The overlap reaches back to the last such place, and is widened if the encodings don't agree. A
chunk is as long as its overlap at least, so a text without such places takes linear time too.

Most of the other texts' words recur. Where the tokenizer never joins text across the start of
white space, a word with the white space before it always has the same ids, so each distinct one
is encoded once by a worker and remembered. New words are encoded many at a time as one running text,
whose tokens' lengths in bytes tell where each word ends.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 65_536   # texts up to this length are encoded whole
OVERLAP_CHARS = 512    # first overlap of two chunks
AGREE = 4              # tokens that both encodings share on either side of a joint
REMEMBERED = 250_000   # words in each of two generations of the memory
LONG_WORD = 64         # longer words, such as whole lines of Chinese, are not remembered
BATCH_CHARS = 2 << 20  # text whose words are looked up at once
TOGETHER = 1_000       # new words encoded as one text

WORD = re.compile(r"\s*\S+|\s+")
# White space other than blank, tab and line breaks: libraries differ on which of it they know.
RARE_SPACE = re.compile(r"[^\S \t\n\r]")


class TokenizerFile:
    """A tokenizer from a ``.json`` file (tokenizers) or a ``.model`` file (sentencepiece)."""

    def __init__(self, path: str):
        self.words: dict[str, bytes] | None = None
        self.older: dict[str, bytes] = {}
        if path.endswith(".model"):
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            names = (self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size()))
            self.together = {a + b for name in names for a, b in zip(name, name[1:])}
            self.library = None
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if _splits_before_space(config):
            self.words = {}
            # Tokens of this kind have a character for each byte, but added ones are plain text.
            sizes = {i: len(token) for token, i in self.library.get_vocab().items()}
            sizes |= {t["id"]: len(t["content"].encode()) for t in config.get("added_tokens", [])}
            self.sizes = np.zeros(max(sizes) + 1, np.int64)
            self.sizes[list(sizes)] = list(sizes.values())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        plain, split = [], []
        for i, text in enumerate(texts):
            if len(text) > CHUNK_CHARS:
                out[i] = self.encode_long(text)
            elif self.words is None or RARE_SPACE.search(text):
                plain.append(i)
            else:
                split.append((i, split_words(text)))
        for i, ids in zip(plain, self._library_ids([texts[i] for i in plain]), strict=True):
            out[i] = ids
        if split:
            distinct = set().union(*(words for _, words in split))
            self._learn(distinct)
            known = self.words.__getitem__
            for i, words in split:
                out[i] = b"".join(map(known, words))
            for word in distinct:
                if len(word) > LONG_WORD:
                    del self.words[word]
        return out

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        if self.library is None:
            found = self.pieces.encode(texts, num_threads=1)
        else:
            found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return [np.array(ids, "<u4").tobytes() for ids in found]

    def _learn(self, words: set[str]) -> None:
        """Encode the words not known yet; the least recent half of a full memory goes."""
        if len(self.words) > REMEMBERED:
            self.older, self.words = self.words, {}
        new = list(words - self.words.keys())
        recalled = {w: ids for w in new if (ids := self.older.get(w)) is not None}
        self.words |= recalled
        spaced, other = [], []
        for w in new:
            if w not in recalled:
                (spaced if w[:1].isspace() and not w[-1].isspace() else other).append(w)
        self.words.update(zip(other, self._library_ids(other), strict=True))
        groups = [spaced[i:i + TOGETHER] for i in range(0, len(spaced), TOGETHER)]
        for group, ids in zip(groups, self._library_ids(["".join(g) for g in groups]), strict=True):
            self.words.update(zip(group, self._cut(ids, group), strict=True))

    def _cut(self, ids: bytes, words: list[str]) -> list[bytes]:
        """The ids of each word, from those of all words in a row."""
        token_ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
        word_ends = np.cumsum([len(w.encode()) for w in words])
        last = np.searchsorted(token_ends, word_ends)
        if last[-1] >= len(token_ends) or (token_ends[last] != word_ends).any():
            return self._library_ids(words)  # the tokenizer has no token for some byte and leaves it out
        ends = (4 * (last + 1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_long(self, text: str, chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> bytes:
        """Ids of a long text from overlapping chunks."""
        end = min(chunk, len(text))
        left = self._part(text, 0, end)
        done: list[np.ndarray] = []
        while end < len(text):
            begin = int(left.starts[left.joints[-1]]) if len(left.joints) else 0
            width = overlap
            while True:
                begin = max(0, min(begin, end) - width)
                next_end = min(len(text), end + max(chunk, end - begin))
                right = self._part(text, begin, next_end)
                joint = _joint(left, right, (begin + end) // 2)
                if joint or begin == 0:
                    break
                width *= 2
            if joint:
                done.append(left.ids[:joint[0]])
                left = right.after(joint[1])
            else:
                done, left = [], right
            end = next_end
        return np.concatenate([*done, left.ids]).astype("<u4").tobytes()

    def _part(self, text: str, begin: int, end: int) -> Part:
        """The tokens of a part of the text."""
        part = text[begin:end]
        if self.library is None:
            pieces = self.pieces.encode(part, return_type="proto").pieces
            # The library counts bytes.
            first_bytes = (np.frombuffer(part.encode(), np.uint8) & 0xC0) != 0x80
            places = np.append(np.cumsum(first_bytes) - 1, len(part))
            ids, starts = [p.id for p in pieces], places[[p.begin for p in pieces]]
            spaced = re.sub(r"\s", "\u2581", part)
            parted = np.array([not {part[i - 1:i + 1], spaced[i - 1:i + 1]} & self.together
                               for i in starts.tolist()], bool)
            parted[1:] &= starts[1:] != starts[:-1]
        else:
            found = self.library.encode(part, add_special_tokens=False)
            ids, starts = found.ids, np.array([a for a, _ in found.offsets], np.int64)
            words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
            parted = np.diff(words, prepend=-1) != 0
        joints = np.flatnonzero(parted)
        joints = joints[(joints >= AGREE) & (joints <= len(ids) - AGREE)]
        return Part(np.array(ids, np.int64), starts + begin, joints)


def split_words(text: str) -> list[str]:
    """The text in parts that start where white space follows another character."""
    marked = text.replace(" ", "\0 ").replace("\n", "\0\n").replace("\n\0\n", "\n\n")
    # Marks are wrong inside longer white space, and can't be told from the same character in the text.
    if "\0" in text or any(wrong in marked for wrong in (" \0", "\n\0", "\t\0", "\r\0")):
        return WORD.findall(text)
    return marked.split("\0")


class Part(NamedTuple):
    """Tokens of a part of a text: their ids and first characters, and the numbers of those whose
    start no token can cross, whatever comes before or after the part."""

    ids: np.ndarray
    starts: np.ndarray
    joints: np.ndarray

    def after(self, token: int) -> Part:
        return Part(self.ids[token:], self.starts[token:], self.joints[self.joints >= token + AGREE] - token)


def _splits_before_space(config: dict) -> bool:
    """Whether white space after another character always starts a new piece of text, whose
    tokens depend on nothing outside it."""
    split = config.get("pre_tokenizer") or {}
    return (config.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not config["model"].get("dropout")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                        for t in config.get("added_tokens", [])))


def _joint(left: Part, right: Part, middle: int) -> tuple[int, int] | None:
    """Token numbers in both parts of a joint of both, around which ``AGREE`` tokens on either side
    are the same; the one nearest to ``middle``."""
    common, a, b = np.intersect1d(left.starts[left.joints], right.starts[right.joints], return_indices=True)
    for i in np.argsort(np.abs(common - middle), kind="stable"):
        x, y = left.joints[a[i]], right.joints[b[i]]
        if all((mine[x - AGREE:x + AGREE] == other[y - AGREE:y + AGREE]).all()
               for mine, other in ((left.ids, right.ids), (left.starts, right.starts))):
            return int(x), int(y)
    return None


@lru_cache(maxsize=2)
def tokenizer(path: str) -> TokenizerFile:
    """The tokenizer of a file, loaded once by each worker."""
    return TokenizerFile(path)


def batches_of_text(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``BATCH_CHARS`` characters; null counts as empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of a text, without added special tokens; 0 for null."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(path)
        for texts in batches:
            yield pa.array([len(ids) // 4 for batch in batches_of_text(texts)
                            for ids in own.encode(batch)], pa.int64())

    return count(text)
