"""Token ids of texts, computed inside Spark tasks with the ``tokenizers`` library.

Many vocabularies drop white space, so the ids of a text are those of its words put
one after the other. For these, each distinct word is encoded once per worker and
its ids are looked up afterwards; the result is the same as for the whole text.
"""

from __future__ import annotations

import ctypes
import gc
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow
from pyspark.sql import SparkSession

#: Words after which a worker's memo is set aside for a new one, and the longest word worth keeping. Only speed depends on them.
MEMO_WORDS, MEMO_BYTES = 600_000, 48
#: Texts in one batch from Spark.
TEXTS_AT_ONCE = 1_000
#: Bytes of text handled at once.
SLICE_BYTES = 4_000_000
PROBE = "It's  a\tprobe,\n\nwith 12 naïve (words) & x.y\r\n <|end|> tail "


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of about ``limit`` bytes (one text at least)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


class TextEncoder:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo_words = memo_words
        self.memo: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}  # the memo before; words still in use move on from it
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.added = [t.content.encode().lower() for t in added]
        plain = not any(t.lstrip or t.rstrip or t.content.isalpha() or t.content.split() != [t.content] for t in added)
        self.words_apart = plain and self._same(PROBE, PROBE.split())
        self.stops_apart = self.words_apart and self._same("probe. Probe,", ["probe", ".", "Probe", ","])
        self.any_case = self.words_apart and self._same("Probe PROBE", ["probe", "probe"])

    def _same(self, text: str, parts: list[str]) -> bool:
        """Whether a text has the ids of its parts put one after the other."""
        whole, *ids = self._encode([text, *parts])
        return whole == b"".join(ids)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word. Many words go to the tokenizer as one text, whose ids are then divided."""
        for first in range(0, len(words), 256):
            text = b" ".join(words[first:first + 256]).decode("utf-8", "replace")
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            begins = np.cumsum([0, *(len(word) + 1 for word in text.split(" "))])
            ids = np.array(encoding.ids, "<u4").tobytes()
            places = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(ids) // 4)[::2]
            cut = (4 * np.searchsorted(places, begins)).tolist()
            yield from map(ids.__getitem__, map(slice, cut[:-1], cut[1:]))

    def _learn(self, words: set[bytes]) -> None:
        """Puts words into the memo. Those that differ only by a stop at the end share one encoding."""
        memo, earlier = self.memo, self.earlier
        if earlier:
            kept = words.intersection(earlier)
            memo.update(zip(kept, map(earlier.__getitem__, kept)))
            words = words.difference(kept)
        stopped = [word for word in words if word[-1] in b".," and word[-2:-1].isalpha()] if self.stops_apart else []
        stems = [word[:-1] for word in stopped]
        new = list(words.difference(stopped).union(stems, [b".", b","]).difference(memo))
        memo.update(zip(new, self._encode_words(new)))
        memo.update([(word, memo[stem] + memo[word[-1:]]) for word, stem in zip(stopped, stems)])

    def _one_case(self, text: bytes) -> bytes:
        """The text in lower case if that changes no id: added tokens may be matched by their exact letters."""
        lower = text.lower()
        return text if any(token in lower for token in self.added) else lower

    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for part in slices(texts):
            if not self.words_apart:
                for text in part:
                    yield from self._encode([text.decode("utf-8", "replace")])
                continue
            split = [text.split() for text in (map(self._one_case, part) if self.any_case else part)]
            words = set().union(*split)
            new = words.difference(self.memo)
            if len(self.memo) + len(new) > self.memo_words:
                self.memo, self.earlier, new = {}, self.memo, words
            self._learn(new)
            for text in split:
                yield b"".join(map(self.memo.__getitem__, text))
            for word in [word for word in new if len(word) > MEMO_BYTES]:
                self.memo.pop(word)


def modest_batches(spark: SparkSession) -> None:
    """Has Spark hand texts to Python workers ``TEXTS_AT_ONCE`` at a time, or fewer if the session asks
    for that. The usual ten thousand whole texts can take up most of a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


_in_use: dict[str, object] = {}


def release_memory() -> None:
    """Drops what is kept for later tasks and gives free memory back to the system; idle workers would hold it otherwise."""
    _in_use.clear()
    gc.collect()
    pyarrow.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def kept_in_worker(name: str, make: Callable[[], object]):
    """What ``make`` returns, kept for the worker's next tasks. Only the latest is kept, so
    that workers which serve one operator after another don't hold the memos of all.
    """
    if name not in _in_use:
        release_memory()
        _in_use[name] = make()
    return _in_use[name]


def text_encoder(path: str, memo_words: int = MEMO_WORDS) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per worker. A smaller memo takes less memory and more time."""
    return kept_in_worker(f"encoder {memo_words} {path}", lambda: TextEncoder(path, memo_words))


def tokenizer_version(path: str) -> str:
    """Digest of a vocabulary file: counts made with another file are never mistaken for this one's."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def as_bytes(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; NULL becomes the empty text."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
