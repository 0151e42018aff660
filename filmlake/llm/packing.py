"""Tokenise documents and pack them into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain
from string import ascii_lowercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.frames import batch, bound_batches, stored
from filmlake.llm.words import slices

END_OF_TEXT = 1
#: A task packs about this many pieces, and tokens for so many sequences; it leaves at most a sequence or two short.
PIECES_PER_TASK, SEQUENCES_PER_TASK = 100_000, 20_000
#: Words remembered by a worker, and their ids; they take about 40 MB.
CACHED_WORDS, CACHED_IDS = 250_000, 2_000_000
#: New words that are encoded at once.
ENCODED = 20_000


class WordTokenizer(dict):
    """Token ids of texts, remembering each word.

    It suits tokenizers that lower-case and drop white space, so that a text's ids are
    those of its words in a row.  If the tokenizer parts words from punctuation, they are
    remembered apart.  A text that names one of the tokenizer's special tokens is encoded
    as a whole.  As a dict it numbers the words; ``ids`` holds their tokens, ``starts`` and
    ``sizes`` tell where, and ``uses`` counts how often a word came lately.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        splitter = self.tokenizer.pre_tokenizer
        self.parts_marks = splitter is not None and all(
            [part for part, _ in splitter.pre_tokenize_str(f"a{mark}a")] == ["a", mark, "a"] for mark in punctuation)
        self.new: list[bytes] = []
        self.ids, self.starts, self.sizes = array("I", [END_OF_TEXT]), array("q", [0]), array("q", [1])
        self.uses = np.zeros(1, np.int64)
        self[b"\n"] = 0  # no word holds a line break, so this one can stand for the end of a text

    def _forget(self) -> None:
        """Make room: keep only words that came more than once since the last time, the most frequent first, up to half the room."""
        ids, starts, sizes = np.array(self.ids), np.array(self.starts), np.array(self.sizes)
        self.uses[0] = np.iinfo(np.int64).max
        kept = np.argsort(-self.uses, kind="stable")[: CACHED_WORDS // 2]
        kept = kept[(self.uses[kept] > 1) & (np.cumsum(sizes[kept]) <= CACHED_IDS // 2)]
        words, starts, sizes = list(self), starts[kept], sizes[kept]
        self.clear()
        self.update((words[i], number) for number, i in enumerate(kept.tolist()))
        places, stops = _places(starts, sizes)
        self.ids, self.starts, self.sizes = array("I"), array("q"), array("q")
        self._add(ids[places], stops - sizes, sizes)
        self.uses = np.zeros(len(kept), np.int64)

    def _add(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Append words whose tokens start at ``starts`` in ``ids``."""
        self.starts.frombytes((starts + len(self.ids)).astype(np.int64).tobytes())
        self.sizes.frombytes(sizes.astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Encode the words met for the first time; those of letters alone in one go, as each ends with one closing token."""
        words = [w.decode() for w in new]
        # A last full stop or comma after a letter is a token of its own, so such a word has two closing tokens.
        closing = np.array([1 if w.isalpha() else 2 if w[-1] in ".," and w[:-1].isalpha() else 0 for w in words])
        plain = np.flatnonzero(closing)
        ids = np.array(self._encode([" ".join([words[i] for i in plain])])[0], np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == closing.sum():
            ends = ends[np.cumsum(closing[plain]) - 1]
        else:
            plain, ids, ends = plain[:0], ids[:0], ends[:0]
        other = np.setdiff1d(np.arange(len(words)), plain)
        rest = self._encode([words[i] for i in other])
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[other] = np.diff(ends, prepend=0), [len(x) for x in rest]
        order = np.concatenate([plain, other])
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        self._add(np.concatenate([ids, np.fromiter(chain.from_iterable(rest), np.uint32)]), starts, sizes)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, each closed by the end-of-text id, and where each text ends."""
        if len(self) > CACHED_WORDS or len(self.ids) > CACHED_IDS:
            self._forget()
        raw = [(text or "").encode() for text in texts]
        lower = b"\xff".join(raw).lower()  # no text holds the byte 0xff in UTF-8
        named = [token for token in self.special if token in lower]
        spaced = _marks_apart(lower) if self.parts_marks else lower
        numbers, counts = array("q"), []
        for text, part in zip(raw, spaced.split(b"\xff"), strict=True):
            words = [text] if named and any(token in text.lower() for token in named) else part.split()
            numbers.extend(map(self.__getitem__, words))
            numbers.append(0)
            counts.append(len(words) + 1)
        for start in range(0, len(self.new), ENCODED):
            self._learn(self.new[start : start + ENCODED])
        self.new = []
        numbers = np.frombuffer(numbers, np.int64)
        uses = np.bincount(numbers, minlength=len(self))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        places, stops = _places(np.frombuffer(self.starts, np.int64)[numbers], np.frombuffer(self.sizes, np.int64)[numbers])
        return np.frombuffer(self.ids, np.uint32)[places], stops[np.cumsum(counts) - 1]


def _places(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of runs given by start and size, in a row, and where each run ends there."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1]) + np.repeat(starts - (stops - sizes), sizes), stops


_ALNUM, _MARK = (np.isin(np.arange(256), list(x.encode())) for x in (ascii_lowercase + digits, punctuation))
_OPENING = _MARK & (np.arange(256) != ord("'"))  # an apostrophe may belong to the letters after it, as in 's


def _marks_apart(text: bytes) -> bytes:
    """Put a space between ASCII letters or digits and the punctuation next to them."""
    data = np.frombuffer(text, np.uint8)
    left, right = data[:-1], data[1:]
    at = np.flatnonzero(_ALNUM[left] & _MARK[right] | _OPENING[left] & _ALNUM[right]) + 1
    return np.insert(data, at, ord(" ")).tobytes()


_TOKENIZERS: dict[str, WordTokenizer] = {}
_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
])
_PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer = _TOKENIZERS.get(path) or _TOKENIZERS.setdefault(path, WordTokenizer(path))
    for rows in batches:
        for start, texts in slices(rows.column(1), 2 << 20):
            ids, stops = tokenizer.encode(texts.to_pylist())
            begins = np.concatenate([[0], stops[:-1]])
            pieces = -(-(stops - begins) // capacity)
            row = np.repeat(np.arange(len(stops)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            at = begins[row] + number * capacity
            length = np.minimum(stops[row] - at, capacity)
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at, length)]
            schema, columns = _PIECES, [rows.column(0).take(pa.array(row + start)), number.astype(np.int32), number * capacity, length, sums]
            if with_ids:
                schema = schema.append(pa.field("ids", pa.list_(pa.int32())))
                columns.append(pa.ListArray.from_arrays(np.append(at, stops[-1]).astype(np.int32), ids.astype(np.int32)))
            yield batch(schema, *columns)


class _Bins:
    """Bins of a fixed capacity, filled by best fit and improved by moves and swaps.

    ``held[b]`` has the items of bin b by length.  Bins with room that may receive items are
    open: they are listed by their gap, and for every length ``room`` tells the widest gap
    of an open bin that holds an item so long.
    """

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.capacity = capacity
        self.gaps: list[int] = []
        self.held: list[dict[int, list[int]]] = []
        self.by_gap: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.open_gaps = 0  # bit g is set if an open bin has exactly g free
        for i in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[i])
            b = self._tightest(length)
            if b is None:
                b = len(self.gaps)
                self.gaps.append(capacity)
                self.held.append({})
            else:
                self._close(b)
            self.held[b].setdefault(length, []).append(i)
            self.gaps[b] -= length
            self._open(b)

    def _tightest(self, length: int) -> int | None:
        """An open bin with the least gap that takes an item of this length."""
        fitting = self.open_gaps >> length
        return next(iter(self.by_gap[length + (fitting & -fitting).bit_length() - 1])) if fitting else None

    def _open(self, b: int) -> None:
        if gap := self.gaps[b]:
            self.by_gap[gap].add(b)
            self.open_gaps |= 1 << gap

    def _close(self, b: int) -> None:
        gap = self.gaps[b]
        self.by_gap[gap].discard(b)
        if not self.by_gap[gap]:
            self.open_gaps &= ~(1 << gap)

    def _note(self, lengths: Iterable[int]) -> None:
        """Bring ``room`` up to date for some lengths, dropping what no longer holds from their heaps."""
        for length in lengths:
            heap = self.holders[length]
            while heap and not (heap[0][1] in self.by_gap[-heap[0][0]] and length in self.held[heap[0][1]]):
                heappop(heap)
            self.room[length] = -heap[0][0] if heap else 0

    def _offer(self, b: int) -> None:
        """Open a bin to the search."""
        self._open(b)
        if self.gaps[b]:
            for length in self.held[b]:
                heappush(self.holders[length], (-self.gaps[b], b))
            self._note(self.held[b])

    def _shift(self, given: list[int], back: list[int], source: int, target: int) -> None:
        self._close(target)
        for lengths, a, b in ((given, source, target), (back, target, source)):
            for length in lengths:
                items = self.held[a][length]
                self.held[b].setdefault(length, []).append(items.pop())
                if not items:
                    del self.held[a][length]
                self.gaps[a] += length
                self.gaps[b] -= length
        self._offer(target)
        self._note({*self.held[target], *back})

    def _step(self, source: int) -> bool:
        """Make the move or swap out of ``source`` that shifts the most into an open bin."""
        own = sorted(self.held[source])
        widest = self.open_gaps.bit_length() - 1
        if fits := [length for length in own if length <= widest]:
            self._shift([fits[-1]], [], source, self._tightest(fits[-1]))
            return True
        # For each total that may be given, the shortest item whose bin then has room for it.
        held = np.flatnonzero(self.room)[::-1]
        shortest = np.full(self.capacity + 1, self.capacity + 1)
        shortest[np.minimum(held + self.room[held], self.capacity)] = held
        shortest = np.minimum.accumulate(shortest[::-1])[::-1]
        sizes = np.array(own)
        one, two = np.triu_indices(len(own))
        able = (one != two) | np.array([len(self.held[source][length]) > 1 for length in own])[one]
        one, two = one[able], two[able]
        given = np.concatenate([sizes, sizes[one] + sizes[two]])
        gain = given - shortest[given]
        k = int(np.argmax(gain))
        if gain[k] <= 0:
            return False
        back = int(shortest[given[k]])
        pair = k - len(own)
        self._shift([own[k]] if pair < 0 else [own[one[pair]], own[two[pair]]], [back], source, self.holders[back][0][1])
        return True

    def improve(self) -> None:
        """Empty bins one after another, the emptiest first.

        Every step moves an item, or swaps one or two for one, so that a bin at least as
        full gets fuller: the sum of squared fills grows, so the search ends.  It ends
        when no underfull bin has such a step, or when the free room in all of them is
        less than one bin.
        """
        self.holders: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        self.room = np.zeros(self.capacity + 1, np.int64)
        spare = sum(self.gaps)
        waiting = [b for b, gap in enumerate(self.gaps) if gap] if spare >= self.capacity else []
        moved = True
        while moved and spare >= self.capacity:
            for b in waiting:
                self._offer(b)
            waiting, moved = [], False
            while self.open_gaps and spare >= self.capacity:
                source = next(iter(self.by_gap[self.open_gaps.bit_length() - 1]))
                self._close(source)
                self._note(self.held[source])
                while self.held[source] and self._step(source):
                    moved = True
                if self.held[source]:
                    waiting.append(source)
                else:
                    spare -= self.capacity


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign items to as few bins as can be found; give each item's bin and its offset there."""
    bins = _Bins(lengths, capacity)
    bins.improve()
    place, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for b, held in enumerate(bins.held):
        items = list(chain.from_iterable(held.values()))
        place[items] = b
        offsets[items] = np.cumsum(lengths[items]) - lengths[items]
    return place, offsets


def packed_sequences(
    docs: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 4096, with_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, as few as can be found.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, and the token ids if ``with_ids``.  A document's ids end with the
    end-of-text id.  One that is longer than a sequence is cut into full pieces and a
    rest; no other one is cut.  ``ids_crc32`` is taken over little-endian 32-bit ids.

    ``tokenizer`` is the path of a word tokenizer file on every executor (by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names).  Null and empty texts
    are a piece of one token.  Repeated rows and rows without an id are packed like others.
    """
    bound_batches(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = ", ids array<int>" if with_ids else ""
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    pieces = stored(rows.mapInArrow(lambda b: _cut(b, path, capacity, with_ids), _PIECE_FIELDS + ids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if own:
            table = pa.Table.from_batches(own).combine_chunks()
            bins, offsets = pack(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(bins + (TaskContext.get().partitionId() << 32)))
            yield from table.append_column("offset", pa.array(offsets)).to_batches(10_000)

    n, tokens = pieces.agg(F.count("*"), F.sum("length")).first()
    tasks = max(-(-n // PIECES_PER_TASK), -(-(tokens or 0) // (SEQUENCES_PER_TASK * capacity)), 1)
    return pieces.repartition(tasks).mapInArrow(assign, f"{_PIECE_FIELDS}{ids}, sequence_id long, offset long")
