"""Packing token streams into training sequences by order-preserving dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from .text import LOWER, SPACE, blocks, ranges, strings, word_hashes, words

END_OF_WORD = "</w>"
# Kinds of bytes; the two bytes of a Latin-1 letter begin with LATIN.
SIGN, LETTER, DIGIT, ODD = range(4)
LATIN = 0xC3
KINDS = np.full(256, ODD, np.uint8)
KINDS[0x21:0x7F] = SIGN
KINDS[[ord("'"), ord("<")]] = ODD
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = LETTER
KINDS[ord("0"):ord("9") + 1] = DIGIT

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Token ids of texts for vocabularies that drop white space and mark word ends.

    Such a tokenizer cuts words into runs of letters, single digits and runs of
    other signs, and treats each on its own. The ids of a part are found once
    and remembered under its hash; at most about ``limit`` parts are held.
    Words with an apostrophe, a special token's sign or letters beyond Latin-1
    are cut by the full tokenizer, and are one part here.
    """

    def __init__(self, model: str, limit: int = 800_000):
        self.full = Tokenizer.from_str(model)
        self.bare = Tokenizer.from_str(model)
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        size = max(vocabulary.values()) + 1
        self.ends_word, self.ends_sentence = np.zeros(size, bool), np.zeros(size, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith(END_OF_WORD)
            self.ends_sentence[number] = (self.ends_word[number]
                                          and token[:-len(END_OF_WORD)][-1:] in (".", "!", "?"))
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[int, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of every text of a block."""
        data, starts, ends, whole = parts(data, offsets)
        which, hashes = pd.factorize(word_hashes(data, starts, ends))
        if len(self.numbers) + len(hashes) > self.limit:
            self.forget()
        numbers = np.array(list(map(self.numbers.get, hashes.tolist(), repeat(-1))), np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            example = np.zeros(len(hashes), np.int64)
            example[which] = np.arange(len(which))
            example = example[new]
            order = np.argsort(whole[example], kind="stable")
            example, new = example[order], new[order]
            numbers[new] = np.arange(len(self.numbers), len(self.numbers) + len(new))
            self.numbers.update(zip(hashes[new].tolist(), numbers[new].tolist()))
            raw = data.tobytes()
            self.learn([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[example].tolist(), ends[example].tolist())],
                       len(new) - int(whole[example].sum()))
        number = numbers[which]
        sizes = self.bounds[number + 1] - self.bounds[number]
        places = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, offsets)]
        return np.split(self.ids[ranges(self.bounds[number], sizes)], places[1:-1])

    def learn(self, found: list[str], plain: int) -> None:
        """Add the ids of new parts; those after the first ``plain`` are whole words for the full tokenizer."""
        ids, sizes = [self.ids], []
        for start in range(0, plain, 1000):
            coded, = self.bare.encode_batch_fast([" ".join(found[start:min(start + 1000, plain)])], add_special_tokens=False)
            ids.append(np.array(coded.ids, np.uint32))
            sizes.append(np.diff(np.flatnonzero(self.ends_word[ids[-1]]), prepend=-1))
        for word in found[plain:]:
            ids.append(np.array(self.full.encode(word, add_special_tokens=False).ids, np.uint32))
            sizes.append([len(ids[-1])])
        self.ids = np.concatenate(ids)
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))))


def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in lower case, starts and ends of the parts of all words, and which parts are whole words.

    Whole words keep their case, which special tokens depend on.
    """
    starts, ends, _ = words(data, offsets)
    kinds, lower = KINDS[data], LOWER[data]
    second = np.flatnonzero(data[:-1] == LATIN) + 1
    letter = data[second]
    kinds[second] = kinds[second - 1] = np.where((letter == 0x97) | (letter == 0xB7), SIGN, LETTER)
    lower[second] += np.where((letter < 0x9F) & (letter != 0x97), 0x20, 0).astype(np.uint8)
    odd = np.concatenate(([0], np.cumsum(kinds == ODD)))
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = ((kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)) & ~SPACE[data[1:]] & ~SPACE[data[:-1]]
    strange = odd[ends] > odd[starts]
    if strange.any():
        inside = ranges(starts[strange], (ends - starts)[strange])
        edge[inside] = False
        lower[inside] = data[inside]
    edge[offsets] = False
    stops = edge.copy()
    edge[starts], stops[ends] = True, True
    starts, ends = np.flatnonzero(edge), np.flatnonzero(stops)
    return lower, starts, ends, odd[ends] > odd[starts]


@lru_cache(maxsize=1)
def tokenizer_of(model: str) -> WordTokenizer:
    """One tokenizer a process, so that tasks after the first find known words in its memory."""
    return WordTokenizer(model)


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """Indexes of the cuts that minimise padding plus penalties.

    ``places`` are the allowed cuts in order, from 0 to the end of the stream,
    with steps of at most ``window``. A sequence from place ``a`` to ``b``
    costs ``window - (b - a)`` plus the penalty of ``b``; since the padding is
    linear, the best start for ``b`` is the least ``cost + a`` within reach,
    which a queue with rising keys gives in constant time.
    """
    queue = deque([(0, 0, 0)])
    came_from = [0] * len(places)
    for index in range(1, len(places)):
        place = places[index]
        while queue[0][1] < place - window:
            queue.popleft()
        key, _, came_from[index] = queue[0]
        key += window + penalties[index]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, index))
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(came_from[chosen[-1]])
    return chosen[::-1]


class Packer:
    """Packs a stream of documents; holds at most about ``stretch`` tokens at a time."""

    def __init__(self, window: int, sentence: int, inside: int, grain: int, first: int,
                 stretch: int = 1 << 19):
        self.window, self.sentence, self.inside, self.grain = window, sentence, inside, grain
        self.stretch, self.sequence = stretch, first
        self.names, self.sizes = [], []
        self.ids, self.stops = [], []
        self.done = 0       # tokens of the first document that are packed already
        self.held = 0

    def add(self, name: int | None, ids: np.ndarray, stops: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.names.append(name)
        self.sizes.append(len(ids))
        self.ids.append(ids)
        self.stops.append(stops + self.held)
        self.held += len(ids)
        if self.held >= self.stretch:
            yield self.flush(last=False)

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pack what is held; unless it is the last call, the last sequence stays open."""
        ids = np.concatenate(self.ids)
        ends = np.cumsum(self.sizes) - self.done
        cost = np.full(self.held + 1, -1, np.int64)
        cost[np.concatenate(self.stops)] = self.sentence
        cost[ends] = 0
        cost[0] = 0
        places = np.flatnonzero(cost >= 0)
        gaps = np.diff(places)
        more = ranges(np.ones(len(gaps), np.int64), (gaps - 1) // self.grain)
        more = more * self.grain + np.repeat(places[:-1], (gaps - 1) // self.grain)
        cost[more] = self.inside
        places = np.flatnonzero(cost >= 0)
        cuts = places[best_cuts(places.tolist(), cost[places].tolist(), self.window)]
        if not last:
            cuts = cuts[:-1]
        bounds = np.union1d(cuts, ends[ends < cuts[-1]])
        starts, stops = bounds[:-1], bounds[1:]
        owner = np.searchsorted(ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        sizes = np.array(self.sizes)
        begins = ends - sizes
        columns = [pa.array([self.names[k] for k in owner], pa.int64()),
                   pa.array(starts - begins[owner]), pa.array(stops - starts),
                   strings(ids[:cuts[-1]].view(np.uint8), stops * 4), pa.array(sizes[owner]),
                   pa.array(sequence + self.sequence), pa.array(starts - cuts[sequence])]
        self.sequence += len(cuts) - 1
        packed = int(cuts[-1])
        left = int(np.searchsorted(ends, packed, side="right"))
        self.done = packed - int(begins[left]) if left < len(ends) else 0
        self.names, self.sizes = self.names[left:], self.sizes[left:]
        later = np.concatenate(self.stops)
        self.ids, self.stops = [ids[packed:]], [later[later > packed] - packed]
        self.held -= packed
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens",
                                                          "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
         sentence_penalty: int = 2, inside_penalty: int = 8, grain: int = 32) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Every document is its token ids and then ``end_id``; a NULL or empty text
    is ``end_id`` alone, and repeated rows are packed each. Documents keep the
    order in which their partition stores them, and partitions are packed side
    by side without a shuffle, so only the last sequence of a partition is
    left as it is. A cut between documents is free; one after a sentence or,
    at every ``grain`` tokens of a longer one, inside it costs as much as that
    many tokens of padding. Returns one row per piece: its place in the
    document, its ids (unsigned 32-bit little-endian) and its place in the
    sequence. ``sequence_id`` is unique over all partitions.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(model.value)
        packer = Packer(window, sentence_penalty, inside_penalty, grain,
                        TaskContext.get().partitionId() << 40)
        for rows, data, offsets in blocks(batches):
            for name, ids in zip(rows.column(0).to_pylist(), tokenizer.encode(data, offsets), strict=True):
                stops = np.flatnonzero(tokenizer.ends_sentence[ids]) + 1
                yield from packer.add(name, np.append(ids, np.uint32(end_id)), stops)
        if packer.held:
            yield packer.flush(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
