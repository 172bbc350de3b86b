"""Benchmark decontamination: find benchmark passages in documents, light edits included.

Comparing every stretch of text with every benchmark item by edit distance is
far too slow, so candidates come from a random-walk embedding (CGK) and
bit-sampling hashing, over words:

* The embedding reads a window word by word.  After each step a random bit,
  drawn from the step and the word, says whether to go on to the next word or
  read the same one again.  Two texts a few edits apart soon walk in step
  again, so their embeddings agree at most positions.
* A hash is the embedding at a few sampled steps.  Each repetition has its own
  walk and steps; repetitions are added until they find ``target_recall`` of
  items edited as much as the limit allows.
* Long items are cut into pieces.  One of them is edited no more than the whole
  item may be, and it leads to the item.
* Items too short for an edit are looked up word by word, and so are parts of
  items that the hashes would find too rarely.
* Windows start at every word of every document and are as long as the items
  of one size class.  A walk stops as soon as its sampled words fit no item.

Each candidate's exact edit distance to the item then decides.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from txwatch.sources.tables import load_input

MAX_EDIT_SHARE = 0.1
TARGET_RECALL = 0.95
#: Of shorter items, only exact copies count.
MIN_ITEM_WORDS = 8
SAMPLED_STEPS = 4
MAX_REPETITIONS = 64
#: Longer items are searched for in pieces, because walks fall out of step after many edits.
PIECE_WORDS = 256
#: Words of an unedited piece that are looked up.
EXACT_WORDS = 16
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 1 << 25
_WORDS_AT_ONCE = 1 << 19

#: Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Tai, Javanese, kana and Han.
_UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\ua980-\ua9ff\uaa60-\uaadf"
             "\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_UNSPACED_CHARACTER = re.compile(f"[{_UNSPACED}]")
# Beyond U+FFFF, single characters would be compared one by one; the range holds the pictographs.
_MARK = re.compile("[" + "".join(c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c)[0] in "PSZ" or c == "\u200b")
                   + "\U0001f000-\U0001faff]")
_SEPARATORS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_UNKNOWN, _END = 0, 1


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case, separated by punctuation, symbols and spaces.

    In scripts without spaces between words, each character is a word.
    """
    text = text or ""
    if not text.isascii():
        text = _UNSPACED_CHARACTER.sub(r" \g<0> ", _MARK.sub(" ", text))
    return text.lower().encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()


def _advance(step: int, seed: int | None, words: np.ndarray) -> np.ndarray:
    """The random bit of each word at this step, always 1 without a seed; an end of text is never passed."""
    if seed is None:
        return (words != _END).astype(np.int64)
    mixed = (words.astype(np.uint32) + np.uint32((seed * 7919 + step * 104729 + 1) % (1 << 32))) * np.uint32(2654435761)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)
    return (mixed >> np.uint32(31)).astype(np.int64) * (words != _END)


class _Piece(NamedTuple):
    """A stretch of an item that is searched for."""

    item: int
    offset: int
    words: np.ndarray


@dataclass
class _Repetition:
    """One hash of a size class: its walk's seed, sampled steps and the pieces' codes after each sample."""

    seed: int | None
    steps: list[int]
    codes: list[np.ndarray]
    pieces: dict[int, list[int]]


def _walk(words: np.ndarray, starts: np.ndarray, seed: int | None, steps: list[int],
          known: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and codes of the windows whose sampled words fit ``known`` codes so far."""
    at, codes = starts.copy(), np.zeros(len(starts), np.int64)
    for step in range(steps[-1] + 1):
        here = words[at]
        if step in steps:
            codes = codes * 1_000_003 + here
            if known is not None:
                level = known[steps.index(step)]
                fits = level[np.minimum(np.searchsorted(level, codes), len(level) - 1)] == codes
                starts, at, codes, here = starts[fits], at[fits], codes[fits], here[fits]
                if not len(starts):
                    break
        at = at + _advance(step, seed, here)
    return starts, codes


def edit_distance(item: np.ndarray, text: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
    """Fewest word edits that turn the item into a start of the text, and where that ends.

    With ``anywhere``, the passage may start at any word of the text.
    """
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets) if anywhere else offsets.copy()
    for i, word in enumerate(item, 1):
        best = np.concatenate([[i], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(best - offsets) + offsets
    return int(row.min()), int(row.argmin())


class PassageIndex:
    """The benchmark items of one block, ready to be searched for in texts."""

    def __init__(self, texts: list[str], max_edit_share: float, target_recall: float, seed: int = 1):
        self.share = max_edit_share
        lists = [words_of(t) for t in texts]
        self.ids = {w: i + 2 for i, w in enumerate(sorted({w for words in lists for w in words}))}
        self.items = [np.array([self.ids[w] for w in words], np.int64) for words in lists]
        self.ids[None] = _END
        self.limits = [int(max_edit_share * len(x)) if len(x) >= MIN_ITEM_WORDS else 0 for x in self.items]
        self.pieces: list[_Piece] = []
        #: Items in more than one piece; where they start is known only up to the edits before the piece.
        self.cut: set[int] = set()
        self.classes: list[tuple[int, list[_Repetition]]] = []
        random = np.random.default_rng(seed)
        edited: dict[int, list[int]] = {}
        exact: list[int] = []
        for i, words in enumerate(self.items):
            if self.limits[i]:
                for p in self._pieces(i, 0, len(words), -(-len(words) // PIECE_WORDS)):
                    edited.setdefault(1 << (len(self.pieces[p].words).bit_length() - 1), []).append(p)
            elif len(words):
                exact += self._pieces(i, 0, len(words), 1)
        for size, members in sorted(edited.items()):
            if repetitions := self._repetitions(size, members, target_recall, random):
                self.classes.append((size, repetitions))
                continue
            # With one part more than edits, some part is unedited.
            for item, offset, words in [self.pieces[p] for p in members]:
                exact += self._pieces(item, offset, offset + len(words), int(max_edit_share * len(words)) + 1)
        by_size: dict[int, list[int]] = {}
        for p in exact:
            by_size.setdefault(min(len(self.pieces[p].words), EXACT_WORDS), []).append(p)
        self.classes += [(size, [self._repetition(None, list(range(size)), members)]) for size, members in sorted(by_size.items())]

    def _pieces(self, item: int, start: int, end: int, parts: int) -> range:
        """Cut a stretch of an item into equal parts; returns their numbers."""
        edges = np.linspace(start, end, parts + 1).astype(int).tolist()
        first = len(self.pieces)
        self.pieces += [_Piece(item, a, self.items[item][a:b]) for a, b in zip(edges, edges[1:])]
        if parts > 1:
            self.cut.add(item)
        return range(first, len(self.pieces))

    def _repetition(self, seed: int | None, steps: list[int], members: list[int]) -> _Repetition:
        codes = [np.array([_walk(self.pieces[p].words, np.zeros(1, np.int64), seed, steps[:n + 1])[1][0] for p in members])
                 for n in range(len(steps))]
        pieces: dict[int, list[int]] = {}
        for p, code in zip(members, codes[-1].tolist()):
            pieces.setdefault(code, []).append(p)
        return _Repetition(seed, steps, [np.unique(c) for c in codes], pieces)

    def _repetitions(self, size: int, members: list[int], target: float, random) -> list[_Repetition]:
        """Hashes that find the target share of edited pieces, or none if MAX_REPETITIONS are too few."""
        owners = [p for p in members for _ in range(max(1, 200 // len(members)))]
        trials = [self._edited(self.pieces[p].words, random) for p in owners]
        found = np.zeros(len(trials), bool)
        out: list[_Repetition] = []
        while not out or found.mean() < target:
            if len(out) == MAX_REPETITIONS:
                return []
            seed = int(random.integers(1 << 20))
            cuts = np.linspace(0, size, SAMPLED_STEPS + 1).astype(int)
            steps = [int(random.integers(a, b)) for a, b in zip(cuts, cuts[1:])]
            out.append(self._repetition(seed, steps, members))
            own = {p: code for code, ps in out[-1].pieces.items() for p in ps}
            found |= [_walk(t, np.zeros(1, np.int64), seed, steps)[1][0] == own[p] for p, t in zip(owners, trials)]
        return out

    def _edited(self, item: np.ndarray, random) -> np.ndarray:
        """A copy with as many random word edits as the limit allows, padded by unknown words."""
        words = item.tolist()
        for _ in range(int(self.share * len(item))):
            at, kind = int(random.integers(len(words))), int(random.integers(3))
            words[at:at + (kind > 0)] = [_UNKNOWN] * (kind < 2)
        return np.array(words + [_UNKNOWN] * len(item) + [_END], np.int64)

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> dict[int, set[tuple[int, int]]]:
        """By item, the documents and the words where it may start."""
        out: dict[int, set[tuple[int, int]]] = {}
        known = np.concatenate([[0], np.cumsum(words > _END)])
        for size, repetitions in self.classes:
            # A window within the limit holds most of the item's words; others need no walk.
            edits = int(self.share * 2 * size)
            ends = np.minimum(np.arange(len(words)) + size + edits, len(words))
            starts = np.flatnonzero(known[ends] - known[:-1] >= size - edits)
            for r in repetitions:
                at, codes = _walk(words, starts, r.seed, r.steps, r.codes)
                docs = np.searchsorted(bounds, at, "right") - 1
                for start, doc, code in zip(at.tolist(), docs.tolist(), codes.tolist()):
                    for item, offset, _ in (self.pieces[p] for p in r.pieces.get(code, ())):
                        out.setdefault(item, set()).add((doc, start - offset))
        return out

    def search(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, (item, first word, end word, edits) of the passages found."""
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        codes, first, held = [], 0, 0
        for n, text in enumerate(texts):
            words = words_of(text)
            words.append(None)
            codes.append(np.fromiter(map(self.ids.get, words, repeat(_UNKNOWN)), np.int64, len(words)))
            held += len(words)
            if held >= _WORDS_AT_ONCE or n == len(texts) - 1:
                together, bounds = np.concatenate(codes), np.cumsum([0, *map(len, codes)])
                for item, starts in self._candidates(together, bounds).items():
                    self._verify(item, sorted(starts), together, bounds, out, first)
                codes, first, held = [], n + 1, 0
        return [sorted(found, key=lambda m: (m[1], m[0])) for found in out]

    def _passages(self, item: int, words: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Edits, start and end of the item's passages between two words, the closest first."""
        target, limit = self.items[item], self.limits[item]
        parts = [(start, end)]
        while parts:
            start, end = parts.pop()
            text = words[start:end]
            # Each item word that the text lacks costs an edit.
            if len(text) < len(target) - limit or np.isin(target, text).sum() < len(target) - limit:
                continue
            edits, last = edit_distance(target, text, anywhere=True)
            if edits <= limit:
                length = edit_distance(target[::-1], text[:last][::-1])[1]
                yield edits, start + last - length, start + last
                parts += [(start, start + last - length), (start + last, end)]

    def _verify(self, item: int, starts: list[tuple[int, int]], words: np.ndarray, bounds: np.ndarray, out: list, first: int) -> None:
        """Add the item's passages that pass the exact check; of overlapping ones, the closest."""
        target = self.items[item]
        limit = self.limits[item]
        checked = []
        seen = (-1, 0)
        for doc, start in starts:
            end = int(bounds[doc + 1]) - 1
            if item in self.cut:
                # Starts that differ by no more than the limit are searched together.
                if seen[0] != doc or start > seen[1] + limit:
                    seen = (doc, start)
                    low, high = max(start - limit, int(bounds[doc])), min(start + len(target) + 3 * limit, end)
                    checked += [(*found, doc) for found in self._passages(item, words, low, high)]
                continue
            text = words[start:min(start + len(target) + limit, end)]
            # Each item word that the window lacks costs an edit.
            if np.isin(target, text).sum() >= len(target) - limit:
                edits, length = edit_distance(target, text)
                if edits <= limit:
                    checked.append((edits, start, start + length, doc))
        taken: list[tuple[int, int]] = []
        for edits, start, end, doc in sorted(set(checked)):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                out[first + doc].append((item, start - int(bounds[doc]), end - int(bounds[doc]), edits))


def leaked_passages(text: Column, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
                    max_edit_share: float = MAX_EDIT_SHARE, target_recall: float = TARGET_RECALL) -> Column:
    """Array of the benchmark passages in a text: item id, start_word, end_word and edits.

    An item is found where at most ``max_edit_share`` of its words are edited;
    case, punctuation and spacing don't count.  Null texts and texts without
    words hold none, and items without words are not searched for.  An item
    under MIN_ITEM_WORDS words is found wherever its words stand unedited.  Benchmarks of any size are searched in blocks of bounded
    size, one after the other for each batch of documents.
    """
    size = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    item = StructField("item_id", benchmark.schema[item_col].dataType)
    found = ArrayType(StructType([item, *(StructField(c, IntegerType()) for c in ("start_word", "end_word", "edits"))]))
    context = benchmark.sparkSession.sparkContext
    part = F.pmod(F.xxhash64(item_text_col), F.lit(blocks))
    out = []
    for block in range(blocks):
        rows = benchmark.filter(part == block).select(item_col, item_text_col).distinct().sort(item_text_col, item_col).collect()
        index = PassageIndex([r[1] for r in rows], max_edit_share, target_recall)
        out.append(_searcher(context.broadcast((index, [r[0] for r in rows])), found)(text))
    return F.concat(*out) if blocks > 1 else out[0]


def _searcher(shared: Broadcast, found: ArrayType):
    arrow = to_arrow_type(found)

    @F.arrow_udf(found)
    def search(texts: pa.Array) -> pa.Array:
        index, ids = shared.value
        return pa.array([[{"item_id": ids[item], "start_word": start, "end_word": end, "edits": edits}
                          for item, start, end, edits in passages] for passages in index.search(texts.to_pylist())], arrow)

    # Spark runs a deterministic function again for each filter on its result.
    return search.asNondeterministic()


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in ``documents``: doc_id, item_id, start_word, end_word, edits."""
    found = leaked_passages(F.col("text"), load_input(spark, data_dir, "benchmark"))
    return load_input(spark, data_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))
