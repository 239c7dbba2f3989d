"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

Supports the "word BPE" kind: lower-cased text without white space, whose words
end in a marked symbol.  A text is split at white space, and only chunks not met
before are encoded: their words lie in one flat array of symbols, and each round
merges, in every word, all places of its lowest-ranked pair.  Ranks are found by binary search over the
sorted keys of all known pairs.

Characters that are newer than the Unicode tables of the ``regex`` module may be
split differently than by other implementations.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"  # file that the jobs use
# The split pattern of the vocabulary: English clitics, letters, single digits, others.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACES = regex.compile(r"\s+")
END = "</w>"
# Characters of text that one NumPy batch covers, about, and chunks a task remembers.
BATCH_CHARS = 1 << 20
MOST_CHUNKS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is printable Latin-1, else the next free one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@dataclass
class WordBpe:
    """Vocabulary and merge ranks as arrays; small enough for every worker."""

    tokens: list[str]
    special: dict[str, int]
    inner: np.ndarray  # id of each byte inside a word
    final: np.ndarray  # and as the last of a word
    pairs: np.ndarray  # sorted keys of the pairs that merge
    ranks: np.ndarray
    merged: np.ndarray  # id that each pair becomes
    # Token ids of the chunks met so far: their numbers, ids and bounds.
    known: dict[str, int] = field(default_factory=dict)
    flat: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @property
    def marked(self) -> list[str]:
        return [f"\0{s}" for s in self.special]

    @staticmethod
    def read(path: str) -> dict:
        """The fields of the class, from a vocabulary file."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, number in {**vocabulary, **special}.items():
            tokens[number] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        symbols = byte_symbols()
        return {"tokens": tokens, "special": special,
                "inner": np.array([vocabulary[s] for s in symbols], np.int64),
                "final": np.array([vocabulary[s + END] for s in symbols], np.int64),
                "pairs": keys[order], "ranks": order,
                "merged": np.array([vocabulary[a + b] for a, b in merges], np.int64)[order]}

    def _look_up(self, left: np.ndarray, right: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (the number of pairs if it never merges) and what it becomes."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        fits = same & (self.pairs[found] == keys)
        return np.where(fits, self.ranks[found], len(self.pairs)), self.merged[found]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words in one array, and the words' bounds in it."""
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(words))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        last = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words)), lengths)
        never = len(self.pairs)
        # At each symbol: the pair that it forms with the next one.
        rank, becomes = self._look_up(symbols, np.r_[symbols[1:], 0], np.r_[owner[1:] == owner[:-1], False][:len(owner)])
        done = [(owner[:0], symbols[:0])]
        while len(symbols):
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.r_[heads, len(owner)]))
            ended = lowest == never
            here = np.flatnonzero((rank == lowest) & ~ended)
            # Of places that overlap (the pair is one symbol twice), every
            # second one merges, counted from the left.
            run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
            here = here[(np.arange(len(here)) - np.repeat(run, np.diff(np.r_[run, len(here)]))) % 2 == 0]
            symbols[here] = becomes[here]
            done.append((owner[ended], symbols[ended]))
            keep, changed = ~ended, np.zeros(len(symbols), bool)
            keep[here + 1] = False
            changed[here] = True
            symbols, owner, rank, becomes, changed = (x[keep] for x in (symbols, owner, rank, becomes, changed))
            at = np.flatnonzero(changed | np.r_[changed[1:], False][:len(changed)])
            after = np.minimum(at + 1, len(symbols) - 1)
            rank[at], becomes[at] = self._look_up(symbols[at], symbols[after], (owner[at] == owner[after]) & (after > at))
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the token ids of new chunks."""
        # Lower-casing goes character by character: sigma has one form only.
        pieces = [PIECES.findall(c.replace("Σ", "σ").lower()) for c in chunks]
        ids, bounds = self.merge([p for found in pieces for p in found])
        ends = bounds[np.cumsum([0, *map(len, pieces)])]
        self.known.update(zip(chunks, range(len(self.starts) - 1, len(self.starts) - 1 + len(chunks))))
        self.starts = np.r_[self.starts, self.starts[-1] + ends[1:]]
        self.flat = np.r_[self.flat, ids.astype(np.int32)]

    def _forget(self) -> None:
        """Start the memory anew, with the special tokens alone."""
        self.known = dict(zip(self.marked, range(len(self.marked))))
        self.flat = np.array([self.special[m[1:]] for m in self.marked], np.int32)
        self.starts = np.arange(len(self.marked) + 1)

    def split(self, text: str) -> list[str]:
        """The chunks of a text between white space, with special tokens marked by a NUL."""
        if any(s in text for s in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [c for i, part in enumerate(parts) for c in ([f"\0{part}"] if i % 2 else self._chunks(part))]
        return self._chunks(text)

    @staticmethod
    def _chunks(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # str.split() also splits at these four, which the vocabulary takes for symbols.
        return SPACES.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many texts in one array, and the texts' bounds in it."""
        if not self.known or len(self.known) > MOST_CHUNKS:
            self._forget()
        split = [self.split(t) for t in texts]
        if new := list(set().union(*split).difference(self.known)):
            self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.r_[0, np.cumsum(lengths)]
        ids = self.flat[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], lengths)]
        return ids, ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of one text, joined as the vocabulary's decoder does: by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _slices(texts: list[str]) -> Iterator[slice]:
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > BATCH_CHARS:
            yield slice(first, i)
            first, chars = i, 0
        chars += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """Encode the text of every document, whole.

    ``vocabulary`` is the path of the vocabulary file; the session's driver
    reads it and workers get its arrays.  Returns doc_id and ids (an array of
    token ids), and with ``decoded`` also decoded, the text that decoding the
    ids gives.  NULL and blank texts have no tokens and decode to an empty
    text; rows keep their number, so repeated ids stay repeated.
    """
    parts = docs.sparkSession.sparkContext.broadcast(WordBpe.read(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(**parts.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for rows in _slices(texts):
                ids, bounds = coder.encode(texts[rows])
                columns = {"doc_id": batch.column("doc_id")[rows],
                           "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))}
                if decoded:
                    columns["decoded"] = pa.array([coder.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decoded)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode(read_table(spark, folder, "documents"), path, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
