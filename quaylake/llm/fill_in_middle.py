"""Fill-in-the-middle examples from texts kept as seekable compressed frames.

A text is stored once as independent zstandard frames.  Each frame knows how many
units (runs of A-Z and a-z, or single other characters) and how many characters
come before it.  To cut a text after a number of units, only the frame in which
the cut falls is decompressed; all others move to their new place as they are.
The transformed text is again a list of frames, which joined form one valid
zstandard file, and is read frame by frame for digests.  New draws, for another
epoch say, start from the same stored frames.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.byte_text import byte_slices
from quaylake.llm.tables import read_table, stored

FRAME = 1 << 16  # bytes of text in a frame
LEVEL = 3  # of compression
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

FRAMED = "id long, n long, n_chars long, marked boolean, units_before array<long>, chars_before array<long>, frames array<binary>"
ARRANGED = "id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def unit_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 text start a character, and which start a unit."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    character = (data & 0xC0) != 0x80
    within = np.zeros(len(data), bool)
    within[1:] = letter[1:] & letter[:-1]
    return character, character & ~within


def _framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    for batch in batches:
        rows = []
        for _, _, data, bounds in byte_slices(batch.column("text")):
            character, unit = unit_starts(data)
            unit[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
            characters, units = np.r_[0, np.cumsum(character)], np.r_[0, np.cumsum(unit)]
            whole = data.tobytes()
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                cuts = list(range(a, b, FRAME))
                for i, cut in enumerate(cuts):
                    while not character[cut]:
                        cut -= 1
                    cuts[i] = cut
                text = whole[a:b]
                rows.append((units[b] - units[a], characters[b] - characters[a], any(m in text for m in (PREFIX, SUFFIX, MIDDLE)),
                             units[cuts] - units[a] if cuts else [], characters[cuts] - characters[a] if cuts else [],
                             [compress(whole[x:y]) for x, y in zip(cuts, [*cuts[1:], b])]))
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns],
                                         ["id", "n", "n_chars", "marked", "units_before", "chars_before", "frames"])


def framed(texts: DataFrame) -> DataFrame:
    """Store the texts (columns id and text) as frames, to draw examples from.

    NULL is an empty text, which has no frames.  ``marked`` tells whether a text
    holds one of the markers.
    """
    return stored(texts.select("id", "text").mapInArrow(_framed, FRAMED), "frames")


class Cutter:
    """Cuts framed texts; one for each task, as it keeps zstandard's working memory."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self.read = zstandard.ZstdDecompressor().decompress

    def place(self, row: dict, unit: int) -> tuple[int, int, int]:
        """Frame and byte in it at which a unit starts, and the characters before."""
        frames, before = row["frames"], row["units_before"]
        if unit == row["n"]:
            return len(frames), 0, row["n_chars"]
        k = bisect_right(before, unit) - 1
        character, starts = unit_starts(np.frombuffer(self.read(frames[k]), np.uint8))
        # A frame may begin within a unit, so its own units are counted from its end.
        end = before[k + 1] if k + 1 < len(before) else row["n"]
        at = int(np.flatnonzero(starts)[unit - end])
        return k, at, row["chars_before"][k] + int(character[:at].sum())

    def between(self, frames: list[bytes], start: tuple, end: tuple) -> list[bytes]:
        """The text from one place to another, as frames."""
        (i, a, _), (j, b, _) = start, end
        if i == j:
            return [self.compress(self.read(frames[i])[a:b])] if a < b else []
        first = self.compress(self.read(frames[i])[a:]) if a else frames[i]
        return [first, *frames[i + 1:j], *([self.compress(self.read(frames[j])[:b])] if b else [])]


def _arranged(plain_from: int, suffix_first_below: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter()
        prefix_mark, suffix_mark, middle_mark = ([cutter.compress(m)] for m in (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                n, frames = row["n"], row["frames"]
                one, two, three, four = (int(row["draw"][i:i + 8], 16) for i in (0, 8, 16, 24))
                if not n or row["marked"] or three % 100 >= plain_from:
                    rows.append((n, "plain", None, None, frames))
                    continue
                cuts = sorted((one % (n + 1), two % (n + 1)))
                first, second = (cutter.place(row, c) for c in cuts)
                prefix = prefix_mark + cutter.between(frames, (0, 0, 0), first)
                middle = cutter.between(frames, first, second)
                suffix = suffix_mark + cutter.between(frames, second, (len(frames), 0, 0))
                form, head = ("spm", suffix + prefix) if four % 100 < suffix_first_below else ("psm", prefix + suffix)
                rows.append((n, form, first[2], second[2] - first[2], head + middle_mark + middle))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns],
                                             ["id", "n", "form", "prefix_chars", "middle_chars", "frames"])
    return run


def fill_in_middle(frames: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Cut each framed text in three and move its middle to the end.

    Of 100 texts, about ``rate`` are transformed; of these, ``suffix_first`` in 100
    start with their suffix (form spm), the others with their prefix (psm).  Empty
    texts and texts with a marker stay plain.  Draws depend on seed and id alone:
    repeated rows are cut alike, and so are all rows without an id.

    Returns id, n (units), form, prefix_chars and middle_chars (NULL if plain), and
    the new text as frames.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return frames.withColumn("draw", draw).mapInArrow(_arranged(rate, suffix_first), ARRANGED)


def original_order(frames: list[bytes], form: str) -> list[bytes]:
    """The frames of the text that a transformed one was made from."""
    if form == "plain":
        return frames
    read = zstandard.ZstdDecompressor().decompress
    sections: dict[bytes, list[bytes]] = {}
    for frame in frames:
        # Only a frame of a marker's length can be one, and no text with a marker is transformed.
        mark = read(frame) if zstandard.frame_content_size(frame) == len(PREFIX) else None
        if mark in (PREFIX, SUFFIX, MIDDLE):
            section = sections.setdefault(mark, [])
        else:
            section.append(frame)
    return sections[PREFIX] + sections[MIDDLE] + sections[SUFFIX]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = zstandard.ZstdDecompressor().decompress

    def digest(frames: list[bytes]) -> str:
        found = hashlib.sha256()
        for frame in frames:
            found.update(read(frame))
        return found.hexdigest()

    for batch in batches:
        frames, forms = batch.column("frames").to_pylist(), batch.column("form").to_pylist()
        kept = [batch.column(c) for c in ("id", "n", "form", "prefix_chars", "middle_chars")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(map(digest, frames), pa.string()), pa.array(map(digest, map(original_order, frames, forms)), pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])


def examples_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, cuts and digests of the
    new text and of the original rebuilt from it."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return fill_in_middle(framed(docs)).mapInArrow(
        _digests, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
