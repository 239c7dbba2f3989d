"""Fill-in-the-middle examples against cutting whole texts in plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from quaylake.llm import fill_in_middle

# Odd rows: NULL, empty, one unit longer than many frames, characters of several bytes, a marker, a repeated row.
TEXTS = [(None, "no id at all"), (1, None), (2, ""), (3, "a"), (4, "letters" * 40), (5, "né é漢字🙂 x1!  " * 30), (6, "has <S> inside"),
         (7, "twice"), (7, "twice")] + [(i, f"Line {i}: some words, more.\n" * (i % 9)) for i in range(8, 120)]


def example(i: int | None, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    draw = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    one, two, three, four = (int(draw[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return i, len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if four % 100 < 20 else "psm"
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return i, len(units), form, len(prefix), len(middle), new


@pytest.mark.parametrize("frame", [1 << 16, 7, 50])
def test_examples(spark, monkeypatch, frame):
    monkeypatch.setattr(fill_in_middle, "FRAME", frame)
    stored = fill_in_middle.framed(spark.createDataFrame(TEXTS, "id long, text string"))
    rows = fill_in_middle.fill_in_middle(stored).collect()
    assert frame > 50 or max(len(r["frames"]) for r in rows) > 5

    def read(frames) -> str:  # joined frames are one zstandard file
        return zstandard.ZstdDecompressor().stream_reader(b"".join(map(bytes, frames)), read_across_frames=True).read().decode()

    assert sorted(((*r[:5], read(r["frames"])) for r in rows), key=repr) == sorted((example(i, t or "") for i, t in TEXTS), key=repr)
    originals = [(r["id"], read(fill_in_middle.original_order([bytes(f) for f in r["frames"]], r["form"]))) for r in rows]
    assert sorted(originals, key=repr) == sorted(((i, t or "") for i, t in TEXTS), key=repr)


def test_no_texts(spark):
    assert fill_in_middle.fill_in_middle(fill_in_middle.framed(spark.createDataFrame([], "id long, text string"))).count() == 0
