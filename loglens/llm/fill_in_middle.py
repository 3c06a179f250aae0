"""Rearrange texts so that a language model learns to fill in their middle.

A text is cut twice and written with its middle last.  Cuts fall between units (words of
ASCII letters, and every other character), so they are drawn as ranks of units but needed as
positions of characters.  An indexable skip list gives one for the other: its lanes carry how
many units and how many characters each link passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
# Links of a lane that one link of the lane above passes.
STEP = 16


class SkipList:
    """The units of one text, to be found by rank."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = (codes | 32) - 97 < 26
        starts = np.flatnonzero(~(letters & np.concatenate([[False], letters[:-1]])))
        chars = np.diff(starts, append=len(codes))
        lane = np.stack([np.ones_like(chars), chars])
        self.units, self.lanes = len(starts), [lane]
        while lane.shape[1] > STEP:
            lane = np.add.reduceat(lane, np.arange(0, lane.shape[1], STEP), axis=1)
            self.lanes.append(lane)

    def chars_before(self, rank: int) -> int:
        """The characters before the unit of this rank, counted from 0; those of the text for the rank after the last."""
        link = units = chars = 0
        for lane in reversed(self.lanes):
            link *= STEP
            while link < lane.shape[1] and units + lane[0, link] <= rank:
                units += int(lane[0, link])
                chars += int(lane[1, link])
                link += 1
        return chars


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Units of each text, and the characters before two cuts of it that are drawn by two numbers."""
    for texts, *draws in batches:
        rows = []
        for text, a, b in zip(texts, *(d.to_pylist() for d in draws)):
            units = SkipList(text.as_py())
            cuts = sorted(draw % (units.units + 1) for draw in (a, b))
            rows.append((units.units, *map(units.chars_before, cuts)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "first", "second"])


def fill_in_middle(text: Column, key: Column, epoch: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """A text with its middle last: a struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's units.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``, the text as it is: for a share of all texts, for those that hold a marker
    themselves, and for empty ones.  NULL is an empty text.  The lengths count code points and are
    NULL for plain texts.  All draws depend on ``key`` and ``epoch`` alone, so a run can be repeated
    and another epoch cuts the same text elsewhere; rows that have no key share one draw.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    plain = (text == "") | text.rlike(MARKERS) | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")

    def arranged(x: Column) -> Column:
        cuts, form = x["cuts"], x["form"]
        part = lambda start, end: F.substring(text, start + 1, end - start)
        prefix, middle = part(F.lit(0), cuts["first"]), part(cuts["first"], cuts["second"])
        suffix = part(cuts["second"], F.char_length(text))
        first = F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix)).otherwise(
            F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix)
        )
        cut = form != "plain"
        return F.struct(
            cuts["n"].alias("n"),
            form.alias("form"),
            F.when(cut, cuts["first"]).alias("prefix_chars"),
            F.when(cut, cuts["second"] - cuts["first"]).alias("middle_chars"),
            F.when(cut, F.concat(first, F.lit(MIDDLE), middle)).otherwise(text).alias("output"),
        )

    drawn = F.struct(_cuts(text, draw(0), draw(1)).alias("cuts"), form.alias("form"))
    return F.transform(F.array(drawn), arranged)[0]


def restore_order(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` gave ``output`` and ``form`` for; an empty one for NULL."""
    parts = F.split(output, MARKERS)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = lambda form: F.concat(*[F.get(parts, F.lit(i)) for i in order[form]])
    return F.when(form == "psm", joined("psm")).when(form == "spm", joined("spm")).otherwise(output)
