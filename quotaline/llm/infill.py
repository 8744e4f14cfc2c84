"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into units: runs of letters, and single other characters. Two random
cuts between units give a prefix, a middle and a suffix, which are written in another
order behind markers. All steps run on whole Arrow arrays: the units of a batch are
flattened with the row they came from, numbered within it, filtered by the part they
belong to, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.tokens import text_blocks

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 4 << 20  # text whose units a task holds at a time

# A unit in UTF-8; the byte after each unit never occurs in UTF-8.
_UNIT = rb"([A-Za-z]+|[\x00-\x40\x5b-\x60\x7b-\x7f]|[\xc0-\xff][\x80-\xbf]*)"
_END = b"\xff"


def draws(seed: int, id_col: str) -> list[Column]:
    """Four random numbers below 2^32 that depend on the seed and the id alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _rearrange(plain: int, suffix_first: int):
    def parts(text: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
        """The number of units of each text, and its prefix, middle and suffix."""
        marked = pc.replace_substring_regex(text.cast(pa.binary()), pattern=_UNIT, replacement=rb"\1" + _END)
        lists = pc.split_pattern(marked, pattern=_END)
        units, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(units), 0)  # the last end mark has nothing behind it
        units, row = units.filter(real), row.filter(real).to_numpy()
        n = np.bincount(row, minlength=len(text))
        place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
        cuts = np.sort([one % (n + 1), two % (n + 1)], axis=0)
        part = (place >= cuts[0][row]).astype(np.int8) + (place >= cuts[1][row])

        def joined(which: int) -> pa.Array:
            chosen = part == which
            ends = np.cumsum(np.bincount(row[chosen], minlength=len(text)))
            own = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), units.filter(pa.array(chosen)))
            return pc.binary_join(own, b"").cast(pa.string())

        return n, [joined(i) for i in range(3)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (block for batch in batches for block in text_blocks(batch, "text", BLOCK_BYTES)):
            text = pc.fill_null(rows.column("text"), "")
            one, two, three, four = (rows.column(f"h{i}").to_numpy() for i in range(4))
            n, (prefix, middle, suffix) = parts(text, one, two)
            marked = pc.match_substring_regex(text, "|".join(MARKERS))
            whole = pc.or_(marked, pa.array((n == 0) | (three % 100 >= 100 - plain)))
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            late = pa.array(four % 100 < suffix_first)
            moved = pc.invert(whole)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n, pa.int64()), pc.if_else(whole, "plain", pc.if_else(late, "spm", "psm")),
                 *(pc.if_else(moved, pc.utf8_length(part).cast(pa.int64()), None) for part in (prefix, middle)),
                 pc.if_else(whole, text, pc.if_else(late, spm, psm))],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange every whole text; returns one row per input row.

    ``plain`` percent of the texts stay as they are, as do empty texts and texts that
    hold a marker. Of the others, ``suffix_first`` percent become suffix, prefix, middle (form
    ``spm``) and the rest prefix, suffix, middle (``psm``). The cuts depend on the seed and the
    id, so a rerun gives the same result. Returns id, ``n`` (units), ``form``, the characters of the
    prefix and the middle (null if plain) and ``output``. Null texts count as empty,
    repeated rows give equal rows, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *(h.alias(f"h{i}") for i, h in enumerate(draws(seed, id_col))))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_rearrange(plain, suffix_first),
                           f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_col)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    parts = F.split(output, "|".join(MARKERS))  # the first one is empty
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
