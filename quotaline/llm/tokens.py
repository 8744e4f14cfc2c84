"""Token ids from tokenizer files, and blocks of rows with a bounded amount of text."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

# How byte-level BPE vocabularies split text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ship(spark: SparkSession, path: str) -> str:
    """Give every executor a copy of a file; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def shipped(name: str) -> str:
    """The executor's copy of a shipped file."""
    return SparkFiles.get(name)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_bytes(spec: str) -> dict[int, bytes]:
    """The bytes of each ordinary token of a byte-level BPE tokenizer."""
    model, letters = json.loads(spec), byte_letters()
    added = {t["content"] for t in model.get("added_tokens", [])}
    return {number: bytes(letters[c] for c in token)
            for token, number in model["model"]["vocab"].items() if token not in added}


def encoder(spec: str, added_tokens: bool = True) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, for a tokenizer given by its JSON.

    With ``added_tokens``, the strings of added tokens in a text become those tokens, as
    the tokenizers library does by default; without, they are ordinary text. Plain
    byte-level BPE runs through tiktoken, which gives the same ids with less work.
    """
    model = json.loads(spec)
    pre, added = model.get("pre_tokenizer") or {}, model.get("added_tokens", [])
    if (model["model"]["type"] == "BPE" and not model.get("normalizer") and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True) and not pre.get("add_prefix_space")
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
        import tiktoken

        ranks = {token: number for number, token in vocabulary_bytes(spec).items()}
        letters = byte_letters()
        merged = [ranks[bytes(letters[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))]
                  for m in model["model"]["merges"]]
        if merged == sorted(merged):  # ids in the order of the merges
            special = {t["content"]: t["id"] for t in added} if added_tokens else {}
            words = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
            return lambda text: (words.encode(text, allowed_special="all") if any(s in text for s in special)
                                 else words.encode_ordinary(text))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = not added_tokens
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def text_blocks(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``limit`` bytes of text; a longer text can stand alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        if stop > start:
            yield batch.slice(start, stop - start)
