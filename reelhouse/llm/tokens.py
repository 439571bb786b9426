"""Token ids of whole texts under a byte-pair vocabulary.

The vocabulary is the file ``byte_bpe_50k.tiktoken`` in the folder that the
environment variable ``TOKENIZER_DIR`` names.  Only the session that builds a
query reads it; tasks receive it with their code.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.words import utf8

if TYPE_CHECKING:
    from tiktoken import Encoding

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 50256
# The pattern's engine runs out of stack on about a million spaces in a row.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def read_vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(vocabulary: bytes) -> Encoding:
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("flat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, encoder: Encoding) -> list[int]:
    """The ids of a text of any length, without an end token."""
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        # As in the pattern, the last space belongs to the word after it.
        end = blank.end() - (blank.end() < len(text))
        ids += encoder.encode_ordinary(text[at:blank.start()]) + encoder._encode_single_piece(text[blank.start():end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def _encoded(docs: DataFrame, kind: str) -> DataFrame:
    vocabulary = read_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        for batch in batches:
            ids = (encode(text.as_py().decode("utf-8", "replace"), encoder) for text in batch.column("text"))
            tokens = (pa.array([len(x) for x in ids], pa.int64()) if kind == "long"
                      else pa.array([np.array(x, dtype=np.uint16).tobytes() for x in ids], pa.binary()))
            yield pa.record_batch([batch.column("doc_id"), tokens], ["doc_id", "tokens"])
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, f"doc_id long, tokens {kind}")


def token_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` for every row of ``docs``: 16-bit ids as bytes; NULL texts have none."""
    return _encoded(docs, "binary")


def token_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` for every row of ``docs``: the number of tokens; NULL texts have 0."""
    return _encoded(docs, "long")
