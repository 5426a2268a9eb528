"""Token counting with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fleetwake.llm.text import as_bytes, iter_slices

# Pre-tokenization pattern that the 50k byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct word is tokenized once per batch, so larger batches save more work.
_MAX_BATCH_BYTES = 16 * 1024 * 1024


def default_vocabulary() -> Path:
    """Return the path of the rank file in the directory given by ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Build a tokenizer without special tokens from the contents of a ``.tiktoken`` file."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(text: Column, vocabulary: str | Path | None = None) -> Column:
    """Return the exact token count of the full text, or 0 for null.

    ``vocabulary`` is a local rank file. Its contents are shipped in the task closure, so executors
    do not need their own copy.
    """
    rank_file = Path(vocabulary or default_vocabulary()).read_bytes()

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(rank_file)
        for texts in batches:
            counts = [
                _count_tokens(encoding, chunk)
                for chunk in iter_slices(texts, _MAX_BATCH_BYTES)
            ]
            yield pa.array(np.concatenate(counts), pa.int64())

    return arrow_udf(count, "long")(text)


def _count_tokens(encoding: tiktoken.Encoding, batch: pa.Array) -> np.ndarray:
    """Count the tokens in each text, tokenizing each distinct word only once.

    Splitting into words is safe because no token spans a visible ASCII character and a following
    space.
    """
    texts = list(as_bytes(batch))
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    distinct_words = (
        word.decode(errors="replace") for word in words.dictionary.to_numpy(False)
    )
    tokens_per_word = np.fromiter(
        map(len, map(encoding.encode_ordinary, distinct_words)), np.int64
    )
    cumulative_tokens = np.concatenate(
        [[0], tokens_per_word[words.indices.to_numpy()].cumsum()]
    )
    return np.diff(cumulative_tokens[np.searchsorted(offsets, text_offsets)])
