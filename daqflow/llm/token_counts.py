"""Token counts of whole texts with public tokenizers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that go to the tokenizer at once.
BATCH_BYTES = 1 << 20
#: One space between two other characters. No piece of a vocabulary that marks word starts reaches across it, and the mark
#: that the tokenizer puts in front of a text stands for it.
BOUNDARY = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


@lru_cache(maxsize=4)
def counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether texts may be split at BOUNDARY."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], False
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model, spec = SentencePieceProcessor(model_file=path), sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model.serialized_model_proto())
    rules = spec.normalizer_spec
    plain = rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    safe = plain and not any("▁" in p.piece.lstrip("▁") or p.type == 4 for p in spec.pieces)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], safe


def count_texts(texts: list[str | None], path: str, batch_bytes: int = BATCH_BYTES) -> list[int]:
    """Token count of each text; 0 for null.

    Texts are cut at safe boundaries where the tokenizer has any. Pieces that repeat within a batch are encoded once, and
    batches hold about ``batch_bytes`` bytes however long the texts are.
    """
    encode, safe = counter(path)
    out, waiting, size = [0] * len(texts), {}, 0

    def flush() -> None:
        for counts, n in zip(waiting.values(), encode(list(waiting))):
            for row, times in counts.items():
                out[row] += n * times
        waiting.clear()

    for row, text in enumerate(texts):
        for piece in (BOUNDARY.split(text) if safe else [text]) if text else []:
            if piece not in waiting:
                waiting[piece] = {}
                size += len(piece)
            waiting[piece][row] = waiting[piece].get(row, 0) + 1
            if size >= batch_bytes:
                flush()
                size = 0
    flush()
    return out


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens (long) that the tokenizer in the file ``path`` makes of each text, without special tokens.

    ``path`` must exist on every executor. Null and empty texts have no tokens.
    """

    @F.pandas_udf("long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(count_texts(list(texts), path), dtype="int64")

    return counted(text)
