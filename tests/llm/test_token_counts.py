"""Counts must equal those of the tokenizer library on whole texts, wherever the texts are split."""

import os

import pytest

from daqflow.llm.token_counts import count_texts

TEXTS = [None, "", " ", "  two  spaces ", "a b", "one\ntwo three", "▁ mark ▁x y", "<s> </s> <unk>", "漢字 é 🙂", "word " * 5000, "x" * 3000, "tab\tand  more\n\n end ", "a b"]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_split_texts_have_as_many_tokens(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        expected = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in TEXTS]
    else:
        from tokenizers import Tokenizer

        expected = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False)) for t in TEXTS]
    assert count_texts(TEXTS, path) == expected
    assert count_texts(TEXTS, path, batch_bytes=10) == expected
