import os
import random

import numpy as np
import pytest

from claimscope.llm.tokens import TreeEncoder, with_decoded_bytes, with_token_ids

PIECES = [" ", "  ", "\n", "\t", "a", "the", "'s", "'", "12", "é", "!!", "　", "\x1c", "漢字", "x" * 30, "\r\n", "🙂"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_joined_pieces_equal_one_pass(ranks):
    encoder, draw = TreeEncoder(ranks, leaf=4), random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 40)))
        ids = encoder.encode(text)
        assert ids == encoder._bpe.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_000, " " * 1_500_000, "\n" * 50_000 + "x", "no " * 100_000])
def test_very_long_runs(ranks, text):
    encoder = TreeEncoder(ranks)
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_rows_round_trip(odd_documents, no_documents, ranks):
    coded = with_decoded_bytes(with_token_ids(odd_documents, ranks), ranks)
    for row in coded.collect():
        assert bytes(row.decoded) == (row.text or "").encode()
        assert len(row.token_ids) == 4 * len(TreeEncoder(ranks).encode(row.text)) if row.doc_id < 4 else True
        assert np.frombuffer(row.token_ids, "<u4").max(initial=0) < 50256
    both = with_token_ids(odd_documents, ranks, decoded_col="copy")
    assert both.columns.count("copy") == 1 and all(bytes(r.copy) == (r.text or "").encode() for r in both.collect())
    assert with_token_ids(no_documents, ranks).count() == 0
