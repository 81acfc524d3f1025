import hashlib
import os

import numpy as np
import tiktoken

from threadweave.llm import tokens

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
#: Made up to reach every branch of the split pattern, long words and scripts of several bytes a letter.
TEXTS = [None, "", " ", "a", "It's 12 o'clock,  isn't it?\n\n  yes\t", "<|endoftext|>", "x" * 5000, "é中文 عربى 🙂🙂  z",
         "the the the", " \r\n   end  ", "0" * 300 + " " * 300, "the the the"]


def test_ids_and_bytes_equal_the_library(documents):
    encoder = tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(RANK_FILE),
                                special_tokens={})
    table = documents([(i, text, None, None) for i, text in enumerate(TEXTS)])
    rows = tokens.decode(tokens.encode(table, RANK_FILE), RANK_FILE).collect()
    digests = {row["doc_id"]: row for row in tokens.token_digests(table, RANK_FILE).collect()}
    assert len(rows) == len(digests) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["token_ids"] == encoder.encode_ordinary(text)
        assert row["decoded"] == text.encode()
        ids = np.array(row["token_ids"], "<u4").tobytes()
        assert digests[row["doc_id"]]["ids_sha256"] == hashlib.sha256(ids).hexdigest()


def test_no_rows(documents):
    assert tokens.token_digests(documents([]), RANK_FILE).count() == 0
