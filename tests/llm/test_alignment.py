import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadweave.llm.alignment import BYTE_FILE, PIECE_FILE, alignment_digests

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]
#: Made up: odd white space, characters of several bytes, some of them beyond the piece model, and one it changes.
TEXTS = [None, "", " ", "a", "  two  spaces ", "It's 12 o'clock,  isn't it?\n\n  yes\t", "日本 語🙂 x　 y ｱ z 𓀀𓀁 é", "a ▁ b", "a\x00b",
         "<|endoftext|> <s> <0x41> </s>", "plain words and plain words", "plain words and plain words", "x" * 3000, "word " * 4000]


def _plain(text, a, b):
    """Groups by walking over both token lists, with each token's bytes taken on its own."""
    if not text:
        return []
    whole = (" " + text).encode()
    left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    sizes = [len(a.id_to_token(i)) for i in left]  # one character a byte
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
              for i in right]
    if b"".join(pieces) != whole:
        return []
    groups, at, end_a, end_b, one, two = [], 0, 0, 0, [], []
    for i, size in zip(left, sizes):
        one, end_a = one + [i], end_a + size
        while end_b < end_a:
            two, end_b, at = two + [right[at]], end_b + len(pieces[at]), at + 1
        if end_a == end_b:
            groups.append((one, two))
            one, two = [], []
    return groups


def test_equals_walking_over_both_token_lists(documents):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    expected = {i: _plain(text, a, b) for i, text in enumerate(TEXTS)}
    links = {i: [(one[-1], two[-1]) for one, two in groups] for i, groups in expected.items()}
    counts = Counter(link for found in links.values() for link in found)
    most = {b_id: max(n for (_, other), n in counts.items() if other == b_id) for _, b_id in counts}
    rows = alignment_digests(documents([(i, text, None, None) for i, text in enumerate(TEXTS)]), *FILES).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        groups, mine = expected[row["doc_id"]], links[row["doc_id"]]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert row.asDict() == {
            "doc_id": row["doc_id"], "n_a": sum(len(one) for one, _ in groups), "n_b": sum(len(two) for _, two in groups),
            "n_groups": len(groups), "n_links": len(mine), "n_best": sum(counts[x] == most[x[1]] for x in mine),
            "count_sum": sum(counts[x] for x in mine),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if text else ""}


def test_no_rows(documents):
    assert alignment_digests(documents([]), *FILES).count() == 0
