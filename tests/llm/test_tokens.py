import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cellmirror.llm.jobs import tokenizer_file
from cellmirror.llm.tokens import WordIds, build_grammar, encode_texts, expand, expansion_lengths, load_tokenizer, read_ids, token_ids

TEXTS = [None, "", " ", "a", "one two  three", " lead", "trail ", "line\nbreak \n x", "it's 3,000 – ça va?", "the dogs' –. and (x). 5%, a's?! É*** ²., x٣.", "<|endoftext|> x", "again and again " * 300 + "end"]
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the tokenizer files")


def expected_ids(text):
    return [*load_tokenizer(tokenizer_file()).encode(text or "", add_special_tokens=False).ids, 0]


def test_distinct_words_encode_like_whole_texts():
    known = WordIds()
    for _ in range(2):  # the second time from the known words
        ids, counts = encode_texts(load_tokenizer(tokenizer_file()), pa.array(TEXTS), known)
        assert ids.tolist() == sum(map(expected_ids, TEXTS), [])
        assert counts.tolist() == [len(expected_ids(t)) for t in TEXTS]


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, list(range(50)) * 40, np.random.default_rng(1).integers(0, 9, 5000).tolist()])
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, np.uint32)
    first, rules, symbols = build_grammar(ids)
    assert expand(first, rules, symbols).tolist() == ids.tolist()
    lengths = expansion_lengths(first, rules).astype("<i8")
    block = {"first_rule": first, "rules": rules.tobytes(), "rule_lengths": lengths.tobytes(), "symbols": symbols.tobytes()}
    for start, count in [(0, len(ids)), (len(ids) // 3, len(ids) // 2), (max(len(ids) - 1, 0), min(len(ids), 1))]:
        assert read_ids(block, start, count).tolist() == ids[start : start + count].tolist()


def test_repeats_are_compressed():
    assert len(build_grammar(np.array(list(range(50)) * 400, np.uint32))[2]) < 20_000 / 4


def test_files_hold_all_documents_in_order(documents):
    rows = token_ids(documents(TEXTS).repartition(3), tokenizer_file()).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = expected_ids(text)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(documents):
    assert token_ids(documents([]), tokenizer_file()).count() == 0
