"""Token counts against the tokenizer library, and merging by hand."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from shelfscope.llm import tokens


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_are_those_of_the_library(spark, vocabulary):
    texts = [
        None, "", " ", "  two  spaces ", "it's we'll THEY'RE", "línea\n\n\tnueva \r\n fin", "価格は 1234567円 です", "🛒🛒🛒 ok", "a" * 5000,
        "before  <|endoftext|>  after<|endoftext|>", "<|endoftext", "x y z\x1c\x85", "١٢٣ ½ Ⅷ", "".join(map(chr, range(1, 2000))),
        " ".join(f"word{i} Wört{i}," for i in range(3000)),
    ]
    rows = [(i, t, "clash") for i, t in enumerate([*texts, texts[4]])]
    found = tokens.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), vocabulary).collect()
    library = Tokenizer.from_file(vocabulary)
    expected = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    assert {tuple(x) for x in found} == expected and len(found) == len(rows)


def test_lowest_rank_merges_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("a", "a"): 3}
    assert tokens.merged_length(list("abc"), ranks) == 1
    assert tokens.merged_length(list("abab"), ranks) == 2
    assert tokens.merged_length(list("aaaaa"), ranks) == 3
    assert tokens.merged_length([], ranks) == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
