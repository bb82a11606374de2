"""Tests that compare cached token counts with counts from the tokenizer libraries."""

import os
from pathlib import Path

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retrolens.llm import queries
from retrolens.llm.token_counts import count_tokens, read_tokenizer
from retrolens.operators import skew
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows

SPECIAL_TEXTS = [
    "a<|endoftext|>b <|ENDOFTEXT|> <s>",
    "it 's  it's\ńe é ΟΔΟΣ 2024\x1f\x85x",
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(tokenizer_path(name)))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name, ignores_spacing",
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_reference_tokenizer_on_edge_case_rows(
    spark, tmp_path, name, ignores_spacing
):
    rows = make_edge_case_rows(SPECIAL_TEXTS)
    reference_counter = load_reference_token_counter(name)
    tokenizer = read_tokenizer(tokenizer_path(name), ignores_spacing)
    result = count_tokens(
        documents(spark, rows, ["digest", "n_tokens", "id"]), tokenizer, str(tmp_path)
    )
    assert_rows(
        result.counts,
        [
            (doc_id, len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in rows
        ],
    )


def test_token_count_query_matches_reference_tokenizer(spark, small):
    docs_pdf = pd.read_parquet(f"{small}/documents.parquet")
    reference_counter = load_reference_token_counter("word_bpe_49k.json")
    expected_counts = zip(
        docs_pdf.doc_id,
        docs_pdf.text.str.encode("utf-8").map(len),
        docs_pdf.text.map(reference_counter),
    )
    assert_rows(
        queries.cached_token_counts(spark, small),
        [(*row, row[2] > 2048) for row in expected_counts],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_only_distinct_cache_misses_are_encoded(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    default_tokenizer = read_tokenizer(
        tokenizer_path("word_bpe_49k.json"), ignores_spacing=True
    )

    def run_count(*texts, tokenizer=default_tokenizer):
        result = count_tokens(
            documents(spark, list(enumerate(texts))), tokenizer, str(tmp_path)
        )
        return result.encoded, [row.n_tokens for row in sorted(result.counts.collect())]

    assert run_count("a cat", " a\n cat ", "dog") == (2, [2, 2, 1])
    assert run_count("dog", "a big dog") == (1, [1, 3])
    assert run_count("a cat") == (0, [2])
    assert run_count(
        "a cat",
        tokenizer=default_tokenizer._replace(content=default_tokenizer.content + b"\n"),
    ) == (1, [2])


def test_duplicate_cache_entries_do_not_change_results(spark, tmp_path):
    tokenizer = read_tokenizer(tokenizer_path("piece_bpe_32k.model"))
    docs_df = documents(spark, [(1, "dog")])
    expected = count_tokens(docs_df, tokenizer, str(tmp_path)).counts.collect()
    for part_file in list(tmp_path.glob("*/*.parquet")):
        part_file.with_name(f"again-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )
    assert_rows(count_tokens(docs_df, tokenizer, str(tmp_path)).counts, expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = count_tokens(
        documents(spark, []),
        read_tokenizer(tokenizer_path("piece_bpe_32k.model")),
        str(tmp_path),
    )
    assert (result.encoded, result.counts.collect()) == (0, [])


def test_incompatible_tokenizer_raises():
    with pytest.raises(ValueError, match="depend on white space"):
        read_tokenizer(tokenizer_path("byte_bpe_50k.json"), ignores_spacing=True)
    with pytest.raises(ValueError, match="must end in"):
        read_tokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))
