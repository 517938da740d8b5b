from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotlens.llm import tokens
from depotlens.llm.tokens import DocumentEncoder

FRAGMENTS = [
    *"aAsZ7.,;:!?'|<>éÉΣİ×你😀́ \u0085 　\x00\x1c\t\r",
    *[" ", " ", "  ", "\n", "\n", "\n\n", "the", "'ll", "<|endoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("literal_specials", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(
    spark, tokenizer_dir, name, literal_specials
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    tokenizer.encode_special_tokens = literal_specials
    encoder = DocumentEncoder(spark, f"{tokenizer_dir}/{name}", 2, literal_specials)

    @given(TEXTS)
    @settings(max_examples=300, deadline=None)
    def check_encoding(texts):
        assert_matches_reference_tokenizer(encoder, tokenizer, texts)

    check_encoding()


def test_full_cache_does_not_affect_encoding(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 30)
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder = DocumentEncoder(spark, tokenizer_path, 2)
    for texts in (["one two"], ["one two three four", ""], ["four two"]):
        assert_matches_reference_tokenizer(
            encoder, Tokenizer.from_file(tokenizer_path), texts
        )


def test_unknown_tokenizer_falls_back_to_full_text_encoding(
    spark, tokenizer_dir, tmp_path
):
    config = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tokenizer_path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    encoder = DocumentEncoder(spark, str(tokenizer_path), 2)
    assert_matches_reference_tokenizer(
        encoder, Tokenizer.from_file(str(tokenizer_path)), ["One, two.\nThree", ""]
    )
