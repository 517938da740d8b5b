"""Tests for the ONNX encoder, using a stub model that maps each token to a fixed embedding."""

from __future__ import annotations

import hashlib
import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from depotlens.embedding.columns import embed
from depotlens.embedding.sentence_model import ModelRegistry
from depotlens.plans import ingestion, question_search, rankings
from tests.feeds import make_rows, write_feeds
from tests.plain import make_df

# The padding embedding is deliberately large so that tests fail if it is included in pooling.
TOKEN_EMBEDDINGS = {
    "[PAD]": [99, 99, 99],
    "[UNK]": [0, 0, 1],
    "[CLS]": [0, 0, 0],
    "[SEP]": [0, 0, 0],
    "late": [1, 0, 0],
    "tardy": [1, 0, 0],
    "prompt": [0, 1, 0],
}


def encode_protobuf(*fields: tuple) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(number: int, value) -> bytes:
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


def build_lookup_model(token_embeddings: dict = TOKEN_EMBEDDINGS) -> bytes:
    """Build an ONNX model with a single Gather node that maps int64 token ids to float vectors."""
    table = np.array(list(token_embeddings.values()), "<f4")
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf(
                (1, len(table)), (1, 3), (2, 1), (8, b"table"), (9, table.tobytes())
            ),
        ),
        (
            11,
            encode_protobuf(
                (1, b"input_ids"), (2, encode_protobuf((1, encode_protobuf((1, 7)))))
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, b"tokens"), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
            ),
        ),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture(scope="module")
def model_store(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("store")
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: i for i, token in enumerate(TOKEN_EMBEDDINGS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.enable_truncation(4)
    tokenizer.save(str(folder / "tokenizer.json"))
    (folder / "model.onnx").write_bytes(build_lookup_model())
    return str(folder)


@pytest.fixture(scope="module")
def registry(spark, model_store, tmp_path_factory) -> ModelRegistry:
    registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("registry")))
    for _ in range(2):
        registry.register("tiny", model_store, window=8)
    return registry


def test_model_is_registered_once_with_checksum(registry):
    (entry,) = registry.models().collect()
    assert (entry.model_name, entry.dimension) == ("tiny", 3)
    assert entry.content_sha256 == hashlib.sha256(build_lookup_model()).hexdigest()
    with pytest.raises(KeyError):
        registry.encoder("other")


def test_pooling_covers_all_windows_and_excludes_padding(spark, registry):
    texts = ["late " * 300 + "prompt " * 400, "late", "霧", "", " ", None]
    df = make_df(spark, "text string", zip(texts)).coalesce(1)
    vectors = [
        row[0] for row in df.select(embed("text", registry.encoder("tiny"))).collect()
    ]
    assert vectors == [
        pytest.approx([0.6, 0.8, 0]),
        [1, 0, 0],
        [0, 0, 1],
        None,
        None,
        None,
    ]


def test_sentence_model_search_matches_synonym(spark, registry, model_store, tmp_path):
    source = write_feeds(
        tmp_path,
        user_questions=make_rows("question_id question_text", (7, "late")),
        shipment_reports=make_rows("report_id report_text", (1, "prompt"), (2, "tardy"))
        * 2,
    )
    hits_df = question_search.run_semantic_search(
        spark, source, encoder=registry.encoder("tiny")
    )
    assert [tuple(hit) for hit in hits_df.collect()] == [("report_euclidean", 1, 2, 0)]
    embeddings_df = ingestion.embed_with_sentence_model(spark, source, model_store)
    assert sorted(map(tuple, embeddings_df.collect())) == [
        ("shipment_reports", 1, [0, 1, 0]),
        ("shipment_reports", 2, [1, 0, 0]),
        ("user_questions", 7, [1, 0, 0]),
    ]


def test_ranking_updates_when_model_file_is_overwritten(spark, model_store, tmp_path):
    """Concept phrases tokenize to [UNK], so the category with the [UNK] embedding ranks first."""
    source = write_feeds(
        tmp_path,
        suppliers=make_rows("supplier_id", (1,), (2,), (3,), (4,)),
        supply_items=make_rows(
            "item_id supplier_id weight_category",
            (1, 1, "late"),
            (2, 2, "prompt"),
            (3, 3, None),
        ),
        supplier_reviews=make_rows(
            "review_id supplier_id", *((n, n) for n in range(5))
        ),
    )
    model_dir = shutil.copytree(model_store, tmp_path / "store")
    for heavy_token, expected_order in (("prompt", [2, 1, 3]), ("late", [1, 2, 3])):
        (model_dir / "model.onnx").write_bytes(
            build_lookup_model(
                TOKEN_EMBEDDINGS | {heavy_token: TOKEN_EMBEDDINGS["[UNK]"]}
            )
        )
        ranked_df = rankings.rank_with_sentence_model(
            spark, source, str(model_dir), f"{tmp_path}/out"
        )
        assert list(map(tuple, ranked_df.orderBy("supplier_rank").collect())) == list(
            zip(expected_order, [0, pytest.approx(2**0.5), None], [None] * 3, [1, 2, 3])
        )
