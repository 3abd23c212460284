"""Tests for token encoding, counting and storage, using the tokenizer libraries as the reference."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from carbon_strata.llm import perfect_hash, queries
from carbon_strata.llm.arrays import splitmix64
from carbon_strata.llm.encoding import Encoder, tokenizer_file
from carbon_strata.llm.queries import BYTE_TOKENIZER, PIECE_VOCABULARY
from carbon_strata.llm.token_counts import TokenCounter, count_tokens
from carbon_strata.llm.token_store import TokenStore, write_token_store
from carbon_strata.llm.words import WordCache
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, checksum, create_corpus_df, token_ids

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aé1.😀à",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_file(BYTE_TOKENIZER), 2)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    return [
        np.frombuffer(buffer, encoder.dtype).tolist() for buffer in encoded.to_pylist()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text, 2) for text in texts]


def test_encoder_supports_other_tokenizers_and_wide_ids():
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    name = "word_bpe_49k.json"
    assert encode_texts(Encoder(tokenizer_file(name), 70_000), texts) == [
        token_ids(text, 70_000, name) for text in texts
    ]


def test_word_cache_returns_all_results_when_full():
    cache = WordCache(pa.compute.utf8_upper, capacity=2)
    assert [cache(pa.array(list(word))).to_pylist() for word in ("abca", "dcb")] == [
        list("ABCA"),
        list("DCB"),
    ]


def test_token_counts_match_sentencepiece_and_unigram_models(spark, rows):
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))
    vocabulary = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
    ]
    unigram = Unigram(vocabulary, model.unk_id(), byte_fallback=True)
    expected = [
        (
            doc_id,
            len(text),
            len(model.encode(text)),
            len(unigram.tokenize(model.normalize(text))),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text, _ in rows)
    ]
    assert_rows(
        count_tokens(create_corpus_df(spark, rows), tokenizer_file(PIECE_VOCABULARY)),
        expected,
    )


def test_token_counts_match_sentencepiece_for_repeated_characters_and_unusual_whitespace():
    path = tokenizer_file(PIECE_VOCABULARY)
    rng = np.random.default_rng(0)
    runs = [
        part * length
        for part in [*EDGE_CASE_FRAGMENTS, *"=-*_▁o", "<s>", "<0x41>"]
        for length in (1, 2, 3, 7, 17, 40)
    ]
    texts = ["".join(rng.choice(runs, rng.integers(8))) for _ in range(3000)]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert TokenCounter(path).count(pa.array(texts))["n_tokens"].tolist() == list(
        map(len, expected)
    )


def test_counting_text_without_spaces_stays_within_memory_budget():
    path = tokenizer_file(PIECE_VOCABULARY)
    text = "thereand\n🦀" * 3000
    counter = TokenCounter(path)
    counter.count(pa.array(["other characters first"]))
    tracemalloc.start()
    counts = counter.count(pa.array([text]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts["n_tokens"].tolist() == [
        len(SentencePieceProcessor(model_file=path).encode(text))
    ]
    assert peak_bytes < 150 * len(text)


def write_sentencepiece_model(
    model_dir: Path,
    model_type: str,
    scores: dict[str, float],
    piece_type: str = "NORMAL",
) -> str:
    model = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score, type=piece_type)
    (model_dir / "pieces.model").write_bytes(model.SerializeToString())
    return str(model_dir / "pieces.model")


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
@pytest.mark.parametrize(
    "more", [{}, {"a▁b": -1}], ids=["within words", "across words"]
)
def test_token_counts_match_sentencepiece_for_ties_and_unknown_characters(
    tmp_path, more, kind
):
    scores = (
        {piece: -len(piece) for piece in "a b ▁ ab ba aab bab ▁a ▁▁".split()}
        | {"ax": -30}
        | more
    )
    path = write_sentencepiece_model(tmp_path, kind, scores)
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("aabb xé"), rng.integers(14))) for _ in range(2000)
    ]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert TokenCounter(path).count(pa.array(texts))["n_tokens"].tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize(
    ("kind", "piece_type"),
    [("WORD", "NORMAL"), ("BPE", "USER_DEFINED"), ("BPE", "UNUSED")],
)
def test_token_counter_rejects_unsupported_models(tmp_path, kind, piece_type):
    with pytest.raises(ValueError, match="neither"):
        TokenCounter(write_sentencepiece_model(tmp_path, kind, {"a": -1}, piece_type))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_000])
def test_perfect_hash_fills_every_slot_once(n_keys):
    hashes = splitmix64(np.arange(n_keys) * 7 - 3)
    pilots = perfect_hash.find_pilots(hashes)[perfect_hash.buckets_of(hashes, n_keys)]
    assert sorted(perfect_hash.slots_of(hashes, pilots, n_keys)) == list(range(n_keys))


def test_token_store_writes_raw_ids_in_key_order_and_supports_lookups(
    spark, rows, tmp_path
):
    text_by_id = dict(
        sorted(
            ((doc_id, text or "") for doc_id, text, _ in rows if doc_id is not None),
            reverse=True,
        )
    )
    expected = {
        doc_id: token_ids(text_by_id[doc_id], 2) for doc_id in sorted(text_by_id)
    }
    encoder = Encoder(tokenizer_file(BYTE_TOKENIZER), 2)
    write_token_store(
        create_corpus_df(spark, rows),
        str(tmp_path),
        encoder,
        keys_per_index=len(rows) // 4 + 1,
    )

    store = TokenStore.open(str(tmp_path))
    shard_bytes = b"".join(
        Path(tmp_path, name).read_bytes()
        for _, (name, _) in sorted(store.shards.items())
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for ids in expected.values() for token in ids
    ]
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(missing_id) is None for missing_id in range(-50, 0))

    fetched = store.fetch(create_corpus_df(spark, [*rows, (-1, "absent")])).collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched]
    assert sorted(actual) == sorted(
        (doc_id, expected[doc_id]) for doc_id, _, _ in rows if doc_id is not None
    )
    with pytest.raises(FileExistsError):
        write_token_store(create_corpus_df(spark, rows), str(tmp_path), encoder)


def test_stored_documents_have_contiguous_offsets(spark, sample_dir, sample_rows):
    expected, offset = [], 0
    for doc_id, text, _ in sorted(sample_rows):
        ids = token_ids(text, 2)
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert_rows(queries.token_store_contents(spark, sample_dir), expected)
