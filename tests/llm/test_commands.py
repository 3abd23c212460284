"""End-to-end test of the corpus CLI commands."""

from carbon_strata.llm.__main__ import build_parser, run_command
from carbon_strata.llm.encoding import tokenizer_file
from carbon_strata.llm.queries import BYTE_TOKENIZER
from carbon_strata.llm.token_store import TokenStore
from tests.llm.corpora import create_corpus_df, generate_text, token_ids


def test_cli_deduplicates_packs_and_stores_corpus(spark, tmp_path):
    create_corpus_df(
        spark, [(1, generate_text(1)), (2, generate_text(1)), (3, generate_text(3))]
    ).write.parquet(f"{tmp_path}/raw")
    encoding_args = [
        f"{tmp_path}/distinct",
        tokenizer_file(BYTE_TOKENIZER),
        "--end-id",
        "50256",
    ]
    for argv in (
        ["drop-copies", f"{tmp_path}/raw", f"{tmp_path}/distinct"],
        ["pack", *encoding_args, "--length", "100", f"{tmp_path}/sequences"],
        ["store-tokens", *encoding_args, f"{tmp_path}/store"],
    ):
        run_command(spark, build_parser().parse_args(argv))

    store = TokenStore.open(f"{tmp_path}/store")
    expected_ids = [token_ids(generate_text(seed), 50256) for seed in (1, 3)]
    assert [store.get(1).tolist(), store.get(3).tolist()] == expected_ids and store.get(
        2
    ) is None
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {len(sequence.ids) for sequence in sequences} == {400}
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        map(len, expected_ids)
    )
