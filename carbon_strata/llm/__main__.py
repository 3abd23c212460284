"""Command-line interface for the corpus operators: each reads a Parquet table and writes a new one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.llm.encoding import Encoder
from carbon_strata.llm.exact_dedup import drop_copies
from carbon_strata.llm.fingerprints import fingerprint_documents
from carbon_strata.llm.jaccard_join import drop_near_copies
from carbon_strata.llm.main_text import extract_main_text, fit_extractor
from carbon_strata.llm.mixing import mix_sources, resample
from carbon_strata.llm.packing import assemble_sequences, pack_documents
from carbon_strata.llm.personal_data import find_personal_data, fit_tagger
from carbon_strata.llm.quality import drop_low_quality, fit_quality_model
from carbon_strata.llm.token_counts import count_tokens
from carbon_strata.llm.token_store import write_token_store
from carbon_strata.session import build_session

Command = Callable[[DataFrame, Namespace], DataFrame | None]


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of pages using a model trained on a table of html and main_text."""
    return extract_main_text(
        pages, fit_extractor(pages.sparkSession.read.parquet(args.labelled))
    )


def _filter(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop low-quality documents using a model trained on a table of doc_id and quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, docs.sparkSession.read.parquet(args.labelled))
    )


def _redact_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect and redact personal data using a tagger trained on a table of text and spans."""
    return find_personal_data(
        docs, fit_tagger(docs.sparkSession.read.parquet(args.labelled))
    )


def _drop_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate documents, ignoring whitespace differences."""
    return drop_copies(docs)


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop near-duplicate documents by Jaccard similarity of five-word shingles, keeping one per group."""
    return drop_near_copies(docs, args.threshold)


def _fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute a fingerprint of each document from its weighted words."""
    return fingerprint_documents(docs)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Downsample or upsample documents to match a table of source and weight."""
    return resample(
        docs, mix_sources(docs, docs.sparkSession.read.parquet(args.weights))
    )


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the tokens in each document with a SentencePiece tokenizer (unigram or BPE)."""
    return count_tokens(docs, args.tokenizer)


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode documents and pack them into padded training sequences."""
    return assemble_sequences(
        pack_documents(docs, Encoder(args.tokenizer, args.end_id), args.length),
        args.length,
    )


def _store_tokens(docs: DataFrame, args: Namespace) -> None:
    """Encode documents into binary shards indexed by document id."""
    write_token_store(docs, args.output, Encoder(args.tokenizer, args.end_id))


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler function."""
    parser = ArgumentParser(prog="python -m carbon_strata.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in ("input", *path_args, "output"):
            subparser.add_argument(arg_name)
        return subparser

    add_command("extract", _extract, "labelled")
    add_command("filter", _filter, "labelled")
    add_command("personal-data", _redact_personal_data, "labelled")
    add_command("drop-copies", _drop_duplicates)
    add_command("drop-near-copies", _drop_near_duplicates).add_argument(
        "--threshold", type=float, default=0.75
    )
    add_command("fingerprint", _fingerprint)
    add_command("mix", _mix, "weights")
    add_command("count-tokens", _count_tokens, "tokenizer")
    pack = add_command("pack", _pack, "tokenizer")
    store = add_command("store-tokens", _store_tokens, "tokenizer")
    pack.add_argument("--length", type=int, default=2048, help="ids per sequence")
    for encoding_parser in (pack, store):
        encoding_parser.add_argument(
            "--end-id", type=int, required=True, help="the id that ends every document"
        )
    return parser


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command. Fails if the output table already exists."""
    result = args.command(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session(arguments.master) as session:
        run_command(session, arguments)
