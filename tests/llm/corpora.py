"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbon_strata.llm.encoding import tokenizer_file
from carbon_strata.llm.queries import BYTE_TOKENIZER
from carbon_strata.session import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key size length start score text_hash copies kept rank block ids spans weight place col a.b".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = "ta ren o mi sal ku the bri an el vo ñe".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\v\f\r", "b"),
    (4, generate_text(4, 30_000), "a"),
    (5, generate_text(5), "b"),
    (5, generate_text(5), "b"),
    (5, generate_text(6), "b"),
    (7, generate_text(5), None),
    (None, generate_text(5), "c"),
    (None, generate_text(8), "c"),
    (-(2**63), "Two  WORDS", "é"),
    (2**63 - 1, "two\nwords ", "é"),
    (9, "😀 \u00a0 中文\u3000 x\u0085 \x00 ▁ <|endoftext|> it's  \n\n Ünï", "a"),
]


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    df = create_local_df(
        spark, records, "doc_id long, text string, source string"
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text: str | None, end_id: int, name: str = BYTE_TOKENIZER) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
