"""Tests for PII detection: patterns against reference regexes, and the random field tagger on held-out passages.

All names, addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_strata.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    fit_tagger,
    span_digests,
)
from carbon_strata.llm.personal_patterns import PATTERN_KINDS, Span, pattern_spans
from carbon_strata.session import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import create_corpus_df, generate_text

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IPV4_PATTERN = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def passage(seed: int) -> tuple[str, list[Span]]:
    """Generate text and its name spans, with one mention prefixed by "Dr." and a similar non-name as a distractor."""
    rng = random.Random(seed)
    name, distractor = (
        "".join(rng.choices("bdfgjpqwxz", k=7)).capitalize() for _ in range(2)
    )
    words = generate_text(seed, 40).split()
    for phrase in [
        f"Dr. {name}",
        name,
        f"{name.upper()},",
        *[distractor] * rng.randint(1, 3),
    ]:
        words.insert(rng.randrange(len(words)), f"and {phrase} then")
    text = " ".join(words)
    return text, [
        Span("name", *mention.span())
        for mention in re.finditer(name, text, re.IGNORECASE)
    ]


def labelled(spark, passages):
    rows = [{"text": text, "spans": spans} for text, spans in passages]
    return create_local_df(spark, rows, f"text string, {SPANS_SCHEMA}")


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        labelled(
            spark,
            [*map(passage, range(300)), (None, None), ("", [None, ("name", None, 3)])],
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a@.+ 1", "a@b.c", "1.2", "256", "007"]), max_size=14
    ).map("".join)
)
def test_email_and_ip_spans_equal_leftmost_regex_matches(text):
    valid_ips = [
        match
        for match in re.finditer(IPV4_PATTERN, text)
        if max(map(int, match[0].split("."))) <= 255
    ]
    expected = [
        ("email", *match.span()) for match in re.finditer(EMAIL_PATTERN, text)
    ] + [("ip", *m.span()) for m in valid_ips]
    assert [
        span for span in pattern_spans(text) if span.kind in ("email", "ip")
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 4111 1111-1111 1111.", [("card", 2, 21)]),
        ("4111111111111112 and 4111111111111111 1234", []),
        ("+1 (202) 555-0100, +12345678 or +1234567890123456", [("phone", 0, 17)]),
        ("999.1.2.3.4", []),
        pytest.param(
            "a" * 300_000 + "@ " + "0" * 300_000 + ".1.1.1",
            [("ip", 300_002, 600_008)],
            id="long runs",
        ),
    ],
)
def test_invalid_matches_are_dropped_without_backtracking(text, expected):
    assert pattern_spans(text) == expected


def test_name_label_propagates_only_within_its_document(spark, tagger):
    held_out = [passage(seed) for seed in range(1000, 1100)]
    texts = [text for text, _ in held_out] + [
        text.replace("Dr. ", "") for text, _ in held_out
    ]
    detected = dict(
        find_personal_data(create_corpus_df(spark, enumerate(texts)), tagger)
        .select("doc_id", "spans")
        .collect()
    )
    assert (
        sum(
            list(map(tuple, detected[doc_id])) == spans
            for doc_id, (_, spans) in enumerate(held_out)
        )
        >= 95
    )
    assert not any(detected[doc_id] for doc_id in range(100, 200))


def test_tagger_preserves_pattern_spans(spark, tagger, rows):
    detected = find_personal_data(create_corpus_df(spark, rows), tagger).collect()
    actual = [
        (row.doc_id, [Span(*span) for span in row.spans if span.kind in PATTERN_KINDS])
        for row in detected
    ]
    assert_rows(
        actual, [(doc_id, pattern_spans(text or "")) for doc_id, text, _ in rows]
    )


def test_untrained_tagger_adds_no_spans_to_digests_or_redactions(spark):
    docs = create_corpus_df(spark, [(1, "Ask 10.0.0.1 or é a@1.2.3.4 now"), (2, None)])
    detected_df = find_personal_data(docs, fit_tagger(labelled(spark, [])))
    assert_rows(
        detected_df.select("doc_id", "redacted"),
        [(1, "Ask <IP> or é <EMAIL> now"), (2, None)],
    )
    serialized_spans = "email:18:27,ip:4:12,ip:20:27"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in (serialized_spans, "")
    ]
    assert_rows(
        span_digests(detected_df),
        [
            (1, 1, 2, 0, 0, digests[0], serialized_spans),
            (2, 0, 0, 0, 0, digests[1], ""),
        ],
    )
