import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from insightmill.llm import divergence, term_vocabulary
from insightmill.llm.divergence import audit_sources
from insightmill.llm.term_vocabulary import TermVocabulary
from insightmill.llm.transducer import NOT_FOUND, Transducer
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows, make_df

KEYS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=5).map(bytes)


def make_grouped_df(spark, rows):
    df = make_df(spark, "lang string, source string, text string", rows).repartition(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in ("count", "item", "key", "ordinal", "rank", "value")
        }
    )


def reference_report(rows, min_documents: int, top_terms: int) -> list[tuple]:
    term_counts = defaultdict(Counter)
    doc_frequencies = Counter()
    report = []
    for lang, source, text in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_frequencies.update((lang or "", term) for term in set(terms))

    def smoothed_distribution(lang: str, counts: Counter) -> dict[bytes, int]:
        vocabulary = [
            term
            for (term_lang, term), n in doc_frequencies.items()
            if term_lang == lang and n >= min_documents
        ]
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    for (lang, source), counts in term_counts.items():
        counts_by_source = {
            name: other_counts
            for (other_lang, name), other_counts in term_counts.items()
            if other_lang == lang
        }
        p, q = smoothed_distribution(lang, counts), smoothed_distribution(
            lang, sum(counts_by_source.values(), Counter())
        )
        l1_distances = {
            name.encode(): sum(
                abs(p[term] - share)
                for term, share in smoothed_distribution(lang, other_counts).items()
            )
            for name, other_counts in counts_by_source.items()
            if name != source
        }
        excess_shares = {
            term: p[term] - q[term] for term in p if counts[term] and p[term] > q[term]
        }
        for section, values, limit in (
            ("pair", l1_distances, None),
            ("term", excess_shares, top_terms),
        ):
            ranked = sorted(values.items(), key=lambda entry: (-entry[1], entry[0]))[
                :limit
            ]
            report += [
                (lang, source, section, item.decode(), value, rank)
                for rank, (item, value) in enumerate(ranked, 1)
            ]
    return report


@given(st.sets(KEYS.filter(len)), st.lists(KEYS))
def test_transducer_is_minimal_and_maps_keys_to_ordinals(keys, probe_keys):
    sorted_keys = sorted(keys)
    transducer = Transducer.load(Transducer.build(sorted_keys).dump())
    ordinals = transducer.ordinals(
        pa.array([*sorted_keys, *probe_keys], pa.binary())
    ).tolist()
    assert ordinals == [
        sorted_keys.index(key) if key in keys else NOT_FOUND
        for key in (*sorted_keys, *probe_keys)
    ]
    prefixes = {key[:end] for key in keys for end in range(1, len(key) + 1)}
    suffix_sets = {
        frozenset(key[len(prefix) :] for key in keys if key.startswith(prefix))
        for prefix in prefixes
    }
    assert len(set(transducer.targets)) == len(suffix_sets)


@pytest.mark.parametrize("keys", [[b"b", b"a"], [b"a", b"a"], [b""]])
def test_transducer_rejects_unsorted_duplicate_or_empty_keys(keys):
    with pytest.raises(ValueError, match="does not come after"):
        Transducer.build(keys)


def test_ordinals_follow_byte_order_across_term_ranges(spark, monkeypatch):
    monkeypatch.setattr(term_vocabulary, "STRETCH_BYTES", 8)
    rows = [
        ("é", "s", "😀 ￮ Zoo zoo a ab É"),
        (None, "s", "b rare"),
        ("", "s", "b"),
    ] + [("é", "t", "a-ab😀 zoo")]
    terms = (
        TermVocabulary.build(make_grouped_df(spark, [*rows, rows[0]]), 2)
        .terms()
        .orderBy("ordinal")
        .collect()
    )
    expected = [
        *(("é", term) for term in ("a", "ab", "zoo", "É", "￮", "😀")),
        ("", "b"),
    ]
    assert terms == [(ordinal, *entry) for ordinal, entry in enumerate(expected)]


@pytest.mark.parametrize(
    "limit", [{}, {"max_broadcast_bytes": -1}], ids=["broadcast", "routed"]
)
def test_edge_cases_match_brute_force_across_ranges_blocks_and_tiles(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(term_vocabulary, "STRETCH_BYTES", 100)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", 16)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 3)
    rng = random.Random(1)
    sources = ["hot"] * 4 + [None, "", "😀", "￮", "B", "a", "it's"]
    texts = [
        *(random_text(rng, 30, "aBé") for _ in range(80)),
        *EDGE_CASE_TEXTS * 4,
        "long " * 300_000,
    ]
    rows = [
        (rng.choice(["en", "en", "e", None, ""]), rng.choice(sources), text)
        for text in texts
    ]
    rows += [
        ("en", "silent", "123"),
        ("rare", "x", "once"),
        ("rare", "y", None),
        *[("alone", "x", "the same")] * 2,
    ]
    rows += [("tied", "x", "c b a")] * 2 + [("tied", source, "z") for source in "wvu"]
    assert_rows(
        audit_sources(make_grouped_df(spark, rows), 2, 2, **limit),
        reference_report(rows, 2, 2),
    )
    assert_rows(
        audit_sources(make_grouped_df(spark, rows[-5:]), **limit),
        reference_report(rows[-5:], 30, 50),
    )


def test_empty_input_returns_empty_report(spark):
    assert audit_sources(make_grouped_df(spark, [])).count() == 0


def test_shares_are_exact_for_large_counts(spark):
    count = 3 * 10**13 - 6
    total = 9 * 10**13 - 5 * 10**8
    vocabulary_size = 10**8
    df = spark.sql(
        f"SELECT {count}L AS count, {total}L AS total, {vocabulary_size}L AS kept"
    )
    assert df.selectExpr(divergence._share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 5) // (9 * 10**13)
