import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from insightmill.llm import near_duplicates
from insightmill.operators.execution import written
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_table_rows,
    words,
)
from tests.support import explain_plan


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    good_ids = {
        doc_id
        for doc_id, quality in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    word_pool = [word for doc_id in sorted(good_ids) for word in words(texts[doc_id])]
    rng = random.Random(1)
    clean = [
        (doc_id, " ".join(rng.sample(word_pool, 150))) for doc_id in [*range(40), None]
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (120, clean[0][1].replace(" ", "### ")),
    ]
    exact_dups = [(130, clean[1][1].replace(" ", "  ")), clean[2]]
    near_dups = [(140, clean[3][1] + " more")]
    source = when(col("doc_id") % 10 > 0, "hot")
    docs = make_documents(
        spark, clean + low_quality + exact_dups + near_dups
    ).withColumn("source", source)

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, written(stage(spark, docs, data_dir))
        results[name] = Counter(row.doc_id for row in docs.collect())
        assert (
            name == "encode" or docs.schema.toNullable() == input_df.schema.toNullable()
        )

    assert results["quality_rules"] == Counter(
        doc_id for doc_id, _ in clean + exact_dups + near_dups
    )
    assert results["exact_dedup"] == Counter(doc_id for doc_id, _ in clean + near_dups)
    assert results["near_dedup"] == Counter(doc_id for doc_id, _ in clean)
    assert (
        set(results["mix_sources"]) < set(results["near_dedup"])
        and max(results["mix_sources"].values()) > 1
    )
    assert results["encode"] == results["mix_sources"]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.exact_dedup, [0, *range(2, 10), 20, None]),
        (corpus_pipeline.near_dedup, [*range(10), 20, None]),
        (corpus_pipeline.mix_sources, [*range(10), 3, 20, 21, None]),
        (corpus_pipeline.encode, [*range(10), 3, 20, 21, None]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, stage, kept
):
    long_text = random_text(random.Random(1), 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (20, long_text),
        (21, long_text),
        (None, "without an id"),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"source": lit(None).cast("string"), "lang": lit("en")}
    )
    # With a single language and source, the mixture is already balanced.
    for table in ("documents", "labels"):
        docs.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert Counter(
        row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()
    ) == Counter(kept)


def test_bucketed_texts_are_never_shuffled_even_without_broadcasts(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    rng = random.Random(1)
    captured_dfs = []
    original_stored = near_duplicates.stored
    monkeypatch.setattr(
        near_duplicates,
        "stored",
        lambda df, *args: captured_dfs.append(df) or original_stored(df, *args),
    )
    texts = [random_text(rng, 60) for _ in range(8)]
    input_df = make_documents(spark, enumerate([*texts, texts[0], f"{texts[1]} more"]))
    docs = input_df.withColumns({"source": lit("web"), "lang": lit("en")})
    for table in ("documents", "labels"):
        docs.write.parquet(str(tmp_path / f"{table}.parquet"))
    docs = corpus_pipeline.write_bucketed_by_id(
        docs, str(tmp_path / "first"), gather=True
    )
    for name, stage in corpus_pipeline.STAGES[1:4]:
        captured_dfs.append(stage(spark, docs, str(tmp_path)))
        docs = corpus_pipeline.write_bucketed_by_id(
            captured_dfs[-1], str(tmp_path / name), gather=False
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*",
        "".join(explain_plan(df, "formatted") for df in captured_dfs),
    )
    assert (
        len(captured_dfs) == 4
        and shuffle_inputs
        and not re.search(r"\b(text|row)#", "".join(shuffle_inputs))
    )
    assert sorted(row.doc_id for row in docs.collect()) == list(range(8))


def test_every_stage_handles_empty_table(spark, data_dir):
    empty_df = make_documents(spark, []).withColumn("source", lit("web"))
    assert [
        stage(spark, empty_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_pipeline_outputs_token_ids_that_decode_to_distinct_documents(spark, data_dir):
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    rows = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    assert len(texts) / 2 < len(rows) < len(texts)
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    assert len({row.decoded_sha256 for row in rows}) == len(
        {row.doc_id for row in rows}
    )
