"""Convert raw documents to token ids: quality filtering, exact and near deduplication, mixing, and encoding.

Each stage consumes the output of the previous one. All but the last return complete rows of
`documents`; mixing may repeat rows. The `sf_dir` folder provides the labelled examples. Every stage
processes texts without truncation, tolerates extra columns, and returns an empty result for empty input.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from insightmill.llm.buckets import BucketedFolder
from insightmill.llm.decision_list import drop_rejected
from insightmill.llm.digest_index import DigestIndex
from insightmill.llm.documents import get_shuffle_partitions
from insightmill.llm.near_duplicates import drop_near_duplicates
from insightmill.llm.queries import balanced_mixture, encoded_and_checked, learned_rules
from insightmill.operators.execution import written
from insightmill.session import build_session
from insightmill.sources import files
from insightmill.sources.datasets import read_table
from insightmill.sources.layouts import Layout


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass both the base and the learned quality rules.

    Null and empty texts fail the 50-word minimum. Rows are evaluated independently, regardless of id, so
    duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs, learned_rules(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the smallest id (nulls last).

    Null and empty texts are treated as equal, and duplicate rows collapse to one.
    """
    return DigestIndex(spark, files.scratch_path(spark, "digest-index")).drop_copies(
        docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null texts and texts without words never match, so they are kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages and upsample small ones, preserving the total token count.

    A null source forms its own group. Null and empty texts have zero weight and are sampled like the rest
    of their source. Duplicate rows are all counted, and each gets the same number of copies.
    """
    return balanced_mixture(docs, sf_dir).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Produces one row per input row, including duplicates and null ids. Null and empty texts have no tokens.
    """
    return encoded_and_checked(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def write_bucketed_by_id(docs: DataFrame, path: str, *, gather: bool) -> DataFrame:
    """Write Parquet bucketed by `doc_id` and read it back. Only input not already bucketed this way needs `gather`."""
    num_buckets = get_shuffle_partitions(docs.sparkSession)
    folder = BucketedFolder(
        docs.sparkSession, path, docs.schema.toNullable().toDDL(), "doc_id", num_buckets
    )
    folder.append(
        Layout(
            bucket_by="doc_id", buckets=num_buckets, split_buckets=True, gather=gather
        ).distribute(docs)
    )
    return folder.read()


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, keeping each output in the shared folder until the next one is written.

    The first stage's output is bucketed by `doc_id`. After that, deduplication and mixing decisions of any
    size are joined to the texts without shuffling the texts, unless ids are null or duplicated.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_path = None
    for name, stage in STAGES:
        path = files.scratch_path(spark, name)
        result = stage(spark, docs, sf_dir)
        docs = (
            written(result, path)
            if stage is encode
            else write_bucketed_by_id(result, path, gather=prev_path is None)
        )
        if prev_path:
            files.discard(spark, prev_path)
        prev_path = path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data).write.parquet(options.output)
