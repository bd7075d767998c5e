"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    xxhash64,
)

from insightmill.operators.execution import Sized, sized, written
from insightmill.operators.joins import fits_broadcast

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def tokenize_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(join_side: Sized) -> DataFrame:
    """Add a broadcast hint if the measured size allows it, so the join does not shuffle document text."""
    return broadcast(join_side.rows) if fits_broadcast(join_side) else join_side.rows


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `(doc_id, text, label)` for at most `max_examples` labelled ids, sampled by id hash.

    Labels with a null id or value are ignored. If an id has several labels, the smallest is used.
    """
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")


def has_unique_ids(df: DataFrame) -> bool:
    """Check that `doc_id` is unique and non-null, so joins can use it alone without shuffling text bucketed by it."""
    return (
        df.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").count() == 0
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the kept rows of `docs`, deduplicated, given a `(doc_id, text_hash, kept)` decision for every row.

    `text_hash` is the `xxhash64` of `text_or_empty`. It is only used for duplicate ids, including duplicate nulls.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        count("*").alias("rows"), bool_or("kept").alias("any_kept")
    )
    metric_exprs = expr("count_if(any_kept) AS repeated"), expr(
        "count_if(doc_id IS NULL) AS nameless"
    )
    flagged_ids = sized(
        id_stats.where("rows > 1 OR NOT any_kept"), *metric_exprs, store=written
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        # Use null-safe equality only when needed, since only plain equality can use bucketing.
        left_key = docs["doc_id"]
        right_key = ids["doc_id"]
        return docs.join(
            ids,
            (
                left_key.eqNullSafe(right_key)
                if flagged_ids.metrics["nameless"]
                else left_key == right_key
            ),
            how,
        )

    kept_unique = join_on_doc_id(broadcast_if_small(flagged_ids), "left_anti")
    if not flagged_ids.metrics["repeated"]:
        return kept_unique
    duplicates = join_on_doc_id(
        broadcast_if_small(flagged_ids.where("any_kept")), "left_semi"
    ).select(
        col("doc_id").alias("id"),
        xxhash64(text_or_empty()).alias("hash"),
        struct("*").alias("row"),
    )
    deduped = duplicates.groupBy("id", "hash").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    kept_deduped = deduped.join(
        decisions.where("kept"), expr("id <=> doc_id AND hash = text_hash"), "left_semi"
    )
    return kept_unique.union(kept_deduped.select("row.*"))
