"""Audit how term distributions differ between the sources of each language, and which terms differ most.

A group is a (language, source) pair. Each of the language's V vocabulary terms gets a smoothed share of the
group in parts per billion, `1 + floor(10**9 * (count + 5) / (N + 5 * V))`, where N is the group's total count.
Language-wide shares use the same formula. All arithmetic is in integers. Terms are counted, compared and
ranked by their ordinals in a `TermVocabulary`, and are mapped back to strings only for the report.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from insightmill.llm.term_vocabulary import (
    MAX_BROADCAST_BYTES,
    TermVocabulary,
    select_group_columns,
)
from insightmill.operators.execution import Sized, sized, written
from insightmill.operators.joins import join_many_to_one

SCALE, SMOOTHING = 10**9, 5
# Each task compares two tiles of about this many sources over one block of this many terms.
SOURCES_PER_TILE, TERMS_PER_BLOCK = 128, 4_096

_GROUP_COLUMNS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    top_terms: int = 50,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Build a `(lang, source, part, item, value, rank)` report from rows of `(lang, source, text)`.

    Part 'pair' lists every other source of the language, with the L1 distance between the two sources' shares
    over all vocabulary terms. Part 'term' lists the `top_terms` terms occurring in the group whose share most
    exceeds the language-wide share. Ties are broken by the UTF-8 order of `item`.

    A null language, source or text is treated as empty, and duplicate rows each count. A group with no terms
    still has its pairs, whose values are 0 if the language's vocabulary is empty. Other columns are ignored.
    """
    vocabulary = TermVocabulary.build(docs, min_documents)
    terms = written(vocabulary.terms())
    counts = written(vocabulary.recount(docs, max_broadcast_bytes))
    groups = _groups(docs, counts, terms)
    shares = join_many_to_one(counts, groups, _GROUP_COLUMNS).withColumn(
        "share", expr(_share("count", "total"))
    )

    pairs = _pairwise_distances(shares, groups.rows)
    pairs = pairs.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(_GROUP_COLUMNS).orderBy(desc("value"), "item")
        ),
    )
    top_ordinals = sized(_top_distinctive_terms(shares, top_terms), store=written)
    distinctive_terms = join_many_to_one(
        top_ordinals, terms.selectExpr("ordinal", "term AS item"), ["ordinal"]
    )
    report = pairs.withColumn("part", lit("pair")).unionByName(
        distinctive_terms.withColumn("part", lit("term")), True
    )
    return report.select(*_GROUP_COLUMNS, "part", "item", "value", "rank")


def _share(count: str, total: str) -> str:
    """Return the SQL for a smoothed share. Uses decimal because the product overflows 64 bits at nine billion occurrences."""
    return f"1 + (CAST({count} + {SMOOTHING} AS decimal(19, 0)) * {SCALE}) div ({total} + {SMOOTHING} * kept)"


def _groups(docs: DataFrame, counts: DataFrame, terms: DataFrame) -> Sized:
    """Return each group's `total` term count together with its language's statistics.

    These are `lang_total`, the number of `sources`, the vocabulary size `kept` and the `first` term ordinal.
    """
    zero_counts = select_group_columns(docs).select(
        *_GROUP_COLUMNS, lit(0).alias("count")
    )
    totals = (
        zero_counts.union(counts.select(*_GROUP_COLUMNS, "count"))
        .groupBy(_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    totals = written(totals)
    lang_totals = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("sources")
    )
    ordinal_ranges = terms.groupBy("lang").agg(
        F.min("ordinal").alias("first"), F.count("*").alias("kept")
    )
    lang_stats = sized(
        lang_totals.join(ordinal_ranges, "lang", "left").fillna(0), store=written
    )
    return sized(join_many_to_one(totals, lang_stats, ["lang"]), store=written)


def _top_distinctive_terms(shares: DataFrame, top_terms: int) -> DataFrame:
    """Return each group's `top_terms` terms whose share most exceeds the language-wide share.

    Each task keeps only its local top terms per group before the shuffle, so no task receives a whole large group.
    """
    lang_counts = shares.groupBy("ordinal", "lang_total", "kept").agg(
        F.sum("count").alias("count")
    )
    lang_shares = sized(
        lang_counts.selectExpr("ordinal", f"{_share('count', 'lang_total')} AS usual"),
        store=written,
    )
    excess = join_many_to_one(shares, lang_shares, ["ordinal"]).selectExpr(
        *_GROUP_COLUMNS, "ordinal", "share - usual AS value"
    )
    rank = row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(desc("value"), "ordinal")
    )
    return (
        excess.where("value > 0")
        .withColumn("rank", rank)
        .where(col("rank") <= top_terms)
    )


def _pairwise_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `(lang, source, item, value)` with the L1 distance of each source pair in a language, summed over term blocks."""
    sparse_shares = (
        shares.groupBy(
            *_GROUP_COLUMNS, expr(f"(ordinal - first) div {TERMS_PER_BLOCK} AS block")
        )
        .agg(
            expr(
                f"collect_list(struct(int((ordinal - first) % {TERMS_PER_BLOCK}) AS place, share)) AS held"
            )
        )
        .selectExpr(
            *_GROUP_COLUMNS,
            "block",
            "held.place AS places",
            "CAST(held.share AS array<int>) AS shares",
        )
    )
    blocks = groups.where("sources > 1").selectExpr(
        *_GROUP_COLUMNS,
        "kept",
        f"IF(kept = 0, 0, {_share('0', 'total')}) AS unseen",
        f"(sources - 1) div {SOURCES_PER_TILE} + 1 AS tiles",
        f"explode(sequence(0, greatest(kept - 1, 0) div {TERMS_PER_BLOCK})) AS block",
    )
    tiled = blocks.join(sparse_shares, [*_GROUP_COLUMNS, "block"], "left").selectExpr(
        "*",
        "pmod(xxhash64(source), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS partner",
    )
    width_sql = f"least(kept - block * {TERMS_PER_BLOCK}, {TERMS_PER_BLOCK}) AS width"
    tile_pairs = tiled.selectExpr(
        "*", width_sql, "least(tile, partner) AS low", "greatest(tile, partner) AS high"
    )
    schema = "lang string, source string, item string, value bigint"
    partial_distances = tile_pairs.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare_tiles, schema
    )
    return partial_distances.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compare_tiles(rows: pa.Table) -> pa.Table:
    """Return the L1 distance, in both directions, for each source pair across two tiles or within a single tile."""
    term_indices, shares = (
        rows[name].combine_chunks() for name in ("places", "shares")
    )
    dense = np.repeat(
        rows["unseen"].to_numpy().astype(np.int32)[:, None],
        rows["width"][0].as_py(),
        axis=1,
    )
    row_indices = np.repeat(
        np.arange(rows.num_rows), term_indices.value_lengths().fill_null(0)
    )
    dense[row_indices, term_indices.flatten().to_numpy()] = shares.flatten().to_numpy()

    tile = rows["tile"].to_numpy()
    partner = rows["partner"].to_numpy()
    pair_mask = np.triu(partner[:, None] == tile, 1)
    distances = np.concatenate(
        [
            np.abs(dense[mask] - vector).sum(axis=1)
            for vector, mask in zip(dense, pair_mask, strict=True)
        ]
    )
    left, right = np.nonzero(pair_mask)
    sources = rows.select(_GROUP_COLUMNS).take(np.append(left, right))
    items = rows["source"].take(np.append(right, left))
    return sources.append_column("item", items).append_column(
        "value", pa.array(np.tile(distances, 2), pa.int64())
    )
