"""Physical table layouts and the DDL that registers them in the catalog."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from insightmill.functions.text import quoted, sql_string_literal

# A partition column with this name is internal to the layout and is excluded from scans.
SHARD = "_shard"

_BUCKET_OF_FILE = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table. The default is a plain ORC table.

    key: columns that identify a row. Files are sorted by them, so lookups skip most stripes.
    bucket_by, buckets: hash bucketing. Each bucket is one file, unless `split_buckets` lets adaptive
        query execution split a skewed bucket across tasks.
    partition_by: a non-null date or integer column whose partitions can be overwritten individually.
    gather: whether to shuffle rows by bucket or partition before writing. Unnecessary if the rows are
        already distributed that way or all belong to a single partition.
    properties: custom table properties to store with the table.
    """

    format: str = "orc"
    options: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0
    split_buckets: bool = False
    partition_by: str | None = None
    gather: bool = True
    properties: Mapping[str, str] = field(default_factory=dict)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition rows for writing, so that no task writes a file for every bucket."""
        if not self.gather:
            return df
        if self.bucket_by and self.split_buckets:
            bucket_id = bucket_of_key(self.bucket_by, self.buckets)
            return (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        if self.bucket_by:
            return df.repartition(self.buckets, quoted(self.bucket_by))
        if self.partition_by:
            return df.hint("rebalance", self.partition_by)
        return df

    def write(self, df: DataFrame, folder: str) -> None:
        """Write already distributed rows to a new directory. Bucketed writes must go through the catalog instead."""
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.key:
            df = df.sortWithinPartitions(*partition_columns, *map(quoted, self.key))
        df.write.format(self.format).options(**self.options).partitionBy(
            partition_columns
        ).save(folder)

    def create_statement(self, table: str, columns: str, location: str) -> str:
        """Build the CREATE TABLE statement for an external table, which can be dropped without deleting its files."""
        clauses = [f"CREATE TABLE {table} ({columns}) USING {self.format}"]
        key_columns = ", ".join(map(quoted, self.key))
        if self.options:
            clauses.append(f"OPTIONS ({_pairs(self.options)})")
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({quoted(self.partition_by)})")
        if self.bucket_by:
            sort_clause = f"SORTED BY ({key_columns}) " if key_columns else ""
            clauses.append(
                f"CLUSTERED BY ({quoted(self.bucket_by)}) {sort_clause}INTO {self.buckets:d} BUCKETS"
            )
        if properties := {
            **self.properties,
            **({"key": ",".join(self.key)} if key_columns else {}),
        }:
            clauses.append(f"TBLPROPERTIES ({_pairs(properties)})")
        return " ".join([*clauses, f"LOCATION {sql_string_literal(location)}"])


def bucket_of_key(column: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row with this key."""
    return pmod(F.hash(quoted(column)), lit(buckets))


def bucket_of_file() -> Column:
    """Return the bucket ID of a row read from a bucketed table, parsed from its file name."""
    return expr(_BUCKET_OF_FILE)


def is_in_buckets(buckets: Collection[int]) -> Column:
    """Check whether a row is in one of these buckets. Spark prunes the file listing, so no other files are opened."""
    return expr(
        f"{_BUCKET_OF_FILE} IN ({', '.join(map(str, buckets))})" if buckets else "false"
    )


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return ORC options that write a Bloom filter per 10,000 rows, so lookups can also skip unsorted data."""
    is_simple_identifier = column.isascii() and column.isidentifier()
    return (
        {"orc.bloom.filter.columns": column, "orc.bloom.filter.fpp": "0.01"}
        if is_simple_identifier
        else {}
    )


def _pairs(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_string_literal(name)} = {sql_string_literal(value)}"
        for name, value in values.items()
    )


PLAIN_ORC = Layout()
