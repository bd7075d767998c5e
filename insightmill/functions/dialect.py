"""Presto and Trino compatibility: scalar functions that Spark does not provide."""

from pyspark.sql import SparkSession

# Function signature -> Spark SQL implementation.
PRESTO_FUNCTIONS = {
    "codepoint(letter string)": "ascii(letter)",
    "day_of_month(moment date)": "day(moment)",
    "day_of_week(moment date)": "weekday(moment) + 1",
    "day_of_year(moment date)": "dayofyear(moment)",
    "from_base64(text string)": "unbase64(text)",
    "from_hex(text string)": "unhex(text)",
    "from_iso8601_date(text string)": "CAST(text AS date)",
    "from_iso8601_timestamp(text string)": "CAST(text AS timestamp)",
    "from_utf8(content binary)": "make_valid_utf8(CAST(content AS string))",
    "is_nan(number double)": "IF(number IS NULL, NULL, isnan(number))",
    "json_extract(text string, path string)": "to_json(try_variant_get(try_parse_json(text), path))",
    "json_extract_scalar(text string, path string)": """IF(
        schema_of_variant(try_variant_get(try_parse_json(text), path)) RLIKE '^(OBJECT|ARRAY)',
        NULL, try_variant_get(try_parse_json(text), path, 'string'))""",
    "levenshtein_distance(one string, other string)": "levenshtein(one, other)",
    "starts_with(text string, prefix string)": "startswith(text, prefix)",
    "strpos(text string, part string)": "instr(text, part)",
    "to_hex(content binary)": "hex(content)",
    "to_unixtime(moment timestamp)": "unix_micros(moment) / 1e6",
    "to_utf8(text string)": "CAST(text AS binary)",
    "url_extract_host(url string)": "try_parse_url(url, 'HOST')",
    "url_extract_path(url string)": "try_parse_url(url, 'PATH')",
    "week_of_year(moment date)": "weekofyear(moment)",
}


def register_presto_functions(spark: SparkSession) -> None:
    """Register the functions as temporary SQL UDFs. Catalyst inlines them, so they add no runtime overhead."""
    for signature, body in PRESTO_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
