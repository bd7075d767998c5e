"""Per-document statistics for judging quality, from built-in functions alone and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from insightmill.llm.documents import WHITE_SPACE, text_or_empty, tokenize_words

# What the quality models see, as SQL over the counts of `with_statistics`.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_case_share": "n_upper_case / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """One row per input row: the row itself as the struct `document`, the `FEATURES`, and these counts.

    - `n_words`, `n_distinct_words`, and `word_chars`, the code points in words;
    - `n_symbols` (of `#*$%&|<>`), `n_upper_case` and `n_punctuation`, which is all but letters and digits;
    - `n_lines` that hold a word, and `n_dup_lines`, those of them that equal an earlier line;
    - `n_repeat_words`, the words in three-word windows that the text has twice or more.

    All are 0 for a null or empty text. The work per text grows as n log n in its length.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    pieces = (
        docs.select(struct("*").alias("document"), text_or_empty().alias("text"))
        .withColumn("words", tokenize_words(text))
        .withColumn("windows", _sorted_windows(words))
        .withColumn(
            "lines",
            F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")),
        )
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _length_excluding(text, "[^#*$%&|<>]+"),
        "n_upper_case": _length_excluding(text, r"\P{Lu}+"),
        "n_punctuation": _length_excluding(
            text, rf"[\p{{L}}{WHITE_SPACE}\p{{M}}\p{{N}}]+"
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    # Behind a generator the counts are computed once; Catalyst would copy plain columns into every filter.
    record = struct(*(count.cast("long").alias(name) for name, count in counts.items()))
    counted = pieces.select("document", inline(array(record)))
    return counted.withColumns(
        {name: expr(sql) for name, sql in FEATURES.items() if name not in counts}
    )


def _length_excluding(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _sorted_windows(words: Column) -> Column:
    """Every three-word window with its `start`, equal ones side by side; null if there are under two."""
    count = size(words) - 2
    parts = [
        F.slice(words, offset, count).alias(name)
        for offset, name in enumerate(("one", "two", "three"), 1)
    ]
    return when(
        count >= 2,
        sort_array(arrays_zip(*parts, sequence(lit(1), count).alias("start"))),
    )


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        this, last = windows[index], windows[index - 1]
        return (
            (this["three"] == last["three"])
            & (this["two"] == last["two"])
            & (this["one"] == last["one"])
        )

    def positions(index: Column) -> Column:
        return array(
            *(
                windows[index - back]["start"] + offset
                for back in (0, 1)
                for offset in range(3)
            )
        )

    repeats = F.filter(sequence(lit(1), size(windows) - 1), equals_previous)
    return when(windows.isNull(), 0).otherwise(
        size(array_distinct(flatten(transform(repeats, positions))))
    )
