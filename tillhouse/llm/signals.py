"""Document-level text quality signals, computed with built-in Spark expressions only."""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regex, \S matches any character except space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_signals(documents: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return the `passthrough` columns and these counts per `text` (all 0 if null or empty).

    * `n_words`, `n_distinct_words` and `word_chars`, with words split on ASCII whitespace.
    * `n_symbols`, `n_capitals`, `n_non_letters` and `n_stops` (runs of `.!?`) within those words.
    * `n_lines`: non-blank lines, of which `n_dup_lines` duplicate an earlier line.
    * `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = documents.select(
        *passthrough,
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        # Collapsing spaces and a-z removes most of the text, making the regex counts below cheap.
        F.regexp_replace(text, f"[ {ascii_lowercase}]+", " ").alias("rest"),
    ).withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("rest", F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("rest", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("rest", F.lit(r"[^\s\p{L}\p{M}]")),
        "n_stops": F.regexp_count("rest", F.lit(r"[.!?]+")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(
            _window_hashes(F.col("hashes"), REPEAT_WINDOW), _count_repeated_words
        ),
    }
    names = tokenized.columns[: len(passthrough)]
    return tokenized.select(
        *names, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, clamping the denominator to at least 1 so that 0/0 is 0."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _window_hashes(hashes: Column, width: int) -> Column:
    """Hash each sliding window by combining its halves' hashes. `width` must be a power of two."""
    if width == 1:
        return hashes

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width // 2, F.lit(0))
        first, second = (F.slice(halves, start, count) for start in (1, 1 + width // 2))
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return _evaluate_once(_window_hashes(hashes, width // 2), combine_halves)


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words in repeated windows, skipping the sort if all window hashes are distinct."""
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    windows = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    starts = _evaluate_once(F.sort_array(windows), _repeated_window_starts)
    return F.when(
        has_duplicates, _evaluate_once(starts, _count_covered_words)
    ).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_hash, next_hash = (
            F.get(windows, i + offset)["hash"] for offset in (-1, 1)
        )
        return (prev_hash == window["hash"]) | (next_hash == window["hash"])

    return F.sort_array(F.filter(windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)
