"""Rule-based quality filtering: remove lines that violate a rule, then reject documents that lose too much text.

A *word* is a run of characters other than ASCII whitespace, and lines are delimited by ``\\n``.
"""

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.llm.corpus import select_texts

REPEAT_WINDOW = 8
_SYMBOL = r"[#*$%&|<>]"
_SHORT_LINE = 200

# Link and button labels that appear as standalone lines in scraped pages.
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "share",
    "share this",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "contact us",
)

# Phrases found in legal footers, consent banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def is_navigation(line: Column) -> Column:
    """Flag standalone link labels, and menus or breadcrumbs with three or more short, delimited items."""
    n_separators = _count_matches(line, r" [|>»›•·] ")
    is_menu = n_separators >= F.greatest(F.lit(2), F.length(line) / 30)
    return is_menu | line.rlike(rf"(?i)^\W*+(?:{'|'.join(_NAVIGATION_LABELS)})\W*+$")


def is_boilerplate(line: Column) -> Column:
    """Flag short lines containing a boilerplate phrase. Longer paragraphs that mention one are not flagged."""
    return (F.length(line) <= _SHORT_LINE) & line.rlike(
        f"(?iu){'|'.join(_BOILERPLATE_PHRASES)}"
    )


def lacks_punctuation(line: Column) -> Column:
    """Flag lines that contain no sentence-ending punctuation."""
    return ~line.rlike(r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]""")


def has_excess_punctuation(line: Column) -> Column:
    """Flag lines with at least three symbols or pairs of ``!``/``?``, and at least one per twenty characters."""
    return _count_matches(line, f"{_SYMBOL}|[!?][!?]") >= F.greatest(
        F.lit(3), F.length(line) / 20
    )


def stutters(line: Column) -> Column:
    """Flag lines that contain the same word five times in a row."""
    return line.rlike(r"(?<!\S)(\S++)(?:\s++\1(?!\S)){4}")


LINE_RULES: Mapping[str, Callable[[Column], Column]] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "no_punctuation": lacks_punctuation,
    "excess_punctuation": has_excess_punctuation,
    "stutter": stutters,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return statistics for the original text, the cleaned text and the filter result for each input row.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line)
      and ``n_repeat_words`` (words covered by repeated 8-grams) describe the original text.
    * ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated.
    * ``n_<rule>_lines`` counts removed lines by the first rule they violate. Blank lines are kept.
    * ``clean_text`` is the remaining text, and ``lost_share`` is the fraction of characters removed.
    * ``kept``: the base checks pass and ``lost_share`` is at most ``max_lost_share``.

    An empty text has zero counts and fails the base checks. Duplicate rows produce duplicate results.
    No shuffle is required.
    """

    def evaluate_line(line: Column) -> Column:
        violation = F.coalesce(
            *(F.when(rule(line), name) for name, rule in rules.items()),
            F.lit(None).cast("string"),
        )
        return F.struct(
            line.alias("line"), F.when(line.rlike(r"\S"), violation).alias("broken")
        )

    def count_violations(rule_name: str) -> Column:
        return F.size(
            F.filter("judged", lambda entry: entry["broken"] == rule_name)
        ).cast("bigint")

    text = F.col("text")
    non_blank_lines = F.col("worded_lines")
    evaluated = (
        select_texts(docs)
        .withColumn("lines", F.split(text, "\n"))
        .withColumns(
            {
                "judged": F.transform("lines", evaluate_line),
                "worded_lines": F.filter("lines", lambda line: line.rlike(r"\S")),
                "words": _compute_word_stats(text),
            }
        )
    )
    doc_stats = evaluated.select(
        "doc_id",
        "words.n_words",
        (F.length(text) - F.col("words.n_spaces")).alias("word_chars"),
        _count_matches(text, _SYMBOL).alias("n_symbols"),
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
        .cast("bigint")
        .alias("n_dup_lines"),
        "words.n_repeat_words",
        *(count_violations(name).alias(f"n_{name}_lines") for name in rules),
        F.array_join(
            F.filter("judged", lambda entry: entry["broken"].isNull())["line"], "\n"
        ).alias("clean_text"),
        F.length(text).alias("n_chars"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    lost_share = (F.col("n_chars") - F.length("clean_text")) / F.greatest(
        "n_chars", F.lit(1)
    )
    return doc_stats.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= max_lost_share)).alias("kept"),
        *(f"n_{name}_lines" for name in rules),
        lost_share.alias("lost_share"),
        "clean_text",
    )


def _compute_word_stats(text: Column) -> Column:
    def compute_text_stats(text: bytes) -> dict[str, int]:
        words = text.split()
        ngrams = list(
            zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False)
        )
        counts = Counter(ngrams)
        starts = (
            []
            if len(counts) == len(ngrams)
            else [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        )
        n_repeated = (
            np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW).sum()
            if starts
            else 0
        )
        return {
            "n_words": len(words),
            "n_spaces": len(text) - sum(map(len, words)),
            "n_repeat_words": int(n_repeated),
        }

    def compute_batch_stats(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_stats(text.as_py()) for text in batch.cast(pa.large_binary())]
        )

    return F.arrow_udf(
        compute_batch_stats,
        "STRUCT<n_words BIGINT, n_spaces BIGINT, n_repeat_words BIGINT>",
    )(text)
