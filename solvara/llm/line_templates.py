"""Line deduplication with a log-template tree (based on Drain, He et al., 2017), using only DataFrame functions.

1. Tokens containing a digit, ``@`` or ``://`` are masked as variables.
2. Each line is assigned to a *leaf* of a fixed-depth tree by its token count and then its leading tokens.
3. Within a leaf, each remaining token position is a *field*, and a value's *support* is the number of lines
   that have it. A line keeps its highest-support fields until its constant tokens reach the fraction
   ``similarity``; the rest become wildcards. A line with too few frequent fields is its own template.
4. Lines whose template occurs in enough documents are dropped.

Support counting replaces Drain's sequential clustering, so the result is independent of row order and a leaf
never has to fit in one task. Only hashes are shuffled until the final join, which moves each text once to
rebuild it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import count_at_most
from solvara.llm.corpus import select_texts
from solvara.operators.skew import salted_join, with_group_aggregates
from solvara.sources.scratch import store

_OTHER_WHITESPACE = "\t\v\f\r"
_ROW_KEY = ["doc_id", "text_hash"]


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 3, depth: int = 3, similarity: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``dropped_lines`` (zero-based) and ``clean_text`` per input row.

    A template that occurs in at least ``min_documents`` documents is dropped from all of them, so deduplicate
    whole documents first. ``depth`` is the number of leading tokens used in the tree. All remaining tokens
    are compared individually, regardless of line length.

    Blank lines and lines that repeat only within one document are kept. An empty text counts as one blank
    line. Duplicate rows count as one document and produce duplicate results.
    """
    rows = select_texts(docs).withColumn("text_hash", F.hash("text"))
    parsed = store(_parse_lines(rows, depth))
    # A template never spans leaves, so the many lines in leaves below the threshold can be pruned early.
    is_large_leaf = F.col("n_lines") >= min_documents
    lines = store(
        with_group_aggregates(
            parsed,
            "leaf",
            "doc_id",
            {"n_lines": (F.count("*"), F.sum)},
            having=is_large_leaf,
        )
    )
    templates = store(_extract_templates(lines, min_documents, depth, similarity))
    templated_lines = salted_join(
        lines.select(*_ROW_KEY, "line_no", "line"),
        templates,
        "line",
        spread_by="doc_id",
    )
    recurring = with_group_aggregates(
        templated_lines.select(
            *_ROW_KEY, "line_no", F.coalesce("template", "line").alias("template")
        ),
        key="template",
        spread_by="doc_id",
        figures={"n_documents": (F.count_distinct("doc_id"), F.sum)},
        having=F.col("n_documents") >= min_documents,
    )
    dropped = recurring.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
    )
    return _rebuild_documents(rows.join(dropped, _ROW_KEY, "left"))


def _parse_lines(rows: DataFrame, depth: int) -> DataFrame:
    """Return hashes of the masked ``line``, its ``leaf`` and each of its ``fields`` for every non-blank line."""
    raw, tokens = F.col("raw"), F.col("tokens")
    masked = F.regexp_replace(raw, r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S++", "<*>")
    # Don't mask a line made up only of variables, such as a row of numbers: nothing would be left to match on.
    is_maskable = (raw.contains("://") | raw.rlike("[0-9@]")) & masked.rlike(r"[^ <*>]")
    # Splitting on a single literal character is much cheaper than splitting on a regex.
    normalised = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        _OTHER_WHITESPACE,
        F.col("text"),
    )
    tokenised = (
        rows.select(
            *_ROW_KEY,
            F.posexplode_outer(F.split(normalised, "\n")).alias("line_no", "raw"),
        )
        .filter(F.trim(raw) != "")
        .withColumn(
            "tokens",
            F.array_remove(
                F.split(F.when(is_maskable, masked).otherwise(raw), " "), ""
            ),
        )
    )
    return tokenised.select(
        *_ROW_KEY,
        "line_no",
        F.xxhash64(tokens).alias("line"),
        F.xxhash64(F.size(tokens), F.slice(tokens, 1, depth)).alias("leaf"),
        F.transform(
            F.slice(tokens, depth + 1, F.size(tokens)), lambda token: F.hash(token)
        ).alias("fields"),
    )


def _extract_templates(
    lines: DataFrame, min_documents: int, depth: int, similarity: float
) -> DataFrame:
    """Return the ``template`` of each distinct ``line`` that has enough frequent fields and shares its leaf."""
    line_counts = store(lines.groupBy("leaf", "line", "fields").count())
    # Skip leaves with a single distinct line, which is always its own template.
    candidates = store(
        with_group_aggregates(
            line_counts,
            "leaf",
            "line",
            {"n_voters": (F.count("*"), F.sum)},
            having=F.col("n_voters") > 1,
        )
    )
    # The path to the leaf counts as one extra field, shared by all lines in the leaf.
    min_fields = (
        F.greatest(
            F.ceil(F.round((F.size("fields") + depth) * similarity, 6)) - depth,
            F.lit(0),
        )
        + 1
    )
    field_values = (
        candidates.withColumn("needed", min_fields.cast("int"))
        .select(
            "*", F.posexplode(F.array_prepend("fields", 0)).alias("position", "value")
        )
        .select(
            "line",
            "needed",
            "count",
            F.xxhash64("leaf", "position", "value").alias("choice"),
        )
    )
    frequent_values = with_group_aggregates(
        field_values,
        "choice",
        "line",
        {"support": (F.sum("count"), F.sum)},
        having=F.col("support") >= min_documents,
    )
    ranked = frequent_values.groupBy("line", "needed").agg(
        F.sort_array(F.collect_list(F.struct("support", "choice")), asc=False).alias(
            "choices"
        )
    )
    min_support = F.element_at("choices", F.col("needed"))["support"]
    constants = F.filter("choices", lambda field: field["support"] >= min_support)
    return ranked.filter(F.size("choices") >= F.col("needed")).select(
        "line", F.xxhash64(constants).alias("template")
    )


def _rebuild_documents(rows: DataFrame) -> DataFrame:
    dropped = F.col("dropped_lines")

    def should_keep_line(_: Column, line_no: Column) -> Column:
        return ~F.get(
            dropped, count_at_most(dropped, line_no, 2**30 - 1) - 1
        ).eqNullSafe(line_no)

    with_lines = rows.withColumns(
        {
            "lines": F.split("text", "\n"),
            "dropped_lines": F.coalesce(dropped, F.array()),
        }
    )
    clean_text = F.array_join(F.filter("lines", should_keep_line), "\n")
    return with_lines.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(dropped).cast("bigint").alias("n_dropped"),
        dropped,
        F.when(F.size(dropped) > 0, clean_text)
        .otherwise(F.col("text"))
        .alias("clean_text"),
    )
