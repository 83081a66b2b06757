"""Sort-based exact deduplication using only DataFrame functions.

Rows are range-partitioned on their normalised bytes using sampled boundaries. Spark's external sort makes
equal texts adjacent within each range, and every row is compared in full with the previous one. Equality
is never decided by a hash.

A range boundary is a text's byte prefix followed by two tie-breakers: a hash of the whole text, which
distributes texts with a common prefix, and a hash of the id, which distributes duplicates of one text. A very
large duplicate group can therefore span several ranges. This only happens to a text that is itself a boundary,
and a second, small sort of one row per range merges the partial groups.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.functions.arrays import literal_array, count_at_most
from solvara.llm.corpus import select_texts
from solvara.operators.layout import get_shuffle_partitions
from solvara.sources.scratch import store

_PREFIX_BYTES = 24
_SAMPLES_PER_RANGE = 32
_ID_ORDERS = {"smallest": F.asc, "largest": F.desc}


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lower-casing it, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    n_ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows whose texts are equal after ``normalise`` form a group, in which the row with the smallest (or
    largest) id is kept. The digest is computed on the normalised text. Null and empty texts form one group.
    A repeated row counts as a duplicate, and only one occurrence is kept. ``n_ranges`` defaults to the
    session's shuffle partition count and does not affect the result.
    """
    keep_order = [_ID_ORDERS[keep]("doc_id")]
    rows = select_texts(docs).select(
        "doc_id", _dedup_key(normalise).alias("content"), F.lit(1).alias("group_size")
    )
    hashed = _sort_in_ranges(rows, keep_order, n_ranges).withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(F.col("lead").isNotNull(), F.col("content")),
        }
    )
    return _merge_boundary_groups(
        store(_summarise_runs(hashed, "range_no")), keep_order
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    n_ranges: int | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, unchanged and with all their columns.

    Full rows are sorted, so the texts are shuffled once and no join back is needed. Ties between rows with
    the same id and equal texts are broken deterministically. Rows with a null id are dropped.
    """
    content = _dedup_key(normalise)
    text = F.col("text")
    # Null out text that equals its dedup key to avoid shuffling the same bytes twice.
    text_equals_content = text.cast("binary").eqNullSafe(content)
    row = F.struct("*").withField("text", F.when(~text_equals_content, text))
    rows = docs.dropna(subset="doc_id").select(
        "doc_id",
        content.alias("content"),
        F.struct(row.alias("row"), text_equals_content.alias("is_content")).alias(
            "load"
        ),
    )
    keep_order = [_ID_ORDERS[keep]("doc_id"), F.xxhash64(F.col("load").cast("string"))]
    first_per_run = _sort_in_ranges(rows, keep_order, n_ranges).filter("kept")
    boundary_rows = _mark_duplicate_runs(
        first_per_run.filter(F.col("lead").isNotNull()), "lead", keep_order
    ).filter("kept")
    deduplicated = first_per_run.filter(F.col("lead").isNull()).unionByName(
        boundary_rows
    )
    original_text = F.when(
        F.col("load.is_content"), F.col("content").cast("string")
    ).otherwise(F.col("load.row.text"))
    return deduplicated.select(
        F.col("load.row").withField("text", original_text).alias("row")
    ).select("row.*")


def _dedup_key(normalise: Callable[[Column], Column] | None) -> Column:
    text = F.coalesce("text", F.lit(""))
    return (F.coalesce(normalise(text), F.lit("")) if normalise else text).cast(
        "binary"
    )


def _sort_in_ranges(
    rows: DataFrame, keep_order: Sequence[Column], n_ranges: int | None
) -> DataFrame:
    """Range-partition and sort rows, adding ``range_no``, ``run_no`` and ``kept`` (true for a run's first row).

    If a run may continue in another range, its first row also gets a ``lead`` key shared by all parts of the run.
    """
    n_ranges = n_ranges or get_shuffle_partitions(rows)
    key_prefix = F.format_string(
        "%s %016x",
        F.hex(F.substring("content", 1, _PREFIX_BYTES)),
        F.xxhash64("content"),
    )
    keyed = rows.withColumn("lead", key_prefix).withColumn(
        "place", F.concat("lead", F.hex(F.xxhash64("doc_id")))
    )
    boundaries = literal_array(_sample_range_boundaries(keyed, n_ranges), "string")
    with_range = keyed.withColumn(
        "range_no", count_at_most(boundaries, F.col("place"), n_ranges)
    ).drop("place")
    marked = _mark_duplicate_runs(
        with_range.repartitionById(n_ranges, "range_no"), "range_no", keep_order
    )
    at_lower_bound, at_upper_bound = (
        F.get(boundaries, F.col("range_no") + offset).startswith(F.col("lead"))
        for offset in (-1, 0)
    )
    return marked.withColumn(
        "lead", F.when(F.col("kept") & (at_lower_bound | at_upper_bound), F.col("lead"))
    )


def _sample_range_boundaries(rows: DataFrame, n_ranges: int) -> list[str]:
    sample_size = _SAMPLES_PER_RANGE * n_ranges
    sample = rows.filter(
        draws.uniform("splitter", "doc_id") < sample_size / max(rows.count(), 1)
    )
    keys = sorted(
        row.place
        for row in sample.select("place").distinct().limit(2 * sample_size).collect()
    )
    return (
        sorted({keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def _mark_duplicate_runs(
    rows: DataFrame, partition_col: str, keep_order: Sequence[Column]
) -> DataFrame:
    """Sort by content, number the runs of consecutive duplicates, and mark the first row of each as ``kept``."""
    ordered_window = Window.partitionBy(partition_col).orderBy("content", *keep_order)
    marked = rows.withColumn(
        "kept", ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return marked.withColumn("run_no", F.count_if("kept").over(cumulative_window))


def _summarise_runs(rows: DataFrame, partition_col: str) -> DataFrame:
    run_window = Window.partitionBy(partition_col, "run_no")
    keep_id = F.max(F.when(F.col("kept"), F.col("doc_id"))).over(run_window)
    return rows.withColumns(
        {"keep_id": keep_id, "group_size": F.sum("group_size").over(run_window)}
    )


def _merge_boundary_groups(runs: DataFrame, keep_order: Sequence[Column]) -> DataFrame:
    """Merge runs that span a range boundary. Each range has at most two, so their aggregates can be broadcast."""
    run_key = F.struct("range_no", "run_no")
    boundary_rows = runs.filter(F.col("lead").isNotNull()).withColumn("part", run_key)
    merged = _summarise_runs(
        _mark_duplicate_runs(boundary_rows, "lead", keep_order), "lead"
    )
    group_stats = merged.select(
        "part", F.struct("keep_id", "group_size", "kept").alias("whole")
    )
    return (
        runs.withColumn("part", run_key)
        .join(F.broadcast(group_stats), "part", "left")
        .select(
            "doc_id",
            F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
            F.coalesce("whole.group_size", "group_size").alias("group_size"),
            (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
            "text_sha256",
        )
    )
