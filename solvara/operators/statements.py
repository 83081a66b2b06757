"""Clean, deduplicate, label and split the financial statements in raw yearly extracts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.functions.arrays import to_packed
from solvara.functions.cells import (
    SENTINELS,
    count_missing,
    parse_ratios,
    parse_ratios_literally,
    ratio_cells,
    ratio_name,
    read_ratios,
)
from solvara.operators.layout import (
    COPIES_PER_CHUNK,
    repeat_rows,
    get_shuffle_partitions,
    use_all_cores,
)
from solvara.operators.ordered import (
    with_running_totals,
    with_random_positions,
    aggregate_in_ranges,
)
from solvara.schema import N_RATIOS, RATIOS, STATEMENT_KEY
from solvara.sources.scratch import store

TRAIN_SHARE = 0.75
N_FOLDS = 4


def has_outcome(label: str = "label") -> Column:
    """Return a predicate that the label is 0 or 1, rather than null or an invalid code."""
    return F.col(label).isin(0, 1)


def clean_extracts(extracts: DataFrame, names: Sequence[str] = RATIOS) -> DataFrame:
    """Rename ``class`` to ``label`` and parse the named columns into a ``ratios`` array, keeping all rows."""
    keep_cols = [
        column
        for column in extracts.columns
        if column not in (*STATEMENT_KEY, *RATIOS, "class")
    ]
    return use_all_cores(extracts, STATEMENT_KEY).select(
        *STATEMENT_KEY,
        *keep_cols,
        F.col("class").alias("label"),
        parse_ratios(ratio_cells(names)).alias("ratios"),
    )


def clean_with_exact_sentinels(
    extracts: DataFrame, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Like ``clean_extracts``, in single precision and matching sentinels such as ``0`` and ``?`` as exact strings."""
    ratios = parse_ratios_literally(ratio_cells(), sentinels)
    parsed = use_all_cores(extracts, STATEMENT_KEY).withColumn("ratios", ratios)
    n_zeros = F.size(F.filter("ratios", lambda value: value == 0))
    return parsed.select(
        *STATEMENT_KEY,
        F.col("class").alias("label"),
        n_zeros.alias("n_zeros_kept"),
        "ratios",
    )


def get_distinct_statements(
    extracts: DataFrame, names: Sequence[str] = RATIOS
) -> DataFrame:
    """Return one cleaned row per statement."""
    return deduplicate_statements(clean_extracts(extracts, names))


def get_packed_statements(
    extracts: DataFrame, parser: Callable[[pa.Array], np.ndarray] = read_ratios
) -> DataFrame:
    """Return each distinct statement's key, ``label`` and packed ``ratios``. ``parser`` converts cells to numbers."""
    rows = use_all_cores(
        extracts.select(*STATEMENT_KEY, F.col("class").alias("label"), *RATIOS),
        STATEMENT_KEY,
    )
    return deduplicate_statements(pack_cells(rows, parser))


def pack_cells(
    rows: DataFrame, parser: Callable[[pa.Array], np.ndarray] = read_ratios
) -> DataFrame:
    """Replace the raw ratio columns with a single packed binary ``ratios`` column."""
    passthrough = rows.drop(*RATIOS)
    names = passthrough.columns
    schema = f"{passthrough.schema.toDDL()}, ratios BINARY"

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = np.transpose(
                [parser(cells) for cells in batch.columns[len(names) :]]
            )
            yield batch.select(names).append_column("ratios", to_packed(ratios))

    return rows.selectExpr(
        *names, *(f"string({name}) AS {name}" for name in RATIOS)
    ).mapInArrow(parse_batches, schema)


def deduplicate_statements(rows: DataFrame) -> DataFrame:
    """Deduplicate on the statement key. Rows that share a key are re-sent copies, so any one can be kept."""
    return rows.dropDuplicates(list(STATEMENT_KEY))


def get_labelled_statements(
    extracts: DataFrame, names: Sequence[str] = RATIOS
) -> DataFrame:
    """Return the cleaned, deduplicated statements with a valid label. All models are trained on these."""
    return get_distinct_statements(extracts.filter(has_outcome("class")), names)


def materialize_sorted_by_label(rows: DataFrame) -> DataFrame:
    """Materialize cleaned rows as Parquet, sorting each file by ``label`` so single-class scans can skip data."""
    return store(rows.sortWithinPartitions("label"))


def get_labelled_keys(extracts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the distinct key, label and ``keep_cols`` of labelled statements, without reading their ratios."""
    labelled = extracts.filter(has_outcome("class"))
    return labelled.select(
        *STATEMENT_KEY, *keep_cols, F.col("class").alias("label")
    ).distinct()


def get_complete_statements(extracts: DataFrame) -> DataFrame:
    """Return the labelled statements that have no missing ratios, with the ratios as ``features``."""
    # Exploding zero or one element drops rows before the shuffle; a filter would parse each cell twice.
    complete_ratios = F.explode(
        F.filter(F.array("ratios"), lambda ratios: count_missing(ratios) == 0)
    )
    rows = clean_extracts(extracts.filter(has_outcome("class")))
    return rows.select(
        *STATEMENT_KEY, "label", complete_ratios.alias("features")
    ).dropDuplicates(list(STATEMENT_KEY))


def explode_ratios(rows: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode ``ratios`` into one row per element, with ``keep_cols``, a zero-based ``position`` and ``value``."""
    # posexplode_outer stops Spark from inferring a size filter that would compute the array a second time.
    return rows.select(
        *keep_cols, F.posexplode_outer("ratios").alias("position", "value")
    )


def explode_non_null_ratios(rows: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Like ``explode_ratios``, but drop null values."""
    return explode_ratios(rows, *keep_cols).filter(F.col("value").isNotNull())


def build_ratio_positions(spark: SparkSession) -> DataFrame:
    """Build one row per ratio ``position``, so that results can include ratios with no values."""
    return spark.range(N_RATIOS, numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )


def name_ratios(result: DataFrame, names: Sequence[str] = RATIOS) -> DataFrame:
    """Replace ``position`` with an ``attr`` column holding the ratio name."""
    return result.withColumn(
        "position", ratio_name("position", names)
    ).withColumnRenamed("position", "attr")


def ratio_columns(names: Sequence[str]) -> list[Column]:
    """Extract the named elements of a full ``ratios`` array as separate columns."""
    return [F.expr(f"ratios[{RATIOS.index(name)}] AS {name}") for name in names]


def assign_split(train_share: float = TRAIN_SHARE, seed: int = draws.SEED) -> Column:
    """Assign ``train`` or ``test`` deterministically from the statement key and seed."""
    is_train = draws.uniform("split", *STATEMENT_KEY, seed=seed) < train_share
    return F.when(is_train, "train").otherwise("test").alias("split")


def assign_stratified_split(
    statements: DataFrame, train_share: float = TRAIN_SHARE, seed: int = draws.SEED
) -> DataFrame:
    """Add a ``split`` column that assigns ``train_share`` of each ``label`` to training, to the nearest row.

    Rows are ordered by the random value that ``assign_split`` uses, so the two splits differ as little as possible.
    """
    ranked = with_random_positions(statements, STATEMENT_KEY, "split", ["label"], seed)
    is_train = F.col("position") < F.round(F.col("group_size") * train_share)
    return ranked.select(
        *statements.columns, F.when(is_train, "train").otherwise("test").alias("split")
    )


def assign_fold(keys: Sequence[str] = STATEMENT_KEY, seed: int = draws.SEED) -> Column:
    """Assign a cross-validation fold from the row key, independently of the train/test split."""
    return draws.choice(N_FOLDS, "fold", *keys, seed=seed).alias("fold")


def with_row_index(extracts: DataFrame) -> DataFrame:
    """Return every raw row with a consecutive ``row_index`` in key order and ``ratios`` as a string array.

    Indexes are computed from the keys alone. The ratio values are deduplicated and shuffled
    once, and the duplicate rows are restored afterwards.
    """
    counts = aggregate_in_ranges(
        extracts, ["year_no"], "id", F.count("*").alias("copies")
    )
    offsets = with_running_totals(
        counts, ["copies"], [], ["year_no", "range_no"], ["id"]
    )
    payload = extracts.select(
        *STATEMENT_KEY, F.col("class").alias("label"), ratio_cells().alias("ratios")
    )
    indexed = payload.dropDuplicates(list(STATEMENT_KEY)).join(
        offsets.hint("merge"), list(STATEMENT_KEY)
    )
    is_hot_key = F.col("copies") > COPIES_PER_CHUNK
    normal_rows = indexed.filter(~is_hot_key).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    hot_key_rows = repeat_rows(
        indexed.filter(is_hot_key),
        STATEMENT_KEY,
        "copies",
        get_shuffle_partitions(extracts),
    )
    return normal_rows.unionByName(hot_key_rows).select(
        (F.col("copies_before") + F.col("copy_no")).alias("row_index"),
        *STATEMENT_KEY,
        "label",
        "ratios",
    )
