"""Test that train/test splits and folds are proportional, complete and independent of row order."""

import math
from collections import Counter

from solvara.plans import features
from tests import made_up, plain


def iter_strata(rows):
    yield rows
    yield [row for row in rows if row.id < 100]
    for column in ("label", "year_no"):
        for value in {row[column] for row in rows}:
            yield [row for row in rows if row[column] == value]


def test_split_and_fold_proportions_hold_in_every_stratum(spark, data_dir):
    rows = sorted(features.fold_assignment(spark, data_dir).collect())
    assert [row[:2] for row in rows] == plain.statements(data_dir).keys
    assert [row[:4] for row in rows] == sorted(
        features.train_test_split(spark, data_dir).collect()
    )
    assert all((row.fold is None) == (row.split == "test") for row in rows)
    for stratum in iter_strata(rows):
        counts = Counter(row.fold for row in stratum if row.split == "train")
        assert (
            abs(counts.total() - 0.75 * len(stratum)) <= 2 * math.sqrt(len(stratum)) + 1
        )
        assert all(
            abs(counts[fold] - counts.total() / 4) <= 2 * math.sqrt(counts.total()) + 1
            for fold in range(4)
        )


def test_fold_assignment_is_stable_when_rows_are_added_or_reordered(spark, tmp_path):
    rows = made_up.statements(120, bankrupt=20)
    before_dir = made_up.write_tables(tmp_path / "before", yearly_ratios=rows[:70])
    after_dir = made_up.write_tables(
        tmp_path / "after", yearly_ratios=rows[::-1] + rows[:9]
    )
    old_folds, new_folds = (
        set(features.fold_assignment(spark, path).collect())
        for path in (before_dir, after_dir)
    )
    assert old_folds < new_folds


def test_stratified_split_is_exact_and_close_to_unstratified_split(spark, data_dir):
    rows = sorted(features.stratified_split(spark, data_dir).collect())
    unstratified = features.train_test_split(spark, data_dir).collect()
    assert [row[:2] for row in rows] == plain.statements(data_dir).keys
    for label in (0, 1):
        train, unstratified_train = (
            {row for row in split if row[2:] == (label, "train")}
            for split in (rows, unstratified)
        )
        assert len(train) == math.floor(
            0.75 * sum(row.label == label for row in rows) + 0.5
        )
        assert train <= unstratified_train or unstratified_train <= train
