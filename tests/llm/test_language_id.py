"""Test language identification: held-out accuracy, and distances against pure-Python n-gram profiles."""

import random
import zlib
from collections import Counter

import pytest

from solvara.llm import language_id, queries
from solvara.llm.language_id import identify_languages, build_language_profiles
from tests.llm import made_up


def count_ngrams(text):
    letters = "".join(
        character if character.isalpha() else " " for character in text.lower()
    )
    padded = f" {' '.join(letters.split())} "
    return Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )


def rank_ngrams(counts, size):
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    ground_truth = made_up.read_rows(sample_dir, "documents")
    actual = queries.language_id(spark, sample_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(ground_truth)
    ]
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id]["lang"]
        for row in actual
        if row.held_out
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_scores_match_out_of_place_distance_on_full_text(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 100)
    rng, size = random.Random(0), 60
    rows = [
        {
            "doc_id": doc_id,
            "text": made_up.generate_prose(rng, rng.choice([1, 5, 200]), lang),
            "lang": lang,
        }
        for doc_id, lang in enumerate(list(made_up.SYLLABLES) * 8)
    ]
    profiles = {
        lang: rank_ngrams(
            sum(
                (count_ngrams(row["text"]) for row in rows if row["lang"] == lang),
                Counter(),
            ),
            size,
        )
        for lang in made_up.SYLLABLES
    }
    docs = made_up.documents(spark, rows)
    actual = sorted(
        identify_languages(
            docs.drop("lang"), build_language_profiles(docs, size), size
        ).collect()
    )
    for row, result in zip(rows, actual, strict=True):
        doc_profile = rank_ngrams(count_ngrams(row["text"]), size)
        distance, lang = min(
            (
                sum(
                    abs(rank - profile[ngram]) if ngram in profile else size
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        assert result[1:] == (
            lang,
            pytest.approx(1 - distance / (size * len(doc_profile))),
        )


def test_returns_undetermined_without_letters_or_profiles_and_breaks_ties_alphabetically(
    spark,
):
    tied_docs = made_up.documents(
        spark,
        [{"doc_id": 1, "text": "same", "lang": lang} for lang in ("b", "a", None)],
    )
    docs = made_up.documents(spark, [None, "", "12 + 3 😀", "same", "漢"])
    actual = [
        row[1:]
        for row in sorted(
            identify_languages(docs, build_language_profiles(tied_docs)).collect()
        )
    ]
    assert actual == [("und", 0.0)] * 3 + [("a", 1.0), ("a", pytest.approx(0.2))]
    assert {
        row[1:]
        for row in identify_languages(docs, build_language_profiles(docs)).collect()
    } == {("und", 0.0)}
