"""Test template-based line deduplication on synthetic documents and against a pure-Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

from solvara.llm import line_templates, queries
from solvara.llm.line_templates import drop_recurring_lines
from solvara.sources.scratch import store
from tests.comparing import get_physical_plan
from tests.llm import made_up


def parse(line):
    words = made_up.split_words(line)
    masked = ["<*>" if re.search("[0-9@]|://", word) else word for word in words]
    tokens = masked if set("".join(masked)) - set("<*>") else words
    return tuple(
        (len(tokens), *tokens[:3], position, field)
        for position, field in enumerate([(), *tokens[3:]])
    )


def reference_cleaning(texts):
    lines = [
        (doc_id, line, parse(line))
        for doc_id, text in texts.items()
        for line in text.split("\n")
    ]
    lines = [entry for entry in lines if made_up.split_words(entry[1])]
    support = Counter(key for _, _, token_keys in lines for key in token_keys)
    templates = {}
    doc_ids_by_template = defaultdict(set)
    for doc_id, line, token_keys in lines:
        cutoff_rank = max(math.ceil(round(0.7 * (len(token_keys) + 2), 6)) - 3, 0)
        min_support = sorted((support[key] for key in token_keys), reverse=True)[
            cutoff_rank
        ]
        templates[line] = tuple(
            key for key in token_keys if min_support < 3 or support[key] >= min_support
        )
        doc_ids_by_template[templates[line]].add(doc_id)
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if len(doc_ids_by_template[templates.get(line)]) < 3
        )
        for doc_id, text in texts.items()
    }


def test_line_dedup_matches_reference(spark, corpus_dir):
    texts = {
        doc_id: row["text"] or ""
        for doc_id, row in made_up.read_rows(corpus_dir, "documents").items()
    }
    actual = queries.line_dedup(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.clean_text) for row in actual) == sorted(
        reference_cleaning(texts).items()
    )


def test_long_templates_are_compared_word_by_word(spark):
    def make_variant(name, doc_id, positions):
        unique_word = "".join(chr(97 + int(digit)) for digit in str(doc_id))
        return " ".join(
            unique_word if i in positions else name + "x" * (i % 7) for i in range(100)
        )

    slots = {
        "few": range(8, 100, 16),
        "most": range(10, 100, 3),
        "excess": range(7, 100, 3),
    }
    assert [len(positions) for positions in slots.values()] == [6, 30, 31]
    texts = [
        "\n".join(make_variant(name, i, positions) for name, positions in slots.items())
        for i in range(20)
    ]
    actual = drop_recurring_lines(made_up.documents(spark, texts)).collect()
    assert [row.dropped_lines for row in actual] == [[0, 1]] * len(texts)


def test_drops_boilerplate_with_variable_fields_and_preserves_prose(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        line_templates,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or store(df),
    )
    rng = random.Random(0)
    bodies = [made_up.generate_prose(rng, 66) for _ in range(12)]
    bodies[
        0
    ] += "\n\nOnly here, but often.\nOnly here, but often.\nOnly here, but often."
    bodies[1] += "\nThis article was never meant to be read at all"
    texts = [
        f"Page {page_no} of 12, updated 2024-03-{page_no:02}\n{body}\n"
        f"This article was written by {chr(65 + page_no)}nn for the {['news', 'arts'][page_no % 2]} desk\n"
        f"This article was moved from {chr(65 + page_no)}town into our public archive"
        for page_no, body in enumerate(bodies)
    ]
    cleaned_df = drop_recurring_lines(made_up.documents(spark, texts))
    actual = sorted(cleaned_df.collect())
    assert [row.clean_text for row in actual] == bodies
    assert actual[5][1:4] == (5, 3, [0, 3, 4])
    assert not any(
        re.search("Python|Pandas|Arrow", plan)
        for plan in [*plans, get_physical_plan(cleaned_df)]
    )
