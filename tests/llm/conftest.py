"""Corpus directory fixtures, including a synthetic corpus of edge cases."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    rows = made_up.make_edge_case_rows()
    labels = [{"doc_id": row["doc_id"], "quality": 1, "toxic": 0} for row in rows[:70]]
    labels += [
        {"doc_id": rows[70]["doc_id"]},
        {"doc_id": 10**9, "quality": 0, "toxic": 1},
    ]
    return made_up.write_corpus(tmp_path_factory.mktemp("odd_corpus"), rows, labels)


@pytest.fixture(scope="session", params=["tiny_dir", "odd_corpus_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
