"""Test the resumable build job: sequences decode to the documents, and a restart skips completed stages."""

import os
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from solvara.llm import stages
from solvara.llm.build import build_sequences
from tests.llm import made_up


def stop(spark, docs, data_dir):
    raise InterruptedError


def test_interrupted_job_resumes_and_sequences_decode_to_deduplicated_texts(
    spark, tmp_path
):
    texts = ["A first text.", "Another, with Ünïcödé.", "A first text.", None]
    data_dir = made_up.write_corpus(
        tmp_path, [{"doc_id": n, "text": text} for n, text in enumerate(texts)], []
    )

    def build(dedup_stage, pack_stage):
        return build_sequences(
            spark,
            [("dedup", dedup_stage), ("layout", pack_stage)],
            data_dir,
            f"{tmp_path}/out",
        )

    with pytest.raises(InterruptedError):
        build(stages.drop_exact_copies, stop)
    (sequence,) = build(stop, stages.pack_sequences)["sequences"].collect()
    assert build(stop, stop)["sequences"].collect() == [sequence]

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    decoded = [
        tokenizer.decode(ids[start : end - 1])
        for start, end in pairwise([*sequence.offsets, len(ids)])
    ]
    assert dict(zip(sequence.doc_ids, decoded, strict=True)) == {
        1: texts[1],
        2: texts[2],
        3: "",
    }


def test_rejects_output_dir_owned_by_another_job(spark, tmp_path):
    data_dir = made_up.write_corpus(tmp_path, [], [])
    pipeline = [("layout", stages.pack_sequences)]
    assert (
        build_sequences(spark, pipeline, data_dir, f"{tmp_path}/out")[
            "sequences"
        ].collect()
        == []
    )
    with pytest.raises(ValueError, match="another job"):
        build_sequences(spark, pipeline, f"{tmp_path}/other", f"{tmp_path}/out")
