import random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text


@pytest.mark.parametrize("name", ["language_id", "secret_scan", "byte_bpe"])
def test_stage_plan_has_single_arrow_eval_python_node(spark, tmp_path, capsys, name):
    docs = make_documents(
        spark, [(1, generate_text(random.Random(1), 50), "xx", "web")]
    )

    dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).explain()

    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
