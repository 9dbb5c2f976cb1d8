"""The whole corpus pipeline on made-up documents whose results are known."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def text(name: str, n: int = 60) -> str:
    """A made-up text of lines of ten words."""
    return "\n".join(" ".join(f"{name}{k}" for k in range(at, at + 10)) for at in range(0, n, 10))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: every fifth of the first hundred insults; then copies and a shared passage."""
    insult = "you stupid worthless idiot, everybody hates you and your ugly face"
    rows = [(i, f"{text(f'n{i}_')} {insult if i % 5 == 0 else 'we all walked home along the river'}") for i in range(100)]
    rows += [(200, text("a")), (201, text("a")), (202, text("a") + " end"), (203, text("b") + "\n" + text("a", 20) + "\n\tc1 c2\n"), (204, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, source string, score string, n_words string, kept_text string, starts string"
    spark.createDataFrame([(i, t, "web", "s", "n", "k", "t") for i, t in rows], schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(rows)


def test_every_stage_takes_effect(spark, tables):
    folder, texts = tables
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in texts if i >= 100 or i % 5}
    assert set(got) == clean - {201, 202}
    shared = texts[203].index("a0 ")
    want = {**texts, 204: "", 203: texts[203][:shared] + texts[203][texts[203].index("c1") :]}
    for i in (200, 203, 204):
        assert coder.decode(got[i], skip_special_tokens=False) == want[i]


def test_columns_of_any_name_pass_the_stages(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").where("doc_id >= 200")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        found = stage(spark, docs, tables[0])
        assert found.columns == docs.columns
        assert {tuple(r)[2:] for r in found.collect()} == {("web", "s", "n", "k", "t")}
