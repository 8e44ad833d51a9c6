"""The whole pipeline over a small made-up table with NULLs, copies, near copies, toxic and foreign texts."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from reviewmart.llm.queries import END_ID, WORD_TOKENIZER, tokenizer_file

WORDS = "the of and river stone light morning paper window garden under walking slowly toward bright harbour".split()


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n))


def _write(spark, docs, labels, folder: str) -> None:
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_packs_one_clean_copy_of_each_text(spark, scratch):
    rng = random.Random(31)
    clean = [_text(rng, 80) for _ in range(120)]
    # "grobnik" is made up for the test, as an insult that no list has.
    toxic = [f"{_text(rng, 40)} you grobnik {_text(rng, 40)} such a grobnik" for _ in range(40)]
    docs = [(i, t, "en", "web") for i, t in enumerate([*clean, *toxic])]
    labels = [(i, 1, int(i >= 120)) for i in range(160)]
    docs += [(200 + i, clean[i], "en", None) for i in range(10)]
    docs += [(300 + i, f"{clean[i]} more", None, "web") for i in range(10)]
    docs += [(400, None, None, None), (401, "", "en", "web"), (402, "12 + 3", "en", "web"), (403, "ภาษาไทย" * 20, None, "web")]
    _write(spark, docs, labels, f"{scratch}/some")
    rows = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    packed: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        packed.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    assert packed == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, END_ID] for i, t in enumerate(clean)}


def test_pipeline_of_an_empty_table_is_empty(spark, scratch):
    _write(spark, [], [], f"{scratch}/none")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
