"""All stages of the corpus pipeline on rows with nulls, repeats, copies and empty texts."""

import re

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from nightrate.llm.bpe import tokenizer_definition
from rows import SCHEMA, documents, words_of


def shingles(text):
    words = words_of(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_stages_on_odd_rows(spark, scratch_dir):
    rows = [r for r in documents(60) if r[0] is not None]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    texts, kept = {r[0]: r[1] or "" for r in rows}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), docs.schema)
        kept[name] = {r.doc_id for r in docs.collect()}
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {i for i, text in texts.items() if len(words_of(text)) > 20} <= kept["language"] | {i for i in texts if texts[i].startswith("x x")}

    normal = lambda i: re.sub(r"[\x20\x09-\x0D]+", " ", texts[i])
    assert len({normal(i) for i in kept["exact copies"]}) == len(kept["exact copies"]) and {normal(i) for i in kept["exact copies"]} == {normal(i) for i in kept["language"]}
    close = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    sets = {i: shingles(texts[i]) for i in kept["exact copies"]}
    left = sorted(kept["near copies"])
    assert len(left) < len(sets) and not any(close(sets[a], sets[b]) for a in left for b in left if a < b)
    assert all(i in left or any(close(sets[i], sets[j]) for j in sets if j != i) for i in sets)
    assert set() < kept["mix"] <= kept["near copies"]

    library = Tokenizer.from_str(tokenizer_definition())
    encoded = corpus_pipeline.encode(spark, docs, scratch_dir).collect()
    assert {r.doc_id for r in encoded} == kept["mix"]
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in encoded)
