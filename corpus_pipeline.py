"""The training-corpus pipeline: documents in, token ids out.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
it as Parquet in the shared folder and gives the next stage what it reads back.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm import bpe, language
from nightrate.llm.exact_copies import exact_copies
from nightrate.llm.mixing import WEIGHTS, mix_sources, with_domain
from nightrate.llm.near_copies import near_copies
from nightrate.llm.tables import read_documents, stored

#: Share of all tokens that the mix may take; less leaves more room to meet the weights.
MIX_SHARE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text fits no known language."""
    rejected = language.document_languages(docs).where(F.col("language") == language.UNKNOWN).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id among equal texts."""
    return docs.join(exact_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies, by shingles of five words."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that sources follow the target weights, each document once at most."""
    chosen = mix_sources(with_domain(docs), WEIGHTS, MIX_SHARE).select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with the document's doc_id, lang and source."""
    return bpe.encode_texts(docs, bpe.tokenizer_definition(), decoded=False).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
