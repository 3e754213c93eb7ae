"""Language-model scores of documents, from counts over the whole corpus.

The model is the byte model of ``ppm`` over lower-cased text with one space
between words. Beside it stands a plain word model with one added to each count.

Neither model fits a broadcast, as both grow with the corpus. So documents are
dealt into blocks of bounded size. Each block asks for what it needs: its
distinct words and distinct byte sequences, with its own training counts of
them, packed as arrays by shard. A shard adds up the counts of all blocks, works
out the chances and answers each block. The blocks then score their documents.
A frequent word is one number in each block's request, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm import ppm
from nightrate.llm.tables import map_batches, read_documents, sorted_groups, stored
from nightrate.llm.words import SPACE, Words, chunks, words_of
from nightrate.session import ship_package

BLOCK_BYTES = 8_000_000
BLOCKS_PER_SHARD = 4
END = 0x0A
#: The word that stands for the end of a document.
END_WORD = np.uint64(0)


def byte_nodes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The trie node of every byte to predict, and the document it is in.

    A text is its words with one space between them and an end byte, and starts
    after ``ppm.ORDER`` end bytes.
    """
    marks = words.data != SPACE
    marks[words.end] = True
    data = words.data.copy()
    empty = np.diff(words.first) == 0
    last = np.where(empty, words.stop, words.end[np.maximum(words.first[1:] - 1, 0)] if len(words.end) else words.stop)
    marks[last] = True
    data[last] = END
    kept = np.flatnonzero(marks)
    doc = np.searchsorted(last, kept)
    place = np.arange(len(kept)) + ppm.ORDER * (doc + 1)
    padded = np.full(len(kept) + ppm.ORDER * words.n_docs, END, np.int64)
    padded[place] = data[kept]
    nodes = np.zeros(len(kept), np.int64)
    for back in range(ppm.ORDER, -1, -1):
        nodes = (nodes << 8) | padded[place - back]
    return nodes, doc


def _word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and one end for each document, and the documents they are in."""
    ends = np.full(words.n_docs, END_WORD)
    return np.concatenate((words.hash, ends)), np.concatenate((words.doc, np.arange(words.n_docs)))


def _word_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys % np.uint64(shards)).astype(np.int64)


def _node_shard(nodes: np.ndarray, shards: int) -> np.ndarray:
    """All nodes whose last two context bytes are the same are in one shard."""
    return ((nodes >> 8) & 0xFFFF) * 0x9E3779B1 % (1 << 32) % shards


KINDS = {"word": (_word_keys, _word_shard), "node": (byte_nodes, _node_shard)}
REQUEST = "shard int, block int, kind string, keys binary, counts binary"
ANSWER = "block int, shard int, kind string, found binary, tokens long, vocabulary long"


def _requests(shards: int):
    def run(block: pa.Table) -> pa.Table:
        held_out = block.column("held_out").to_numpy()
        counted = {kind: [] for kind in KINDS}
        for at, part in chunks(block.column("text").combine_chunks()):
            words, aside = words_of(part), held_out[at:at + len(part)]
            for kind, (keys_of, _) in KINDS.items():
                keys, doc = keys_of(words)
                counted[kind].append(np.unique(keys[~aside[doc]], return_counts=True))
                others = np.unique(keys[aside[doc]])
                counted[kind].append((others, np.zeros(len(others), np.int64)))
        rows = []
        for kind, (_, shard_of) in KINDS.items():
            keys, counts = ppm.totals(*map(np.concatenate, zip(*counted[kind])))
            shard = shard_of(keys, shards)
            for s in np.unique(shard):
                own = shard == s
                rows.append((int(s), block.column("block")[0].as_py(), kind, keys[own].tobytes(), counts[own].astype("<u4").tobytes()))
        return pa.table([pa.array(x) for x in zip(*rows)], ["shard", "block", "kind", "keys", "counts"]).cast(pa.schema(
            [("shard", pa.int32()), ("block", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return run


def _short_contexts(requests: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of all nodes with no context byte and with one; there are at most 256 + 65,536."""
    def run(batches):
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for keys, n in zip(batch.column("keys"), batch.column("counts")):
                nodes = ppm.tail(np.frombuffer(keys.as_py(), np.int64), 1)
                counts += np.bincount(nodes, np.frombuffer(n.as_py(), "<u4"), 1 << 16).astype(np.int64)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["node", "n"])

    pairs = map_batches(requests.where("kind = 'node'").select("keys", "counts"), run, "node long, n long") \
        .groupBy("node").agg(F.sum("n").alias("n")).toPandas()
    one = ppm.totals(pairs["node"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64))
    return [ppm.totals(one[0] & 0xFF, one[1]), one]


def _answers(short: list[tuple[np.ndarray, np.ndarray]]):
    def run(batches):
        """For each shard, add up all blocks' counts and answer every block in the order of its keys."""
        for group in sorted_groups(batches, "cell"):
            kind = group.column("kind")[0].as_py()
            asked = [np.frombuffer(x.as_py(), np.uint64 if kind == "word" else np.int64) for x in group.column("keys")]
            counts = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in group.column("counts")])
            keys, counts = ppm.totals(np.concatenate(asked), counts.astype(np.int64))
            rest = [None] * (group.num_rows - 1)
            if kind == "word":
                values = counts.astype(np.float64)
                sums = [counts.sum()] + rest, [(counts > 0).sum()] + rest
            else:
                nodes, n = keys[counts > 0], counts[counts > 0]
                longer = [ppm.totals(ppm.tail(nodes, order), n) for order in range(2, ppm.ORDER + 1)]
                values = ppm.log10_chances(ppm.build_levels(short + longer), keys).astype(np.float32)
                sums = [None] + rest, [None] + rest
            yield pa.RecordBatch.from_arrays(
                [*(group.column(c).combine_chunks() for c in ("block", "shard", "kind")),
                 pa.array([values[np.searchsorted(keys, x)].tobytes() for x in asked], pa.binary()),
                 *(pa.array(x, pa.int64()) for x in sums)], ["block", "shard", "kind", "found", "tokens", "vocabulary"])
    return run


def _scores(shards: int, tokens: int, vocabulary: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = block.column("text").combine_chunks()
        found = {kind: {} for kind in KINDS}
        for kind, shard, values in zip(*(answers.column(c).to_pylist() for c in ("kind", "shard", "found"))):
            found[kind][shard] = np.frombuffer(values, np.float64 if kind == "word" else np.float32)
        tables = {}
        parts = [(len(part), words_of(part)) for _, part in chunks(texts)]
        for kind, (keys_of, shard_of) in KINDS.items():
            keys = np.unique(np.concatenate([np.unique(keys_of(words)[0]) for _, words in parts]))
            shard, values = shard_of(keys, shards), np.zeros(len(keys))
            for s, own in found[kind].items():
                values[shard == s] = own
            tables[kind] = keys, values
        columns = []
        for size, words in parts:
            def per_doc(doc, values=None):
                return np.bincount(doc, values, size)

            keys, doc = _word_keys(words)
            counts = ppm.find(*tables["word"], keys)
            nodes, node_doc = byte_nodes(words)
            columns.append((per_doc(doc), per_doc(doc, counts > 0).astype(np.int64), np.full(size, tokens, np.int64),
                            per_doc(doc, np.log10((counts + 1) / (tokens + vocabulary + 1))),
                            per_doc(node_doc, ppm.find(*tables["node"], nodes))))
        return pa.table([block.column("doc_id"), block.column("held_out"), *map(np.concatenate, zip(*columns))], SCORE_COLUMNS)
    return run


SCORE_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of every text under models trained on the documents that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (word model with one added to each
    count) and score (byte model). Null texts count as empty and have one token,
    the end. A null ``held_out`` counts as false. Rows without a doc_id are left
    out, and repeated rows are scored and counted each.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    shards = 1 + blocks // BLOCKS_PER_SHARD
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")

    requests = stored(dealt.applyInArrow(_requests(shards), REQUEST), "requests")
    cells = requests.withColumn("cell", F.xxhash64("shard", "kind")).repartition("cell").sortWithinPartitions("cell")
    answers = stored(map_batches(cells, _answers(_short_contexts(requests)), ANSWER), "answers")
    tokens, vocabulary = answers.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(answers.select("block", "kind", "shard", "found").groupBy("block")).applyInArrow(
        _scores(shards, tokens or 0, vocabulary or 0),
        f"doc_id {doc_id}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by doc_id, is held out of training."""
    return score_documents(read_documents(spark, sf_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
