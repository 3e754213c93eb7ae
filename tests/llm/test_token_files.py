import glob
import io
import os

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from nightrate.llm import token_files
from nightrate.llm.bpe import tokenizer_definition
from nightrate.llm.token_files import TokenFile, read_token_files, with_starts, write_token_files
from rows import SCHEMA, documents


@pytest.mark.parametrize("by_words", [True, False])
def test_files_hold_what_the_library_encodes(spark, scratch_dir, by_words):
    # Made-up texts with odd spaces, control characters, special tokens and letters that change when lower-cased or composed.
    odd = ["a\x1cb", "it's 10 km", "x\u0085y z", " ́é ́", "ΟΔΟΣ Σ", "<|endoftext|> a<|startoftext|>b", "\x00 \v\f", "🙂 👩‍👩‍👧",
           "<|ENDOFTEXT|> A.B", "IT'S. a-, b.c! 3.5, d'll? é. x.́ y'S,'s"]
    rows = documents() + [(10_000 + k, text, None, None, None, None) for k, text in enumerate(odd)]
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch_dir}/t", tokenizer_definition(), by_words=by_words)
    got = sorted(with_starts(read_token_files(spark, f"{scratch_dir}/t")).collect(), key=lambda r: r.start)
    rows = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or ""))
    library, start = Tokenizer.from_str(tokenizer_definition()), 0
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for r, (_, text, *_) in zip(got, rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_only_requested_documents_are_unpacked(spark, scratch_dir, monkeypatch):
    rows = [(k, f"text {k}") for k in range(40)]
    write_token_files(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1), f"{scratch_dir}/t", tokenizer_definition())
    assert sorted(r.doc_id for r in read_token_files(spark, f"{scratch_dir}/t", [3, 17, 99]).collect()) == [3, 17]
    name = max(glob.glob(f"{scratch_dir}/t/part-*"), key=os.path.getsize)
    content = bytearray(open(name, "rb").read())
    whole = TokenFile(io.BytesIO(bytes(content)))
    # Any Zstandard reader unpacks the file as a whole.
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bytes(content)), read_across_frames=True).read()
    assert plain == b"".join(whole.ids(k) for k in range(len(whole.doc_ids)))
    content[int(whole.starts[3]) - 1] ^= 1  # damages the third document
    damaged = TokenFile(io.BytesIO(bytes(content)))
    assert damaged.ids(3) == whole.ids(3)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.ids(2)
    with pytest.raises(ValueError):
        TokenFile(io.BytesIO(bytes(content[:-1])))


def test_several_files_of_one_partition_stay_in_order():
    writer, files = token_files.FileWriter(7), []
    for k in range(3):
        writer.add(k, np.arange(k + 1, dtype="<u4").tobytes())
        files.append(TokenFile(io.BytesIO(writer.finish() + b"\xb1\xea\x92\x8f")))
    assert [f.place for f in files] == [(7, 0), (7, 1), (7, 2)] and [f.n_tokens.tolist() for f in files] == [[1], [2], [3]]


def test_no_documents(spark, scratch_dir):
    write_token_files(spark.createDataFrame([(None, "x")], "doc_id long, text string"), f"{scratch_dir}/t", tokenizer_definition())
    assert with_starts(read_token_files(spark, f"{scratch_dir}/t")).count() == 0
