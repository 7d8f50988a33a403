"""Token files: exact round trips of blocks and corpora, and reads from any position."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retentio.llm.storage import shared_files
from retentio.llm.token_files import TokenFile, TokenFileWriter, pack_block, read_token_files, unpack_block, write_token_files
from retentio.session import scratch_path


@pytest.mark.parametrize("ids", [
    [0], [7] * 100, [2 ** 32 - 1, 0], range(5000), [3] * 99 + [2 ** 31], np.random.default_rng(0).integers(0, 50257, 4096)])
@pytest.mark.parametrize("percentile", [0, 90, 100])
def test_blocks_keep_their_ids(ids, percentile):
    ids = np.array(ids, np.uint32)
    assert (unpack_block(pack_block(ids, percentile)) == ids).all()


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.array([5] * 4000 + [50000] * 20, np.uint32)
    assert len(pack_block(ids, 95)) < 200 < len(pack_block(ids, 100))


def test_any_range_can_be_read():
    out = io.BytesIO()
    writer = TokenFileWriter(out, block_ids=10, percentile=90)
    documents = [np.arange(n, dtype=np.uint32) + n for n in (3, 0, 25, 1)]
    for doc_id, ids in zip((-5, None, 7, 7), documents):
        writer.append(doc_id, ids)
    writer.close()
    file = TokenFile(pa.BufferReader(out.getvalue()))
    whole = np.concatenate(documents)
    assert file.doc_ids == [-5, None, 7, 7] and file.ends.tolist() == [3, 3, 28, 29]
    for start in range(30):
        for end in range(start, 30):
            assert file.ids(start, end).tolist() == whole[start:end].tolist()


def test_corpus_is_read_back_in_document_order(spark):
    texts = {4: "Hello there!", 1: None, 3: "", 9: "a<|endoftext|>b", 2: "word " * 3000, -6: "naïve – 雪"}
    rows = [*texts.items(), (9, "second text of nine"), (None, "no id"), (4, "Hello there!")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, tie string")
    folder = scratch_path(spark, "ids")
    files = write_token_files(documents.repartition(4), folder, block_ids=64)
    read = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read]
    assert [i for i, _ in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert sorted(got, key=str) == sorted(((i, encoded(t)) for i, t in rows), key=str)
    assert [r.start for r in read] == np.cumsum([0] + [len(ids) for _, ids in got])[:-1].tolist()


def test_empty_corpus_has_no_files(spark):
    folder = scratch_path(spark, "ids")
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert files.count() == 0 and read_token_files(files, folder).count() == 0


def test_stores_are_known_by_their_names_in_spark():
    assert shared_files("dbfs:/corpus/ids")[1] == "/dbfs/corpus/ids"
    assert shared_files("/corpus/ids")[1] == "/corpus/ids"
