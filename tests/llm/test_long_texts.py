"""Long texts without an id of their own. All texts are made up for the tests."""

import random

from retentio.llm.piece_ids import chunks, default_model, encode_documents, neighbours, processor


def test_long_rows_stay_apart(spark):
    first, second = "amber birch cedar " * 60, "river summit tundra " * 70
    rows = [(None, first), (None, second), (7, first), (7, second), (8, first), (8, first)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), chunk_chars=200).collect()
    pieces = processor(default_model())
    assert sorted((r.doc_id or 0, r.ids) for r in got) == sorted((i or 0, pieces.encode(t)) for i, t in rows)


def test_texts_without_spaces_are_cut_with_equal_ids():
    model = default_model()
    pieces, joined = processor(model), neighbours(model)
    rng = random.Random(1)
    parts = ["the ", "cat", "中文", "字", "\n", " ", "  ", "▁", "a", "é", "😀", "\t", ".", "’s", "한국", "ﬁ", "Ａ"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        ids = [pieces.encode(chunk)[2 * (n > 0):] for n, chunk in enumerate(chunks(text, rng.randint(1, 9), joined))]
        assert sum(ids, []) == pieces.encode(text)
    assert len(chunks("中文字한국" * 2000, 1000, joined)) == 10
