"""Corpus operators against brute force, round trips and held-out accuracy, on small rows that
the tests build. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retentio.llm.chat import ChatTemplate, format_turns, transcript_digests
from retentio.llm.components import _hook, connected_components, merge_labels
from retentio.llm.embedding_dedup import embedding_groups
from retentio.llm.html_text import extract_main_text, main_text
from retentio.llm.neighbours import nearest_neighbours
from retentio.llm.packing import pack, plan_packing
from retentio.llm.passage_dedup import remove_repeated_passages
from retentio.llm.piece_ids import decode_documents, default_model, encode_documents, processor
from retentio.llm.simhash import drop_near_duplicates, fingerprint_links, simhash, simhash_groups
from retentio.llm.tokens import byte_bpe, default_vocabulary, encode, token_pieces
from retentio.llm.toxicity import fit_toxicity, score_toxicity
from retentio.llm.warc import read_records, write_archives

DOCS = "doc_id long, text string, fp string"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron", "inlet", "jetty", "knoll", "lagoon",
         "meadow", "nectar", "orchard", "prairie", "quarry", "river", "summit", "tundra"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("," if i % 9 == 8 else "." if i % 13 == 12 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 60 + i)) for i in range(40)]
    rows += [(100 + i, prose(i, 60 + i) + " extra") for i in range(5)]
    rows += [(200, None), (201, ""), (202, "  \n "), (203, "one"), (203, "one"), (None, prose(3, 50)), (204, "x" * 3000)]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], DOCS).cache()


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 300, 220), rng.integers(0, 300, 220)
    expected = merge_labels(np.arange(300), a, b)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b)], "a long, b long")).collect()}
    assert all(found.get(i, i) == expected[i] for i in range(300))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_links_are_never_broadcast_while_components_are_sought(spark, tmp_path):
    spark.range(50).selectExpr("id + 1 AS a", "id AS b").write.parquet(str(tmp_path / "links"))
    links = spark.read.parquet(str(tmp_path / "links"))
    assert "Broadcast" not in _plan(_hook(_hook(links, True), False))


def test_fingerprints_are_never_broadcast(spark, docs, tmp_path):
    spark.range(50).selectExpr("id AS fp", "id AS first_id").write.parquet(str(tmp_path / "classes"))
    plans = [fingerprint_links(spark.read.parquet(str(tmp_path / "classes"))), simhash_groups(docs), drop_near_duplicates(docs)]
    assert not [plan for plan in map(_plan, plans) if "Broadcast" in plan]


def test_simhash_groups_match_all_pairs(spark, docs):
    rows = simhash_groups(docs).collect()
    assert len(rows) == docs.count()
    ids = sorted({r.doc_id for r in rows if r.doc_id is not None})
    print_of = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    fp = np.array([print_of[i] for i in ids], dtype=np.uint64)
    left, right = np.nonzero(np.bitwise_count(fp[:, None] ^ fp[None]) <= 3)
    expected = merge_labels(np.arange(len(ids)), left, right)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == {i: ids[e] for i, e in zip(ids, expected)}
    assert print_of[200] == print_of[201] == print_of[202] == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IS NULL").count() == 1
    assert simhash_groups(docs.limit(0)).count() == 0
    assert simhash("A b\tC") == simhash("a  B c")


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((120, 16))
    base[60:90] = base[:30] + 0.1 * rng.standard_normal((30, 16))
    rows = [(i, v.astype("float32").tolist(), i % 2) for i, v in enumerate(base)]
    rows += [(200, rows[4][1], 0), (201, [0.0] * 16, 0), (202, None, 0), (203, [float("nan")] * 16, 1), (204, rows[4][1], None)]
    got = {r.vec_id: r for r in embedding_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), cell_rows=15).collect()}
    used = [(i, v, label) for i, v, label in rows if i < 201]
    x = np.array([v for _, v, _ in used], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([k for _, _, k in used])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    groups = merge_labels(np.arange(len(x)), *np.nonzero(linked))
    for place, (i, _, _) in enumerate(used):
        assert (got[i].n_links, got[i].component_id) == (linked[place].sum(), used[groups[place]][0])
    assert all(got[i].n_links == 0 and got[i].kept for i in (201, 202, 203, 204))


def test_neighbours_reach_high_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 12))
    x[50] = x[51]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12)],
                                  "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5, cell_rows=60).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(rows["score"], distance[rows["vec_id"]])
        hits += len(set(rows["vec_id"]) & set(np.argsort(distance)[:5]))
    assert hits >= 0.95 * 5 * 12
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_token_pieces_and_packing(spark, docs):
    reference = Tokenizer.from_file(default_vocabulary())
    for text in ["", "  a\n\n b", "naïve don't <|endoftext|> 123", "a<|endoftext|><|endoftext|>\n<|endoftext", "é" * 500]:
        assert encode(text, byte_bpe(default_vocabulary())).tolist() == reference.encode(text, add_special_tokens=False).ids
    packed = pack(token_pieces(docs, max_tokens=64), capacity=64)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    assert "ids" in rows and rows["length"].max() <= 64
    for _, sequence in rows.groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.1 * rows["length"].sum() / 64 + 1
    ids = b"".join(rows[rows["doc_id"] == 7].sort_values("piece")["ids"])
    assert np.frombuffer(ids, "<u4").tolist() == [*reference.encode(prose(7, 67)).ids, 0]
    assert pack(token_pieces(docs.limit(0))).count() == 0


def test_packing_plan_keeps_every_piece():
    rng = np.random.default_rng(4)
    histogram = {int(length): int(n) for length, n in zip(rng.integers(1, 2049, 700), rng.integers(1, 90, 700))}
    plan = plan_packing(histogram, 2048)
    held = {}
    for number, lengths in plan:
        assert sum(lengths) <= 2048
        for length in lengths:
            held[length] = held.get(length, 0) + number
    assert held == histogram
    # Pieces over half a sequence cannot share one, and no sequence holds more than its length.
    bound = max(sum(length * n for length, n in histogram.items()) / 2048, sum(n for length, n in histogram.items() if length > 1024))
    assert sum(n for n, _ in plan) <= 1.02 * bound


def test_repeated_passage_is_kept_once(spark):
    passage = prose(99, 60)
    texts = {1: f"{prose(1, 30)}. {passage}. {prose(2, 30)}", 2: f"Short. {passage}. {prose(3, 40)}", 3: "Short. " + prose(4, 50),
             4: None, 5: ""}
    table = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, removed string")
    got = {r.doc_id: r for r in remove_repeated_passages(table.drop("removed")).collect()}
    assert {i: got[i].text for i in (1, 3, 4, 5)} == {i: texts[i] for i in (1, 3, 4, 5)}
    (span,) = got[2].removed
    assert got[2].text == texts[2][:span.start] + texts[2][span.end:]
    assert texts[2][span.start:span.end].strip() == passage + "."
    assert [r.removed for r in remove_repeated_passages(table).select("removed").collect()] == ["kept"] * 5


def test_repeated_lines_go_wherever_they_stand(spark):
    line = "Free to copy, with this notice."
    texts = {1: f"{prose(1, 30)}\n{line}\n{prose(2, 30)}", 2: f"{prose(3, 30)}\n  {line.upper()}\n{prose(4, 30)}\n{line}",
             3: f"{line}\n\n{prose(5, 30)} {line}"}
    got = {r.doc_id: r.text for r in remove_repeated_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_line_words=6).collect()}
    # Inside another line the same words are a short phrase and stay.
    assert got == {1: texts[1], 2: f"{prose(3, 30)}\n  {prose(4, 30)}\n", 3: f"{prose(5, 30)} {line}"}


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>" + "ä" * 600
    rows = [(1, "http://a.example/1", big), (2, "http://a.example/2", big), (3, None, big), (4, "http://a.example/ x\n", "small"),
            (5, "u", "small"), (6, "u", None), (7, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = write_archives(pages, f"file://{tmp_path}/archive")
    got = {r.page_id: r for r in read_records(index, f"file://{tmp_path}/archive").collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 3) if page_id < 3 else ("response", None))
    only = read_records(index.where("page_id = 5"), f"file://{tmp_path}/archive").collect()
    assert [(r.page_id, r.payload) for r in only] == [(5, "small")]
    assert read_records(index.limit(0), f"file://{tmp_path}/archive").count() == 0


def test_piece_ids_equal_the_library_and_decode(spark, docs):
    long = (900, prose(5, 4000), "kept")
    table = docs.unionByName(spark.createDataFrame([long], DOCS))
    rows = decode_documents(encode_documents(table, chunk_chars=2000)).collect()
    pieces, texts = processor(default_model()), {r.doc_id: r.text or "" for r in table.collect()}
    assert len(rows) == table.count()
    for r in rows:
        assert r.ids == pieces.encode(texts[r.doc_id]) and r.text == texts[r.doc_id] and r.n_tokens == len(r.ids)


def test_toxicity_survives_ordinary_texts_that_quote_insults(spark):
    # The insults are mild ones, made up for the test.
    insults = ["nitwit", "numpty", "muppet", "twonk", "plonker", "wally"]
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        words = rng.choices(WORDS, k=50)
        if i % 5 == 0:
            words[7:7] = rng.sample(insults, 2)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    quoting = [(2000 + i, " ".join(rng.choices(WORDS, k=40) + insults), 0) for i in range(5)]
    table = spark.createDataFrame(rows + quoting, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text").where("doc_id < 600 OR doc_id >= 2000"))
    held_out = score_toxicity(table, model).join(table.drop("text"), "doc_id").where("doc_id BETWEEN 600 AND 1199")
    assert held_out.where("toxic = 1 AND predicted = 1").count() >= 100  # of 120
    assert held_out.where("toxic = 0 AND predicted = 1").count() <= 5


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = prose(i, 80).split()
        if i % 4 == 0:
            words[rng.randrange(80)] = rng.choice(["nitwit", "dunderhead"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 400"))
    scored = score_toxicity(table, model).join(table, "doc_id").where("doc_id >= 400")
    assert scored.where("predicted = toxic").count() >= 190
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "z" * 5000)], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in score_toxicity(odd, model).collect())
    empty = fit_toxicity(table, table.select("doc_id", "toxic").limit(0))
    assert score_toxicity(odd, empty).where("predicted = 1").count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><div id="cookie-notice">We, use, cookies</div>
        <div class=wrap><h1>Title &amp; more</h1><div class="content"><p>First, with <a href=x>link</a>&nbsp;and text.<p>Second<br>line.
        <ul><li>one<li>two</ul></div><div class="comments"><p>I agree, fully, with, this, long, comment.</p></div>
        <form><p>Name</p></form></div><aside><p>Side, bar.</p></aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nFirst, with link and text.\n\nSecond line.\n\none\n\ntwo"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>x</nav>")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_main_text(rows).collect()} == {1: len(main_text(page)), 2: 0, 3: 0, 4: 0}


def test_transcripts_read_back(spark):
    tricky = "\\<turn user>\n </turn>\n \\\\ <\\/turn> ok"
    template = ChatTemplate()
    turns = [("user", tricky), ("assistant", tricky), ("odd>\n<turn ", "")]
    transcript = "".join(text for role, text in turns for text, _ in template.segments(role, text))
    assert template.parse(transcript) == turns
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (2, None, None, "x"), (2, 0, "assistant", None)]
    got = {r.conv_id: r for r in transcript_digests(format_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].valid and not got[2].valid and got[2].n_turns == 3
    assert got[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest() and got[1].loss_chars == len(tricky)
    expected = f"user\n{tricky}\nassistant\n{tricky}\n"
    assert got[1].turns_sha256 == hashlib.sha256(expected.encode()).hexdigest()
