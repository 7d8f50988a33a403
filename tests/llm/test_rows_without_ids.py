"""Documents that share an id or have none. All texts are made up for the tests."""

import random

from retentio.llm.passage_dedup import remove_repeated_passages
from retentio.llm.simhash import drop_near_duplicates
from retentio.llm.toxicity import drop_toxic, fit_toxicity

PLAIN = "amber birch cedar delta ember fjord grove heron inlet jetty"


def test_one_row_of_a_group_stays(spark):
    other = "river summit tundra quarry prairie orchard nectar meadow lagoon knoll"
    rows = [(None, PLAIN), (5, PLAIN), (5, PLAIN), (4, PLAIN), (4, other), (None, other + " x y"), (None, other + " x y")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other + " x y"), (4, PLAIN), (4, other)]


def test_toxic_rows_go_by_their_own_text(spark):
    rng = random.Random(9)
    texts = [" ".join([*rng.choices(PLAIN.split(), k=40), *["nitwit"] * (i % 4 < 2)]) for i in range(400)]
    labelled = spark.createDataFrame([(i, t, int("nitwit" in t)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    rows = [(None, "nitwit " + PLAIN, "a"), (None, PLAIN, "b"), (1, PLAIN + " nitwit", "c"), (1, PLAIN, "d")]
    kept = drop_toxic(spark.createDataFrame(rows, "doc_id long, text string, note string"), model)
    assert sorted(r.note for r in kept.collect()) == ["b", "d"]


def test_repeated_lines_match_a_search_in_order(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices(PLAIN.split(), k=rng.randint(2, 12))) for _ in range(25)]
    rows = [(rng.choice([None, *range(12)]), "\n".join(rng.choices(lines, k=rng.randint(0, 6))), "a", 1, {"b": 2}) for _ in range(60)]
    rows += [*rows[:8], (3, None, "a", 1, {"b": 2}), (None, None, "a", 1, {"b": 2})]
    table = spark.createDataFrame(rows, "doc_id long, text string, repeats string, row int, `first.x` map<string, int>").repartition(4)
    result = remove_repeated_passages(table, min_words=10 ** 6, min_line_words=5)
    assert result.columns == [*table.columns, "removed"]

    seen, expected = set(), []
    hashed = table.selectExpr("doc_id", "text", "xxhash64(to_json(struct(*))) AS h").collect()
    for doc_id, text, _ in sorted(hashed, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.h)):
        kept = []
        for line in (text or "").split("\n"):
            if line not in seen or len(line.split()) < 5:
                kept.append(line)
            seen.add(line)
        expected.append((doc_id, "\n".join(kept).strip()))
    assert sorted(((r.doc_id, (r.text or "").strip()) for r in result.collect()), key=str) == sorted(expected, key=str)
