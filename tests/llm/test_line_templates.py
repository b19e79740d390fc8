"""Line templates on made-up documents with known boilerplate."""

from __future__ import annotations

import random

from ledgerline.llm import line_templates as lt


def _docs():
    rng = random.Random(9)
    line = lambda: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randint(3, 12)))
    rows = []
    for i in range(60):
        body = [line() for _ in range(6)]
        if i >= 20:
            body.insert(rng.randrange(7), f"Printed on day {rng.randrange(400)} for {rng.choice(['Ann', 'Bo', 'Cy'])} at home")
        rows.append((i, "\n".join(body)))
    return rows


def test_drops_boilerplate_only(spark):
    rows = _docs()
    copies = [(100 + i, rows[0][1]) for i in range(15)]
    odd = [(200, None), (201, ""), (None, rows[25][1]), (30, rows[30][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows + copies + odd], "doc_id long, text string, line string")
    out = lt.drop_recurring_lines(docs)
    assert out.columns == docs.columns
    expected = [(i, t if i is None or i == 20 or t is None else "\n".join(x for x in t.split("\n") if "Printed" not in x))
                for i, t in rows + copies + odd]
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(expected, key=str)


def test_crowded_leaves_give_the_same(spark, monkeypatch):
    rows = [(i, f"the same three words then {i}\nown line number {chr(97 + i % 26)} of this text\nmore here {i % 7}")
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = sorted(map(tuple, lt.drop_recurring_lines(docs, most_lost=1.0).collect()))
    monkeypatch.setattr(lt, "_LEAF_LINES", 30)
    assert sorted(map(tuple, lt.drop_recurring_lines(docs, most_lost=1.0).collect())) == before
    assert before[0] == rows[0] and "same" not in before[5][1]


def test_field_with_more_words_than_a_leaf_holds(spark, monkeypatch):
    monkeypatch.setattr(lt, "_LEAF_LINES", 30)
    names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(300)]
    rows = [(i, f"Printed on day 7 for {n} at home\n{n}1 {n}2x {n} {n}{n} {n}b\n{n}c {n}d {n}e {n}f") for i, n in enumerate(names)]
    out = lt.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in out if "Printed" in r.text] == [0]


def test_boilerplate_around_one_long_paragraph(spark):
    own = [" ".join(f"{chr(97 + i)}{chr(97 + j)}x" for j in range(26)) for i in range(20)]
    rows = [(i, f"Welcome to our home page\n{x}\nAll rights are reserved here") for i, x in enumerate(own)]
    copies = [(100 + i, "Menu\nA page that is the same everywhere\nHome") for i in range(12)]
    out = dict(map(tuple, lt.drop_recurring_lines(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()))
    assert out == dict(rows[:1] + list(enumerate(own))[1:] + copies)


def test_empty_table(spark):
    assert lt.drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_task_compares_a_whole_crowded_leaf(spark, monkeypatch, tmp_path):
    """1500 unlike lines and one template share a leaf; no group is larger than the limit allows by chance."""
    monkeypatch.setattr(lt, "_LEAF_LINES", 100)
    compare = lt._templates

    def counted(table, agreement):
        (tmp_path / f"{len(set(table['line'].to_pylist()))}-{id(table)}").touch()
        return compare(table, agreement)

    monkeypatch.setattr(lt, "_templates", counted)
    word = lambda *x: "".join(chr(97 + n) for n in x)
    rows = [(i, f"the same start {word(i % 26, i // 26 % 26, 1)} {word(i % 25, i % 24, 2)} {word(i % 23, i % 21, 3)} {word(i % 19, i % 17, 4)}\n"
                f"the same start for {word(i % 26, i // 26 % 26, i // 676)} at home") for i in range(1500)]
    out = lt.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in out if "at home" in r.text] == [0] and all(r.text.startswith("the same start") for r in out)
    sizes = [int(f.name.split("-")[0]) for f in tmp_path.iterdir()]
    assert len(sizes) > 10 and max(sizes) < 200
