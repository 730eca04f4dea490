"""Repeated lines against a plain search of every line, on small made-up rows."""

from collections import Counter

from pyspark.sql import functions as F

from cadence.llm.line_dedup import without_repeated_lines

MENU = "Home | Products | About us | Contact | Imprint"
FOOT = "Édition réservée — tous droits réservés, 2024 \U0001f600 Ab"


def plain(rows, min_chars, min_docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = Counter()
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            held = {d for d in holders[key(line)] if d is not None}
            if len(key(line)) < min_chars or len(held) < min_docs or max(held) == doc_id:
                kept.append(line)
        out[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def made_rows():
    rows = [(i, f"{MENU}\nstory {i}\n  {FOOT.upper() if i % 2 else FOOT}\t\n\n{MENU.lower()}\r") for i in range(7)]
    rows += [(7, None), (8, ""), (9, "\n\n"), (10, MENU[:39]), (11, f"{MENU}\n" * 3), (11, f"{MENU}\n" * 3), (12, f"x{MENU}")]
    rows += [(None, f"{MENU}\nno id"), (None, f"{MENU}\nno id"), (None, None), (3, f"another text\n{FOOT}")]
    return rows + [(20 + i, "only four documents hold this line of text, which stays") for i in range(4)] * 2


def test_dropped_lines_equal_a_plain_search(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns that bear names used inside the operator.
    docs = docs.withColumns({name: F.lit("x") for name in ("at", "line", "text_key", "keeper", "dropped", "a", "b")})
    for min_chars, min_docs in ((40, 5), (1, 2), (5, 100)):
        got = without_repeated_lines(docs, min_chars, min_docs).select("doc_id", "n_lines", "n_dropped", "text")
        assert Counter(map(tuple, got.collect())) == plain(rows, min_chars, min_docs)


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_text_of_very_many_repeated_lines(spark):
    line = "this very line is repeated again and again, %d"
    long_text = "\n".join(line % (i % 7) for i in range(100_000))
    rows = [(0, long_text)] + [(i, "\n".join(line % j for j in range(6))) for i in range(1, 6)]
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got[0].text.split("\n")) == {line % 6} and got[0].n_lines == 100_000
    assert got[4].text == "" and got[5].n_dropped == 0
