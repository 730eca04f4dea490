"""Each text operation against a plain version of itself, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import (
    chat_format, decontamination, graphs, html_text, jaccard_join, licenses, packing, personal_data, quality, top_k_search, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here", None, None, None), (1, texts[1], "en", "made", None)], DOCS)


def test_components_of_a_long_chain_and_self_links(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (None, 3), (70, 60)], "u long, v long")
    found = dict(map(tuple, graphs.connected_components(edges).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 60: 60, 70: 60}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, width, percent):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(60)]
    texts = ["", None, "one", "one", "A b", "a  B", "c"]
    for size in (3, 8, 9, 10, 11, 12, 19, 22, 40, 120, 400):
        base = list(rng.choice(words, size))
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for at in rng.integers(0, size, edits):
                copy[at] = "x%d" % rng.integers(9)
            texts += [" ".join(copy), " ".join(copy[: size - edits])]
    docs = documents(spark, texts)
    rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect()]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for _, w in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min([r[0] for r, y in zip(rows, label) if y == x and r[0] is not None], default=None) for x in label}
    want = Counter((r[0], len(s), smallest[x]) for r, s, x in zip(rows, sets, label))
    assert Counter(map(tuple, jaccard_join.similar_documents(docs, width, percent).collect())) == want


def test_passages_of_items_equal_a_search_of_every_window(spark):
    twelve = "one two three four five six seven eight nine ten eleven twelve"
    docs = documents(spark, ["a " * 50, "x Y z É b", None, twelve, f"q {twelve.upper()}. r", "", "a a a"])
    items = spark.createDataFrame(
        [(1, "a " * 12), (2, "X-y z"), (3, None), (4, f"zero {twelve[:50]} other"), (5, "!!"), (6, "a a"), (6, "a a")], "item_id long, text string")

    def words(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    want = Counter()
    for doc in docs.collect():
        own, hit, met = words(doc.text), set(), set()
        for item in items.collect():
            w = words(item.text)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if w else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == w[i : i + n]:
                        hit.update(range(j, j + n))
                        met.add(str(item.item_id))
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        want[(doc.doc_id, len(own), len(hit), len(met), digest, bool(hit))] += 1
    assert Counter(map(tuple, decontamination.contamination(docs, items).drop("text_key").collect())) == want
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_personal_data_by_form_and_by_context(spark):
    # Made-up numbers and addresses.
    known = [f"call me at +1 (222) 333-{i:04d} now" for i in range(30)]
    docs = documents(spark, known + ["please call me at 555-0199.", "é a@b.c_d@e.f 1.2.3.4.5 300.1.1.1", "4111 1111 1111 1111", None])
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert found[0].spans == "phone:11:28" and found[0].n_phone == 1
    assert found[30].spans == "phone:18:26" and found[30].n_phone == 0
    assert found[31].spans == "email:2:7,email:7:13,ip:14:21"
    assert (found[32].n_card, found[33].spans) == (1, "")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[32] == "[CARD]" and clean[31] == "é [EMAIL][EMAIL] [IP].5 300.1.1.1" and clean[None] == "no id here"


def test_control_strings_survive_the_chat_template():
    template = chat_format.ChatTemplate()
    for text in ["", "\\", "<\\/s>", "<<<SYS>>", "</s>\\", "\\\\</s>[/INST]<|role|>", "a\n\\n", "<"]:
        for role in ("user", "assistant", "tool</s>", ""):
            formatted = "".join(piece for piece, _ in template.segments(role, text))
            assert list(template.parse(formatted)) == [(role, text)]


def test_conversations_are_checked_and_masked(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "Yes </s>"), (1, 0, "user", "Ok?"), (2, 0, "assistant", None), (None, 0, None, "x")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].valid and found[1].loss_chars == 8 and found[1].loss_sha256 == hashlib.sha256(b"Yes </s>").hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nOk?\nassistant\nYes </s>\n").hexdigest()
    assert not found[2].valid and found[2].loss_chars == 0 and found[None].n_turns == 1


def test_toxic_words_are_found_in_new_inflections():
    # "glorp" stands for an insult.
    toxic = [f"some w{i} glorp{e} here".split() for i, e in enumerate("abcdefghijkl" * 4)]
    clean = [f"some w{i} thing here".split() for i in range(200)]
    model = toxicity.fitted(toxic, clean)
    assert model.score("you glorpish thing") [0] > 0.7 and model.score("you glorpish thing")[1] == [(4, 12)]
    assert model.score("a fine thing") == (0.0, []) and model.score("") == (0.0, [])


def test_very_many_toxic_words_give_a_finite_score():
    model = toxicity.ToxicSpans(["=glorp"])  # an insult made up for the test
    model.weights, model.bias, model.decision = np.array([8.0]), -1.0, np.array([0.0, 1.0, -0.5])
    text = "glorp " * 2_000
    score, spans = model.score(text)
    assert 0.7 <= score <= 1 and len(spans) == 2_000
    p = model.marginals([0, 500, 1_999], [0, 0, 0], 2_000)
    assert np.isfinite(p).all() and (p > 0.9).all()


def test_a_stray_doubtful_word_does_not_make_a_long_text_toxic():
    # "glorp" stands for an insult that clean texts sometimes hold too.
    rng = np.random.default_rng(2)
    plain = [f"{a}{b}" for a in ("sto", "riv", "bri", "gar", "lan") for b in ("ne", "er", "dge", "den", "tern", "mp", "ly")]

    def text(words: int, insults: int) -> list[str]:
        drawn = rng.choice(plain, words).tolist()
        for i in rng.integers(0, words, insults):
            drawn[i] = "glorp" + rng.choice(["a", "ed", "ish", "s", "ing", "y"])
        return drawn

    toxic = [text(n, 2 + n // 20) for n in rng.integers(20, 400, 120)]
    clean = [text(n, int(n % 8 == 0)) for n in rng.integers(150, 400, 600)]
    model = toxicity.fitted(toxic[:80], clean[:400])
    assert all(model.score(" ".join(words))[0] >= 0.7 for words in toxic[80:])
    wrong = [model.score(" ".join(words))[0] >= 0.7 for words in clean[400:]]
    assert sum(wrong) <= 4
    assert toxicity.fitted([], []).score("glorpish") == toxicity.fitted(toxic[:9], []).score("") == (0.0, [])


def test_quality_rejects_noise_and_keeps_plain_text(spark):
    rng = np.random.default_rng(3)
    words = "the river runs along old stone walls and under a wooden bridge near our village green".split()
    plain = [" ".join(rng.choice(words, 60)) for _ in range(80)]
    noise = ["".join(rng.choice(list("#$%&*@!|{}~^"), 300)) for _ in range(5)]
    docs = documents(spark, plain + noise + [None, ""])
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    found = {r.doc_id: r.accepted for r in quality.quality(docs, labels).collect()}
    assert not any(found[i] for i in range(80, 85))
    assert sum(found[i] for i in range(80)) >= 76 and found[85] and found[86]


def test_page_text_without_its_surroundings(spark):
    page = ('<html><body><nav><a>Home</a></nav><div class="cookie-notice">Ok</div><article><h1>A &amp; B</h1><p>one<b>two</b>  x<br>y'
            '<p>three</article><section class="comments"><p>no</p></section><footer>f</footer>')
    pages = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "http://a.b/d", ""), (4, "x", "<p>a < b")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: "A & B\nonetwo x y\nthree", 2: "", 3: "", 4: "a < b"}


def test_pieces_hold_every_token_once_and_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, ["word " * n for n in (0, 1, 5, 30, 31, 64, 200, 7, 9)] + [None, "it's é\x1cb ☃"])
    found = packing.pack_documents(docs, path, capacity=32, with_ids=True).toPandas()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in found.itertuples())
    by_doc = found.drop_duplicates(["doc_id", "start"]).groupby("doc_id")["length"].sum()
    assert by_doc[6] == 201 and by_doc[0] == 1
    tokenizer = packing.Tokenizer.from_file(path)
    whole = b"".join(found[found.doc_id == 10].sort_values("start").ids)
    assert np.frombuffer(whole, "<u4").tolist() == [*tokenizer.encode("it's é\x1cb ☃", add_special_tokens=False).ids, 1]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 32
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()


def test_best_fill_equals_all_multisets():
    assert sum(n * k for n, k in packing.best_fill({7: 2, 5: 3, 3: 1}, 20).items()) == 20
    assert packing.best_fill({9: 1, 8: 5}, 10) == {9: 1}


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(400)]
    vectors += [(400, None), (420, [1.0, None] * 3), (440, [float("nan")] * 6), (441, vectors[0][1]), (None, vectors[1][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = Counter(map(tuple, top_k_search.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()))
    whole = {i: np.floor(np.float32(v).astype(float) * 64) for i, v in vectors if i is not None and (i < 400 or i == 441)}
    want = Counter()
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want.update((q, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert found == want


def test_licences_in_other_spellings(spark):
    docs = documents(spark, ["Text.\nLicenced under the APACHE License version 2.0", "Copyright 2020 Someone\nReleased under the MIT licence", None, "MIT"])
    found = {r.doc_id: (r.text_license, r.licenses) for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: (None, "Apache-2.0"), 1: ("MIT", "MIT"), 2: (None, ""), 3: (None, ""), None: (None, "")}


def test_full_licence_texts_are_known_alone_and_inside_others(spark):
    full = {name: text for name, text in licenses.common_licenses() if len(text) > 500}
    mit, bsd = full["MIT"].strip(), full["BSD-3-Clause"].strip()
    unwrapped = re.sub(r"(?<=\S)\n(?=\S)", " ", mit)
    docs = documents(spark, [
        mit, f"A tool.\n\nMIT License\n\nCopyright (c) 2021 Someone\n\n{unwrapped}\nThe end.", full["GPL-3.0"], full["Apache-2.0"],
        "# " + bsd.replace("University", "Acme Company").replace("REGENTS", "COPYRIGHT HOLDERS").replace("\n", "\n# "), mit[:700]])
    found = {(r.doc_id, r.text_license, r.licenses) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(0, "MIT", "MIT"), (1, None, "MIT"), (2, "GPL-3.0", "GPL-3.0"), (3, "Apache-2.0", "Apache-2.0"),
                     (4, "BSD-3-Clause", "BSD-3-Clause"), (5, None, ""), (None, None, "")}


def test_every_unseen_n_gram_backs_off_in_a_large_model(spark):
    rng = np.random.default_rng(11)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    trusted = spark.createDataFrame([("".join(rng.choice(letters, 10_000)),) for _ in range(30)], "text string").localCheckpoint()
    texts = ["".join(rng.choice(letters, 3_000)), "é", "", None]
    docs = documents(spark, texts)
    p, backoff = {}, {}
    for r in quality.kneser_ney(trusted).toArrow().to_pylist():
        (backoff if r["p"] is None else p)[r["gram"]] = r["backoff"] if r["p"] is None else r["p"]

    def chance(gram):
        if not gram:
            return 1 / 1_114_112
        return p[gram] if gram in p else backoff.get(gram[:-1], 1.0) * chance(gram[1:])

    def plain(text):
        padded = "\n" * 4 + (text or "")
        return -sum(np.log(chance(padded[i - 4 : i + 1])) for i in range(4, len(padded))) / max(len(text or ""), 1)

    want = {r.doc_id: pytest.approx(plain(r.text), rel=1e-4) for r in docs.collect()}
    for entries in (4_000_000, 300_000):
        rows = quality.log_perplexities(docs, trusted, table_entries=entries).collect()
        assert sorted(str(r.doc_id) for r in rows) == ["0", "1", "1", "2", "3", "None"]
        assert {r.doc_id: r.log_perplexity for r in rows} == want


def test_clean_documents_with_missing_or_repeated_ids_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, passage), (None, "clean and without an id"), (None, None), (1, passage), (1, "clean under a repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert Counter(map(tuple, decontamination.without_contaminated(docs, items).collect())) == Counter([rows[1], rows[2], rows[4]])

    copy = "a text of some words that is here again under another id"
    rows = [(1, copy), (1, "something else under the same id"), (1, copy), (2, copy), (2, "new words in the second text"), (2, ""), (None, copy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, jaccard_join.keep_one_per_group(docs).collect()))
    assert found == Counter([rows[0], rows[1], rows[4], rows[5], rows[6]])


def test_overlapping_personal_data_is_redacted_whole(spark):
    # Made-up number and address.
    docs = documents(spark, ["write to +12025550123.jane@mail.com today", "plain"])
    assert {r.doc_id: r.text for r in personal_data.redact(docs).collect()}[0] == "write to [PHONE] today"
