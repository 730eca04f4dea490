"""Stages that filter or change documents keep every other column and all clean rows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from cadence.llm.decontamination import without_contaminated
from cadence.llm.jaccard_join import keep_one_per_group, similar_documents
from cadence.llm.packing import WordTokens
from cadence.llm.personal_data import redact
from cadence.llm.quality import accepted_documents
from cadence.session import ensure_small_batches

#: Names that the stages use inside.
NAMES = ("row", "_row", "text_key", "_text_key", "drop_id", "hit_id", "bad_id", "_extra", "group", "own")
LONG = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture
def docs(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (3, f"{LONG} call +1 (222) 333-4444"), (4, None), (None, LONG), (None, "clean"), (5, "clean too"), (1, "other")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit(name) for name in NAMES})


def held(rows, docs):
    assert rows.columns == docs.columns
    found = rows.collect()
    assert all(r[name] == name for r in found for name in NAMES)
    return sorted(((r.doc_id, r.text) for r in found), key=str)


def test_one_document_of_each_group_stays(docs):
    assert held(keep_one_per_group(docs), docs) == sorted(
        [(1, LONG), (3, f"{LONG} call +1 (222) 333-4444"), (4, None), (None, LONG), (None, "clean"), (5, "clean too"), (1, "other")], key=str)


def test_contaminated_documents_go(spark, docs):
    items = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    assert held(without_contaminated(docs, items), docs) == [(1, "other"), (4, None), (5, "clean too"), (None, "clean")]


def test_personal_data_is_replaced(docs):
    clean = dict(held(redact(docs), docs))
    assert clean[3] == f"{LONG} call [PHONE]" and clean[4] is None


def test_documents_stay_when_none_is_trusted(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = docs.withColumn("lang", F.lit("en"))
    assert len(held(accepted_documents(docs, labels), docs)) == docs.count()


def test_word_ids_equal_those_of_whole_texts(tmp_path):
    signs = sorted(set("abcdefghijklmnopqrstuvwxyz .,0123456789") | set(pre_tokenizers.ByteLevel.alphabet()))
    whole = Tokenizer(models.BPE({sign: i for i, sign in enumerate(signs)}, []))
    whole.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    whole.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Punctuation(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    whole.save(str(tmp_path / "letters.json"))
    texts = ["İ İx. Aİ,", "ढ़, ढ़.", "éa. ÉB,c", "", "Plain words, and 12.5 more.", "ﬁnß. ΣΣ"]
    ids, ends = WordTokens(str(tmp_path / "letters.json")).ids(pa.array(texts))
    for text, start, end in zip(texts, ends, ends[1:]):
        assert ids[start:end].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_texts_reach_python_in_small_batches(spark):
    session, limit = spark.newSession(), "spark.sql.execution.arrow.maxBytesPerBatch"
    similar_documents(session.createDataFrame([(1, "a few words")], "doc_id long, text string")).collect()
    texts = session.range(0, 24, 1, 1).select(F.repeat(F.lit("words "), F.lit(200_000)).alias("text"))

    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"]) for batch in batches)

    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 24 * 1_200_000 and max(found) <= 10 << 20
    session.conf.set(limit, "3m")
    ensure_small_batches(session)
    assert session.conf.get(limit) == "3m"
