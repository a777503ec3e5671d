import hashlib
import string
from collections import defaultdict

from adpulse.llm.exact_dedup import distinct_texts, mark_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, best):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


def marked(docs, **options):
    return {(r["row"]["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in mark_duplicates(docs, **options).collect()}


def test_marks_as_a_dictionary_of_texts_does(spark):
    texts = ODD_TEXTS + [prose(i % 30, 40) for i in range(90)] + ["Very Frequent", "very frequent"] * 150 + ["É", "é"]
    rows = list(enumerate(texts))
    docs = documents(spark, texts)
    assert marked(docs) == expected(rows, min)
    assert marked(docs, keep="largest") == expected(rows, max)


def test_repeated_and_null_ids_leave_one_row(spark):
    docs = documents(spark, ["t", "T", "t", "u", "u"], ids=[7, 7, None, None, None])
    kept = sorted((r["text"].lower(), r["doc_id"]) for r in distinct_texts(docs).collect())
    assert kept == [("t", 7), ("u", None)]


def test_keeps_columns_and_takes_empty_tables(spark):
    docs = documents(spark, ["a", "b"])
    assert distinct_texts(docs).columns == docs.columns
    assert distinct_texts(docs.limit(0)).count() == 0
