import hashlib
import os

import duckdb
from tests.conftest import data_root

from swapkit.llm.exact_copies import EXACT_COPIES_SQL, drop_copies, exact_document_copies, mark_copies


def test_matches_the_sql_statement(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sql = duckdb.connect()
    sql.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    found = exact_document_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(sql.execute(EXACT_COPIES_SQL).fetchall())


def test_frequent_and_rare_copies(spark):
    rows = [(i, "often") for i in range(300)] + [(i, f"text {i // 2}") for i in range(300, 400)]
    rows += [(500, None), (501, ""), (None, ""), (600, "A"), (601, "a"), (700, "same row"), (700, "same row")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _id int").repartition(7)
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    top = lambda text: max(i for i in groups[text or ""] if i is not None)
    key = lambda r: tuple(-1 if x is None else x for x in r)
    found = mark_copies(docs, support=0.05)
    expected = [(i, top(t), len(groups[t or ""]), digest(t)) for i, t in rows]
    assert sorted((tuple(r) for r in found.drop("kept").collect()), key=key) == sorted(expected, key=key)
    assert sorted(r.doc_id for r in found.where("kept").collect()) == sorted(top(t) for t in groups)
    kept = drop_copies(docs, support=0.05)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted((top(t), t) for t in groups)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs).isEmpty() and drop_copies(docs).isEmpty()
