"""The corpus pipeline stage by stage, and every job over a folder of odd tables."""

import random

import pytest

import corpus_pipeline
from eventide.llm import tasks
from helpers import data_dir


def made_up_tables(spark, folder):
    """Documents of made-up words: clean ones, copies, near copies, one with a benchmark passage, short and odd ones."""
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randint(0, 9999)}" for _ in range(n)]
    clean = [text(90) for _ in range(24)]
    item = text(30)
    near = [*clean[0][:40], "changed", *clean[0][41:]]
    rows = [(i, " ".join(words)) for i, words in enumerate(clean)]
    rows += [(100, " ".join(clean[1])), (101, " ".join(near)), (102, " ".join(text(60) + item)), (103, "too short"), (104, None), (105, "")]
    docs = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(24)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(item))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    base = str(tmp_path)
    made_up_tables(spark, base)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())
    clean, columns = list(range(24)), docs.columns
    left = []
    for (_, stage), want in zip(corpus_pipeline.STAGES[:3], ([*clean, 100, 101, 102], [*clean, 102], clean)):
        docs = stage(spark, docs, base)
        assert docs.columns == columns and ids(docs) == want
    stage, encode = (s for _, s in corpus_pipeline.STAGES[3:])
    mixed = stage(spark, docs, base)
    assert mixed.columns == columns and set(ids(mixed)) <= set(clean)
    assert encode(spark, mixed, base).count() == mixed.count()
    whole = corpus_pipeline.run(spark, base)
    assert ids(whole) == ids(mixed) and min(r["n_tokens"] for r in whole.collect()) > 90


JOBS = {
    tasks.encode_tokens: ["doc_id", "start", "n_tokens", "ids_crc32"],
    tasks.mix_sources: ["doc_id", "size", "source_size", "target", "taken"],
    tasks.find_personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    tasks.group_near_duplicates: ["doc_id", "n_shingles", "component_id", "kept"],
    tasks.remove_repeats: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    tasks.remove_similar_lines: ["doc_id", "n_lines", "n_removed", "kept_sha256"],
    tasks.judge_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    tasks.decontaminate: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    tasks.remove_repeated_bytes: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    tasks.count_tokens: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    tasks.align_tokenizers: ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"],
    tasks.filter_urls: ["page_id", "host", "path", "rule", "verdict"],
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_for_each_document_or_page(spark, job):
    base = data_dir("odd")
    key = JOBS[job][0]
    out = job(spark, base)
    assert set(JOBS[job]) <= set(out.columns)
    table = spark.read.parquet(f"{base}/{'pages' if key == 'page_id' else 'documents'}.parquet")
    rows = lambda df: sorted((r[key] for r in df.select(key).collect()), key=str)
    assert rows(out) == rows(table)


def test_four_rows_for_each_embedding(spark):
    base = data_dir("odd")
    out = tasks.whiten_embeddings(spark, base)
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    known = spark.read.parquet(f"{base}/embeddings.parquet").where("embedding is not null")
    assert out.count() == 4 * known.count() and out.agg({"identity_error": "max"}).first()[0] < 1e-4
