"""Physical-plan properties of the enrichment that matter at scale."""

from __future__ import annotations

import os
import re

from newsprism import jobs
from newsprism.operators.joins import bounded_broadcast

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_in_the_jvm_and_moves_text_once(spark, data_root):
    enriched = jobs.load_enrichment(spark, str(data_root / "sf0.001")).enriched
    planned = plan_of(enriched)
    assert not any(n in planned for n in PYTHON_NODES)
    assert not any(n in planned for n in PAIR_NODES)
    enriched.collect()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    report = enriched._jdf.queryExecution().explainString(mode)
    final = report.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    columns = dict(re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: \[(.*)\]", report))
    moved = [columns[node] for node in re.findall(r" Exchange \((\d+)\)", final)]
    assert moved and sum(bool(re.search(r"\btext#", c)) for c in moved) <= 1, moved


def test_jobs_need_only_their_own_tables(spark, data_root, tmp_path):
    os.symlink(data_root / "sf0.001" / "scraped_articles.parquet", tmp_path / "scraped_articles.parquet")
    for job in (jobs.sentences, jobs.tokens, jobs.normalized_tokens, jobs.read_time, jobs.summary_sentences):
        assert job(spark, str(tmp_path)).count() > 0
    assert "Exchange" not in plan_of(jobs.read_time(spark, str(tmp_path)))


def test_article_scan_prunes_columns_and_pushes_the_text_filter(spark, data_root):
    df = jobs.min_length_filter(spark, str(data_root / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(text)" in text
    assert "ReadSchema: struct<_id:string,news_site:string,text:string>" in text


def test_top_k_reports_limit_groups_before_the_shuffle(spark, data_root):
    df = jobs.most_negative_articles(spark, str(data_root / "sf0.001"))
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_broadcast_only_within_the_checked_size(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert "broadcast" in bounded_broadcast(small, limit=100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in bounded_broadcast(big, limit=100)._jdf.queryExecution().analyzed().toString().lower()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from newsprism.plans.enrich import Enrichment
    from newsprism.sources.resources import Resources

    d = str(data_root / "sf0.001")
    arts = jobs.load_articles(spark, d)
    res = Resources.load(spark, d)
    cols = ["_id", "lemmatizer", "keywords_extracted", "entities", "sentiments", "read_time", "departments", "textsum"]
    a = sorted(map(tuple, Enrichment(arts.coalesce(1), res).enriched.select(cols).collect()))
    b = sorted(map(tuple, Enrichment(arts.repartition(5), res).enriched.select(cols).collect()))
    assert a == b and len(a) > 0
