"""The verdict on documents that neither the ratios nor the least ratio come from."""

from __future__ import annotations

from pyspark.sql import functions as F

from noctua.llm import quality_rules
from tests.conftest import data_root


def test_more_toxic_than_clean_documents_are_rejected(spark):
    root = data_root("sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    clean, unseen = F.expr("quality = 1 AND toxic = 0"), F.expr("pmod(xxhash64(doc_id), 10) = 0")
    judged = quality_rules.judge_by_trusted(docs, labels.where(clean & ~unseen))
    rejected = {r["toxic"]: r["share"] for r in
                judged.join(labels.where("toxic = 1").union(labels.where(clean & unseen)), "doc_id")
                .groupBy("toxic").agg(F.avg(F.expr("int(NOT kept)")).alias("share")).collect()}
    assert rejected[1] > 0.3, rejected
    assert rejected[0] < 0.15, rejected
