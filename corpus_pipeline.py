"""Turn a raw document table into a mixed training corpus, stage by stage.

Each stage works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.decontamination import drop_contaminated
from noctua.llm.language import drop_unidentified
from noctua.llm.mixing import mix_documents
from noctua.llm.near_duplicates import drop_near_duplicates
from noctua.llm.suffix_duplicates import drop_copied_passages
from noctua.sources.landing import read_table
from noctua.sources.tables import checkpoint_root, new_folder, remove_folder

#: Documents that share this percentage of their shingles count as near duplicates.
SIMILAR_PERCENT = 80


def _recount(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with texts that a stage has changed."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a known language."""
    return drop_unidentified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, SIMILAR_PERCENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that another document holds already."""
    return _recount(drop_copied_passages(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than traces of the benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares."""
    return _recount(mix_documents(docs))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage is written as Parquet to a new folder of the cluster's shared
    checkpoint folder and read again, so a lost executor never repeats it. The folder
    of a stage goes once the next stage is complete; that of the last one stays.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = new_folder(f"{checkpoint_root(spark)}/corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return docs
