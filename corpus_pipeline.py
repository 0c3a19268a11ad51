"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
``run`` writes every stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.llm import line_windows, packing, paragraphs, quality_lines, simhash
from courtbook.llm.expressions import document_key
from courtbook.llm.storage import stored
from courtbook.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Bring the character count, where there is one, in line with a changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and bad lines from the others."""
    judged = quality_lines.judge(docs.select(F.struct("*").alias("doc"), "text"))
    # A plain filter would be pushed below the verdict, which is then computed twice.
    kept = judged.select("doc", F.explode(F.filter(F.array("quality"), lambda q: q["kept"])).alias("quality"))
    texts = kept.select(*((F.col("quality.text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))
    return _with_text(texts, docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of three or more lines that occurred before."""
    return _with_text(line_windows.remove_repeated_lines(docs), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the smallest by id, then by text hash.

    An id may stand for several texts, so documents are told apart by both.
    """
    groups = simhash.near_duplicates(docs.select(document_key("doc_id", "text").alias("doc"), "text"), "doc")
    first = groups.where("id = component_id").select("id").distinct()
    is_first = docs["doc_id"].eqNullSafe(first["id"]["id"]) & (F.xxhash64(docs["text"]) == first["id"]["t"])
    return docs.join(first, is_first, "left_semi").dropDuplicates(["doc_id", "text"])


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut paragraphs that equal or resemble an earlier one."""
    return _with_text(paragraphs.remove_repeated_paragraphs(docs), docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack(docs, packing.tokenizer_ranks()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("substring dedup", substring_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
