"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and returns what is left;
its result is stored and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.contamination import find_passages, with_shares
from tally.llm.near_duplicates import link_documents
from tally.llm.packing import default_ranks_path, pack
from tally.llm.personal_data import mask_personal_data
from tally.llm.quality import fit_on_labels, quality_of
from tally.llm.results import free_name
from tally.session import new_workspace
from tally.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_of("text", fit_on_labels(spark, sf_dir))["predicted"] == 1)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that repeat whole count as such."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    linked = link_documents(keyed, key)
    removed = linked.where(F.col(key) != F.col("component_id")).select(key).distinct()
    kept = keyed.join(removed, key, "left_anti")
    repeated = linked.groupBy(key).count().where("count > 1").select(key)
    if repeated.limit(1).count():
        again = kept.join(repeated, key, "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, key, "left_anti").unionByName(again)
    return kept.select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = with_shares(find_passages(docs, read_table(spark, sf_dir, "benchmark")))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, cut and placed in training sequences."""
    return pack(docs, default_ranks_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    workspace = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{workspace}/{place}")
    return docs
