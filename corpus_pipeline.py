"""The training corpus, from raw documents to token ids.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables.  All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import default_vocabulary, encode_documents
from tarmac.llm.language import fit_languages, for_learning, identify
from tarmac.llm.mixing import mix_sources, sized_documents
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.personal_data import fit_field, mask_personal_data
from tarmac.operators.components import reliable_checkpoint
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no language's model explains."""
    scorer = fit_languages(docs.where(for_learning(F.col("doc_id"))))
    # Numbered names can't clash with those of the columns that are added.
    numbered = [f"column_{at}" for at in range(len(docs.columns))]
    judged = identify(docs.toDF(*numbered), scorer, numbered[docs.columns.index("text")])
    return judged.where("NOT rejected").select(*numbered).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles, and all
    documents without an id."""
    kept = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text")) \
        .where("kept AND id IS NOT NULL").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns) \
        .union(docs.where("doc_id IS NULL"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs, fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    # A document without an id is told from others by its whole row, which the mix hands back.
    row = F.struct(*docs.columns)
    sized = sized_documents(docs.withColumn("doc_id", F.struct(
        "doc_id", F.when(F.col("doc_id").isNull(), row).alias("row"))))
    mixed = reliable_checkpoint(mix_sources(sized).where("copies > 0").select("doc_id.*", "copies"))
    copies = mixed.where("doc_id IS NOT NULL").select("doc_id", "copies").dropDuplicates(["doc_id"])
    kept = docs.select("doc_id", row.alias("row")).join(copies, "doc_id").select("row", "copies") \
        .union(mixed.where("doc_id IS NULL").select("row", "copies"))
    return kept.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs.select("doc_id", "source", "text"), default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_people),
    ("mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again, so a lost
    executor costs one stage's work at most."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
