"""From raw documents to training data, in five stages.

Each stage takes the session, the documents that the one before has kept and the
folder of tables, and returns a DataFrame. Between stages the documents are
stored as Parquet in the session's shared folder. All but the last stage keep
the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import mixing, ngram_join, pieces, quality, suffixes
from orderlens.sources.raw import table_path
from orderlens.sources.store import scratch_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short, repetitive and incompressible texts."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its 5-word shingles."""
    return ngram_join.keep_one_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return suffixes.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from the sources by weight, up to three times each."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids that a model is trained on."""
    return pieces.add_pieces(docs, pieces.read_vocabulary())


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
