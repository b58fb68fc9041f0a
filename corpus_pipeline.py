"""Build token shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. Null, empty and
very long texts, duplicate rows and extra columns are handled as documented by each operator. Empty input
produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyfall.llm.decontamination import Decontamination
from tallyfall.llm.near_duplicates import NearDuplicates
from tallyfall.llm.queries import (
    TOXICITY_THRESHOLD,
    standard_mix,
    toxicity_classifier,
    write_checked_tokens,
)
from tallyfall.session import build_session
from tallyfall.sources import open_tables
from tallyfall.sources.scratch import iterations


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return toxicity_classifier(spark, sf_dir).remove(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return NearDuplicates(width=5, threshold=0.8).remove(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item from the benchmark table in ``sf_dir``."""
    return Decontamination().remove(docs, open_tables(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the standard source mix. Each appears zero, one or two times and keeps its ID."""
    return standard_mix().sample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token shards and return each document's position, length and checksum, read back from the shards."""
    return write_checked_tokens(docs, output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    Shards are written to the new directory ``output``, or to scratch space if it is omitted.
    """
    docs = open_tables(spark, sf_dir)["documents"]
    *preprocessing_stages, (_, write_stage) = STAGES
    with iterations(spark) as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    args = parser.parse_args()
    result_df = run(build_session(), args.data, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
