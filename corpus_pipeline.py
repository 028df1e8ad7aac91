"""Convert raw documents into packed training sequences in five stages, materializing each stage's output.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output of the
previous stage. All but the last preserve their input columns, including extra columns with any name.

Null text has no words, so the first stage drops it; later stages treat it as empty. Other nulls pass through.
Exact duplicates count as near duplicates, so one is kept. Text is never truncated, and empty input gives empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from basketry.llm.corpus import read_dataset
from basketry.llm.decontamination import drop_contaminated
from basketry.llm.packing import assemble_sequences, pack_pieces
from basketry.llm.personal_data import redact_personal_data
from basketry.llm.quality import drop_low_quality
from basketry.llm.queries import checksummed_pieces
from basketry.llm.simhash import drop_near_duplicates
from basketry.operators.partitioning import repartition_across_cores
from basketry.session import build_session
from basketry.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark dataset in `sf_dir`."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to Parquet and reading it back."""
    docs = repartition_across_cores(read_dataset(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
