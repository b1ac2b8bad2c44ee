"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Run it with ``spark-submit corpus_pipeline.py <data folder> <output folder>``. Rerun the same command to resume.

Each stage reads the full output of the previous one, and all but the last preserve their input columns. Null and
empty texts pass through every stage and produce no tokens, rows that share a ``doc_id`` are not treated as duplicates
of each other, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, struct, when

from hitcurve.llm import bpe
from hitcurve.llm.decontamination import drop_contaminated, find_leaks
from hitcurve.llm.frames import eager_shuffle_cleanup
from hitcurve.llm.jaccard_join import drop_near_duplicates
from hitcurve.llm.pieces import resolve_tokenizer_path
from hitcurve.llm.queries import ENCODING_TOKENIZER, train_toxicity_model
from hitcurve.llm.stages import run_stages
from hitcurve.llm.substring_dedup import remove_duplicate_substrings
from hitcurve.llm.tables import read_corpus_table, documents
from hitcurve.session import build_session
from hitcurve.workspace import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, update ``n_chars`` and drop documents that lose all their words."""
    deduped = remove_duplicate_substrings(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    # Filtering on the counts would make Spark parse every document twice, so drop rows by exploding a null instead.
    output_rows = when(
        ~is_changed | (col("n_removed") < col("n_words")), array(updated_row)
    )
    return deduped.select(explode(output_rows).alias("kept")).select("kept.*")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding the ``n_tokens`` and ``token_ids`` columns."""
    return bpe.encode(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch folder."""
    docs = documents(spark, sf_dir)
    with scratch(spark) as materialize_final, eager_shuffle_cleanup(spark):
        for stage_number, (name, stage) in enumerate(STAGES, start=1):
            with scratch(spark) as materialize_intermediate:
                materialize = (
                    materialize_final
                    if stage_number == len(STAGES)
                    else materialize_intermediate
                )
                docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line and print each stage's output size and path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a clean corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for each stage's Parquet table and record"
    )
    arguments = parser.parse_args()
    for record in run_stages(
        build_session(), STAGES, arguments.data_dir, arguments.output
    ):
        size = f"{record.documents} documents with {record.characters} characters"
        print(f"{record.stage}: {size} in {arguments.output}/{record.result}")


if __name__ == "__main__":
    main()
