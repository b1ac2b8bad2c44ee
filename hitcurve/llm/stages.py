"""Checkpointed execution of a corpus pipeline, so an interrupted run resumes after its last completed stage.

Each stage attempt writes to a new directory and is committed only when the stage record points to it. Partial
output is therefore never read, and nothing in the output directory is ever overwritten or deleted.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from hitcurve.llm.frames import eager_shuffle_cleanup
from hitcurve.llm.tables import documents
from hitcurve.sources import files
from hitcurve.workspace import scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageRecord(NamedTuple):
    """Commit record for a ``stage`` run on ``data_dir``: its ``result`` path within the output directory, and size."""

    stage: str
    data_dir: str
    result: str
    documents: int
    characters: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageRecord]:
    """Run the documents through the stages not yet completed in ``output_dir``, and return every stage's record.

    The character count is the sum of ``n_chars``, treating null as 0. Raises ``ValueError`` if ``output_dir`` was
    started with a different data directory or different stages. Changes to the data or stage code are not detected.
    """
    data_dir = data_dir.rstrip("/")
    docs, records = documents(spark, data_dir), []
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = f"stage-{stage_number}"
        record_path = f"{output_dir}/{stage_dir}/finished.json"
        if not files.exists(spark, record_path):
            result_dir = (
                f"{stage_dir}/{_next_attempt_name(spark, f'{output_dir}/{stage_dir}')}"
            )
            with scratch(spark), eager_shuffle_cleanup(spark):
                stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{result_dir}")
            stats = (
                spark.read.parquet(f"{output_dir}/{result_dir}")
                .agg(count("*"), zeroifnull(F.sum("n_chars")))
                .first()
            )
            files.write_text_atomically(
                spark,
                record_path,
                json.dumps(StageRecord(name, data_dir, result_dir, *stats)._asdict()),
            )

        record = StageRecord(**json.loads(files.read_text(spark, record_path)))
        if (record.stage, record.data_dir) != (name, data_dir):
            raise ValueError(
                f"{output_dir} holds {record.stage} of {record.data_dir}; choose another output folder"
            )
        records.append(record)
        docs = spark.read.parquet(f"{output_dir}/{record.result}")
    return records


def _next_attempt_name(spark: SparkSession, stage_dir: str) -> str:
    suffixes = (
        name.removeprefix("attempt-") for name in files.list_names(spark, stage_dir)
    )
    return f"attempt-{max((int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0) + 1}"
