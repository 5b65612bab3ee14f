"""From raw documents to a training corpus, in stages.

Each stage takes the documents that the one before kept and is stored as a
Parquet table in the cluster's shared folder before the next begins, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.llm import jobs
from revledger.llm.tables import read_table, stored

#: Junk goes first, so that later stages have less to do; near copies go before
#: the search for benchmark passages; weights are set for what is left.
STAGES = [
    ("quality classifier", jobs.keep_good_quality),
    ("near copies", jobs.keep_one_copy),
    ("benchmark passages", jobs.drop_benchmark_passages),
    ("secrets", jobs.mask_secrets),
    ("source mix", jobs.order_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
