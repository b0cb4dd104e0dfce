"""Tokenizer vocabulary, pseudonymisation key and session settings for the predefined queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from footfall.llm.bpe import read_ranks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PSEUDONYM_KEY_SETTING = "spark.footfall.pseudonym.secret"

# This key is public so that demo runs are reproducible. It is not secure: configure a secret key for real data.
_DEMO_KEY = "footfall trial key"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key configured in ``spark.footfall.pseudonym.secret``, falling back to the public demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY).encode()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB for the rest of the session, unless a limit is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")
