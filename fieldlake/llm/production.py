"""Configuration shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from fieldlake.llm.bpe import Vocabulary
from fieldlake.llm.corpus import is_held_out, read_labels
from fieldlake.llm.exact_duplicates import ExactDedupConfig
from fieldlake.llm.mixing import MixConfig, round_robin_weights
from fieldlake.llm.toxicity import ToxicityModel, train_toxicity_model

DEDUP_CONFIG = ExactDedupConfig(fold_case=True, keep_largest_id=True)
MIXING_RECIPE = MixConfig(round_robin_weights([5, 2, 1]), share=1.0, max_epochs=3)


def vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,256-token byte-level vocabulary from ``folder`` (default ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary.read(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the 25% holdout set."""
    return train_toxicity_model(
        docs, read_labels(spark, data_dir).where(~is_held_out())
    )
