"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import re

from pyspark.sql import functions as F

from tests.support import make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus one that requires quoting.
CLASHING_COLUMNS = """row digest node size key score kept keep_id stays tied shard labels ids blob findings
    failed license epochs target is_cut label words odd.name""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def make_unique_text(prefix, num_words):
    """Build a text of distinct words that shares none with texts built from another prefix."""
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def documents(spark, rows):
    """Build a corpus DataFrame from texts (IDs start at 0) or ``(doc_id, text, lang, source)``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    )


def with_clashing_columns(docs_df):
    return docs_df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df):
    return {row["doc_id"]: row for row in collect_rows(df)}


def has_python_stage(df):
    """Return whether the physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
