"""Small tables for the operators' tests; all texts in them are made up."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, first_id=0):
    """A documents table; ``texts`` may hold (doc_id, text) pairs or texts alone."""
    rows = [t if isinstance(t, tuple) else (first_id + k, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in rows], DOCUMENTS)


def words(rng: random.Random, n: int, stock: int = 3000) -> list[str]:
    return [f"w{rng.randrange(stock):x}" for _ in range(n)]


def with_clashing_columns(df, *names):
    """``df`` with further columns, named like those that an operator makes itself."""
    from pyspark.sql import functions as F
    return df.select("*", *(F.lit("other").alias(n) for n in names if n not in df.columns))
