"""Bounded random samples, and the texts that go with sampled labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, most: int, seed: int = 17) -> DataFrame:
    """All rows of ``df`` if it has at most ``most``, else about that many drawn at
    random. Rows are drawn where they are, without a sort or an exchange."""
    total = df.count()
    return df if total <= most else df.where(F.rand(seed) < most / total)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of documents that have a row in ``labels``, with its columns, for
    all labels or, if there are more than ``most``, about that many drawn at random.

    The drawn labels go to every task and texts are read where they lie, so no text is
    exchanged. ``labels`` should hold the id and few narrow columns."""
    return docs.select(id_col, text_col).join(F.broadcast(bounded_sample(labels, most)), id_col)
