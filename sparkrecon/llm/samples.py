"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.llm.texts import text_of

MAX_CHARS = 50_000
SHARES = 256


def labelled_texts(docs: DataFrame, labels: DataFrame, rows_by_label: dict, max_chars: int = MAX_CHARS) -> list[tuple[str, object]]:
    """(text, label) of at most so many documents of each label, chosen by a hash of their doc_id.

    ``labels`` has the columns doc_id and label. Of a text of over ``max_chars``
    characters, a passage of that length from a place that its doc_id decides is
    used, which bounds what reaches the driver. Rows without a doc_id or a label
    are ignored.
    """
    if not rows_by_label:
        return []
    limits = F.create_map(*[F.lit(x) for pair in rows_by_label.items() for x in pair])
    most, drawn = max(rows_by_label.values()), F.xxhash64("doc_id")
    chosen = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(list(rows_by_label))).withColumn("share", F.pmod(drawn, F.lit(SHARES)))
    # Frequent labels are cut down share by share first, so that no task has to order all of one.
    for group in (["label", "share"], ["label"]):
        in_order = Window.partitionBy(*group).orderBy(drawn, "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= most)
    chosen = chosen.filter(F.col("place") <= F.try_element_at(limits, F.col("label"))).select("doc_id", "label")
    text = text_of("text")
    spare = F.greatest(F.length(text) - max_chars, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id"), spare + 1).cast("int") + 1
    passage = F.when(spare > 0, F.substring(text, start, F.lit(max_chars))).otherwise(text)
    texts = docs.select("doc_id", passage.alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(found, key=lambda r: (r.doc_id, str(r.label)))]
