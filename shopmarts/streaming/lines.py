"""Validate the order-line feed as it arrives, routing each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.validation import validate_lines
from shopmarts.sources.tables import StoredTable
from shopmarts.streaming.common import distinct_rows, epoch_id, run_to_end


def validated_lines_stream(
    lines_stream: DataFrame,
    known_orders: DataFrame,
    products: DataFrame,
    clean: StoredTable,
    quarantine: StoredTable,
    checkpoint: str,
):
    """Route each line to ``clean`` or to ``quarantine`` (with its first failed rule).

    Copies are dropped by streaming de-duplication on ``order_item_id``.
    ``known_orders`` is the order table a line is checked against; passing
    the complete order table keeps a line that arrives before its order out
    of quarantine.
    """
    first_seen = distinct_rows(lines_stream, "order_item_id", "ingested_at")
    columns = list(lines_stream.columns)

    def handle(batch: DataFrame, epoch: int) -> None:
        run_id = epoch_id(epoch)
        checked = validate_lines(batch, known_orders, products).persist()
        try:
            if not clean.committed_by(run_id):
                clean.append(checked.where(F.col("reason").isNull()).select(*columns), run_id=run_id)
            if not quarantine.committed_by(run_id):
                quarantine.append(checked.where(F.col("reason").isNotNull()).select(*columns, "reason"), run_id=run_id)
        finally:
            checked.unpersist()

    return run_to_end(first_seen, handle, checkpoint)
