"""How much a finished query has shuffled, as its plan's own counters tell."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_rows(frame: DataFrame) -> int:
    """Rows that the shuffles of ``frame`` wrote; one that is reused counts once. ``frame`` must have been collected."""
    nodes, rows = [frame._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows
