"""Helpers for inspecting Spark query plans and execution metrics."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

# Matches Cartesian products, nested loop joins and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|Sort \[.*\n.*Exchange SinglePartition"
)


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode=mode)
    return buffer.getvalue()


def assert_distributed(*results: DataFrame) -> None:
    for df in results:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(df))


class SessionMetrics:
    """Metrics from Spark's status stores for queries and stages run since this object was created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._earlier_queries = {query.executionId() for query in self._queries()}
        self._next_stage = spark._jsc.sc().dagScheduler().nextStageId()

    def scans_of(self, file_name: str) -> int:
        """Count the scans of a table across the final executed query plans."""
        store = self._spark._jsparkSession.sharedState().statusStore()
        new_query_ids = {
            query.executionId() for query in self._queries()
        } - self._earlier_queries
        nodes = [
            node
            for query_id in new_query_ids
            for node in self._listed(store.planGraph(query_id).allNodes())
        ]
        return sum(
            node.name().startswith("Scan") and file_name in node.desc()
            for node in nodes
        )

    def shuffled_rows(self) -> int:
        return sum(stage.shuffleWriteRecords() for stage in self._stages())

    def most_rows_per_task(self) -> float:
        """Return the highest per-stage average of shuffle records read per task."""
        return max(
            s.shuffleReadRecords() / max(s.numTasks(), 1) for s in self._stages()
        )

    def _stages(self) -> list:
        context = self._spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        stage_ids = range(self._next_stage, context.dagScheduler().nextStageId())
        tracked_ids = [
            s for s in stage_ids if context.statusTracker().getStageInfo(s).isDefined()
        ]
        return [context.statusStore().lastStageAttempt(s) for s in tracked_ids]

    def _queries(self) -> list:
        self._spark._jsc.sc().listenerBus().waitUntilEmpty()
        return self._listed(
            self._spark._jsparkSession.sharedState().statusStore().executionsList()
        )

    def _listed(self, scala_seq) -> list:
        return list(
            self._spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)
        )
