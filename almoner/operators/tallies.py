"""Row count metrics collected with ``DataFrame.observe``, avoiding a separate scan."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if

from almoner.reporting import report


@dataclass
class ObservedCounts:
    """Row counts observed at one or more points in a query plan and logged together after it runs.

    Spark collects the metrics during the first action, so materialize the DataFrame before calling
    ``report``. The counts are informational only: a recomputed stage is counted twice.
    """

    subject: str
    _points: list[tuple[Observation, list[str]]] = field(default_factory=list)

    def count(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Return the rows unchanged, counting the matches for each named condition."""
        observation = Observation()
        self._points.append((observation, list(conditions)))
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return df.observe(observation, *counts)

    def where(
        self, df: DataFrame, condition: Column, rest: str = "n_removed"
    ) -> DataFrame:
        """Filter rows, counting matches as ``n_kept`` and the others under the name in ``rest``."""
        is_rejected = ~condition.eqNullSafe(True)
        return self.count(df, n_kept=condition, **{rest: is_rejected}).where(condition)

    def report(self) -> dict[str, int]:
        """Log the counts and return them."""
        counts = {}
        for observation, names in self._points:
            counts |= dict.fromkeys(names, 0) | observation.get
        report(self.subject, **counts)
        return counts
