"""Registry of all named queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arpent.audits import queries as audits
from arpent.bronze import queries as bronze
from arpent.deeds import queries as deeds
from arpent.gold import queries as gold
from arpent.insights import queries as insights
from arpent.models import queries as models
from arpent.plans import queries as plans
from arpent.serving import queries as serving
from arpent.silver import queries as silver
from arpent.sources.tables import Source
from arpent.streaming import queries as streaming

Query = Callable[[SparkSession, Source], DataFrame]

# Every public function defined in a ``queries`` module is registered as a query.
QUERIES: dict[str, Query] = {
    name: query
    for module in (
        plans,
        bronze,
        silver,
        gold,
        serving,
        insights,
        deeds,
        audits,
        models,
        streaming,
    )
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
}
