"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans.alerts import queries as alerts
from wardlight.plans.alerts import steps as alert_steps
from wardlight.plans.dashboard import queries as dashboard
from wardlight.plans.devices import queries as devices
from wardlight.plans.ingest import queries as ingest
from wardlight.plans.ingest import steps as ingest_steps
from wardlight.plans.monitoring import queries as monitoring
from wardlight.plans.training import queries as training
from wardlight.plans.training import steps as training_steps
from wardlight.plans.warehouse import queries as warehouse
from wardlight.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    ingest_steps,
    dashboard,
    warehouse,
    devices,
    alerts,
    alert_steps,
    training,
    training_steps,
    monitoring,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
