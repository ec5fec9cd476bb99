"""Ship Python task code to executors by value.

Modules whose functions run inside ``mapInPandas`` / Pandas UDFs call
:func:`ship_by_value`, which registers the whole top-level package with
cloudpickle.  Executors then need not have this package installed: the task
functions and the module globals they use travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    package = module_name.split(".", 1)[0]
    cloudpickle.register_pickle_by_value(sys.modules[package])
