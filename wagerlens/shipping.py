"""Ship task-side Python code with the tasks.

Functions run by ``applyInPandas`` / ``mapInPandas`` are pickled into each
task.  By default a function is pickled by reference (module + name), which
needs this package installed on every executor.  Modules that define such
functions register themselves here so their code travels by value instead;
they keep task-side functions free of references to other package modules.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
