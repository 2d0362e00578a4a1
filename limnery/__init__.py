"""Spark data pipelines for a text-to-image model.

Each package depends only on those listed before it:

- ``functions``: column expressions and small executor-side helpers
- ``runtime``: Spark sessions, table storage, and running Python code over a table
- ``sources``: project tables and data exchange files
- ``models``: pluggable encoders and renderers
- ``operators``: reusable DataFrame transformations and model fitting
- ``plans``: batch jobs
- ``streaming``: streaming jobs
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
