"""Spark pipelines that train and evaluate a binary classifier from raw passenger tables.

``functions``, ``operators`` and ``sources`` are dataset-agnostic. ``passengers`` contains the domain
logic for passenger records. ``plans`` and ``streaming`` combine both layers into runnable jobs.
"""

__version__ = "0.1.0"
