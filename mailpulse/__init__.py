"""mailpulse: e-mail campaign reporting on Spark.

Reports are lazy DataFrames built by ``mailpulse.plans.reports`` and
``mailpulse.plans.runs`` from the operators in ``mailpulse.operators``; the
batch jobs also run from the command line with ``python -m mailpulse``.
"""

__version__ = "0.1.0"
