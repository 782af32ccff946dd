"""orderlens: a Spark-native retail order analytics pipeline.

Raw inputs (landed order lines, order CSV drop files, saved customer API pages and saved weather
API answers) are turned into bronze tables, joined into the ``silver_sales`` fact table and
summarised into gold reports. Every step is a DataFrame transformation that Catalyst plans; I/O
stays at the edges (``orderlens.sources``), multi-step jobs live in ``orderlens.plans`` and the
streaming variants in ``orderlens.streaming``.
"""

__version__ = "0.1.0"
