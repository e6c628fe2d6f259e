"""dayledger: turn archives of daily sales-report files into one reliable time series.

The package is organised by role:

* ``functions``  column expressions (text folding, lenient number and date parsing, rounding)
* ``sources``    readers for the report archive tables,
                 plus writers for the published outputs
* ``operators``  DataFrame-to-DataFrame steps (extraction, screening, consolidation, KPIs, checks)
* ``plans``      end-to-end jobs that take a SparkSession and a folder of archive tables
* ``streaming``  the Structured Streaming form of consolidation
"""

__version__ = "0.1.0"
