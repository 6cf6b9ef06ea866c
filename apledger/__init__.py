"""Accounts-payable productivity analytics on Spark.

The package turns raw ERP extract rows, team dimensions, reassignment
workbooks, saved correction files and mailbox snapshots into attributed,
classified and de-duplicated invoice tables, weekly productivity figures
and mailbox SLA reports.  Every job is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

from apledger.config import PipelineConfig, DEFAULT_CONFIG

__all__ = ["PipelineConfig", "DEFAULT_CONFIG"]
